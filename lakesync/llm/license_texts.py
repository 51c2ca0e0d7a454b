"""Wordings by which licenses are recognised: usual notices, titles and short license texts."""

from __future__ import annotations

from itertools import product

PERMISSIVE_END = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. {PERMISSIVE_END}"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""

BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3 = f"""{BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

APACHE_2 = """
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

#: GNU licenses: short name, full name, version and the date in the title of the full text.
GNU = [
    ("GPL", "General Public License", "2", "June 1991"),
    ("GPL", "General Public License", "3", "29 June 2007"),
    ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "Affero General Public License", "3", "19 November 2007"),
]
#: Creative Commons licenses by the parts of their names.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def gnu_notices() -> dict[str, list[str]]:
    """Notices, file headers and titles of the GNU licenses; without a version they name the family only."""
    found: dict[str, list[str]] = {}
    for short, name, version, date in GNU:
        found[short] = [f"under the GNU {name}", f"under the terms of the GNU {name}", f"under the {short}"]
        key = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        found[key] = [
            f"GNU {name} Version {version}, {date}",
            f"""under the terms of the GNU {name} as published by the Free Software Foundation; either version {version}
            of the License, or (at your option) any later version""",
            *[f"GNU {name}{link}{version}" for link in (" version ", " v")],
            *[f"under the {short}{link}{version}" for link in (" version ", " v", "-")],
        ]
    return found


def commons_notices() -> dict[str, list[str]]:
    """Notices of every Creative Commons license and version, by short and by full name."""
    return {
        f"CC-{short}-{version}": [
            f"under CC {short} {version}",
            f"under a CC {short} {version}",
            f"Creative Commons {name} {version} License",
            f"Creative Commons {name} {version} {area}",
        ]
        for (short, name), (version, area) in product(COMMONS.items(), COMMONS_VERSIONS.items())
    }


def license_notices() -> dict[str, list[str]]:
    """Wordings of each license, among them its line for source files (``SPDX-License-Identifier``)."""
    named = {
        "Apache-2.0": [
            "under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
            "Apache License Version 2.0, January 2004", APACHE_2,
        ],
        "BSD-2-Clause": ["under the BSD 2-Clause License", "under the Simplified BSD License", BSD_2],
        "BSD-3-Clause": ["under the BSD 3-Clause License", "under the New BSD License", BSD_3],
        "ISC": ["under the ISC License", ISC],
        "MIT": ["under the MIT License", "under an MIT license", "The MIT License (MIT)", MIT],
        "MPL-2.0": [
            "the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "under the Mozilla Public License 2.0",
        ],
        **gnu_notices(),
        **commons_notices(),
    }
    marked = {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in named.items()}
    return marked | {"BSD": ["under the BSD License"], "proprietary": ["All rights reserved"]}
