"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str, length: int = 10, sep: str = "", null_text: str | None = None) -> Column:
    """First ``length`` lower-case hex digits of SHA-256 over the joined text.

    The columns are joined with ``sep`` (none by default) and hashed as UTF-8,
    so case, white space and accents change the key.  A NULL part makes the
    key NULL unless ``null_text`` stands in for it.  Ten hex digits are 40
    bits: collisions become likely around a million distinct inputs, so
    callers choose ``length`` for their key count.
    """
    parts = [_col(c) for c in cols]
    if null_text is not None:
        parts = [F.coalesce(p, F.lit(null_text)) for p in parts]
    if sep:
        joined = F.concat(*[x for p in parts for x in (p, F.lit(sep))][:-1])
    else:
        joined = F.concat(*parts)
    return F.substring(F.sha2(joined, 256), 1, length)
