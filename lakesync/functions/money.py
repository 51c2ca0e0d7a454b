"""Prices and discounts, computed in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_from_text(text: Column | str, precision: int = 10) -> Column:
    """A price written as text (``12.50``, ``12.5``, ``12``) rounded half up to cents.

    Text that is not a number gives NULL.
    """
    # The third decimal decides; cutting the others keeps a long text from being rounded twice.
    short = F.regexp_replace(_col(text), r"^(\s*[-+]?\d*\.\d{3})\d+(\s*)$", "$1$2")
    exact = short.try_cast(DecimalType(38, 10))
    return F.round(exact, 2).cast(DecimalType(precision, 2))


def hashed_discount(*cols: Column | str, salt: str = "42", modulus: int = 3001) -> Column:
    """A repeatable discount percentage from a hash of the given columns.

    The first 8 hex digits of SHA-256 over ``salt|col1|col2...`` as an
    unsigned integer, modulo ``modulus``, in hundredths: 0.00 to 30.00 by
    default.  Any NULL input gives NULL.
    """
    parts = [F.lit(salt)]
    for c in cols:
        parts += [F.lit("|"), _col(c)]
    digits = F.substring(F.sha2(F.concat(*parts), 256), 1, 8)
    as_int = F.conv(digits, 16, 10).cast("bigint")
    return (F.pmod(as_int, F.lit(modulus)).cast(DecimalType(10, 0)) * F.lit(0.01).cast(DecimalType(3, 2))).cast(
        DecimalType(6, 2)
    )


def uniform_discount(*cols: Column | str, seed: int = 42, high: float = 30.0) -> Column:
    """A uniform draw in [0, ``high``] rounded to two decimals, keyed by the columns.

    Unlike ``rand()``, the draw depends only on the seed and the row's key,
    so reruns, retried tasks and recomputed partitions give the same value.
    """
    bits = F.pmod(F.xxhash64(F.lit(seed), *[_col(c) for c in cols]), F.lit(1 << 53))
    return F.round(bits.cast("double") / float(1 << 53) * high, 2)


def discount_amount(price: Column | str, discount_pct: Column | str, scale: int = 12) -> Column:
    """``price * discount / 100`` rounded half up to cents, exactly in decimals."""
    pct = _col(discount_pct).cast(DecimalType(6, 2))
    return F.round(_col(price) * pct / F.lit(100), 2).cast(DecimalType(scale, 2))
