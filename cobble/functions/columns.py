"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the double is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def spread(a: str | Column, b: str | Column) -> Column:
    """``a - b``; NULL when an operand is NULL, NaN when one is NaN."""
    return col_(a) - col_(b)


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL for a zero, NULL or NaN divisor or a NULL dividend."""
    a, b = col_(a).cast("double"), col_(b).cast("double")
    return F.when(a.isNotNull() & is_number(b) & (b != 0), F.try_divide(a, b))


def product(a: str | Column, b: str | Column) -> Column:
    """``a * b`` in double precision."""
    return col_(a).cast("double") * col_(b).cast("double")


def norm2(x: str | Column, y: str | Column) -> Column:
    """Distance of ``(x, y)`` from the origin, ``sqrt(x*x + y*y)``."""
    x, y = col_(x), col_(y)
    return F.sqrt(x * x + y * y)


def direction(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """0 for a falling day (open > close), 1 otherwise (a flat day is 1).

    NULL when either price is NULL or NaN, instead of guessing a direction.
    """
    o, c = col_(open_), col_(close)
    return (F.when(~(is_number(o) & is_number(c)), F.lit(None))
            .when(o > c, F.lit(0)).otherwise(F.lit(1)).cast("int"))


def normalized_label(shape: str | Column = "shape") -> Column:
    """Species label: the stored value trimmed of spaces and lower-cased."""
    return F.lower(F.trim(col_(shape)))


# Fixed class codes of the species coding job; any other value (NULL too) gets 0.
SPECIES_CODES = {"lirio-rubra": 1, "lirio-lutea": 2}
DEFAULT_SPECIES_CODE = 0


def category_code(c: str | Column, codes: dict[str, int] = SPECIES_CODES,
                  default: int = DEFAULT_SPECIES_CODE, normalize: bool = True) -> Column:
    """Map values to fixed integer codes with a default for anything else."""
    key = normalized_label(c) if normalize else col_(c)
    expr = None
    for value, code in codes.items():
        expr = F.when(key == value, F.lit(code)) if expr is None else expr.when(key == value, F.lit(code))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def hash_bucket(text: Column, modulus: int = 10000) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned number, modulo ``modulus``.

    Depends only on the text, so a split built on it is the same for any
    partitioning, row order or rerun.
    """
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(modulus))


def hash_split(text: Column, train_below: int = 7000, modulus: int = 10000) -> Column:
    """'train' when the hash bucket of ``text`` is below ``train_below``, else 'test'."""
    return F.when(hash_bucket(text, modulus) < train_below, F.lit("train")).otherwise(F.lit("test"))


DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: str | Column, trim: bool = True) -> Column:
    """A decimal literal as a double; anything else (``n/a``, ``5..1``, ``1e``, ``NaN``) is NULL."""
    c = col_(c)
    s = F.trim(c) if trim else c
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_long(c: str | Column) -> Column:
    """An optionally signed integer literal as a bigint; NULL when it is none or doesn't fit."""
    s = F.trim(col_(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))
