"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column`` so that the work stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns used to validate fields before casting.  Casting alone is too
# lenient (Spark trims spaces before parsing numbers).
SIGNED_INT_RE = r"^[+-]?[0-9]+$"
DIGITS_RE = r"^[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
SCIENTIFIC_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_int_or_null(c: str | Column, kind: str = "int") -> Column:
    """Parse optional sign + digits; anything else, or overflow, gives NULL."""
    c = col_(c)
    return F.when(c.rlike(SIGNED_INT_RE), c.try_cast(kind))


def decimal_or_null(c: str | Column) -> Column:
    """Parse a decimal number, which may have a sign, an exponent and spaces around
    it; anything else gives NULL."""
    c = col_(c)
    return F.when(c.rlike(SCIENTIFIC_RE), F.trim(c).try_cast("double"))


def digits_or_zero(c: str | Column, kind: str = "int") -> Column:
    """All ASCII digits gives the value; blank, a sign, letters or NULL give 0."""
    c = col_(c)
    return F.coalesce(F.when(c.rlike(DIGITS_RE), c.try_cast(kind)), F.lit(0).cast(kind))


def blank_or_decimal(c: str | Column) -> Column:
    """Blank gives 0.0, a decimal number its value, anything else NULL."""
    c = col_(c)
    return F.when(c == "", F.lit(0.0)).otherwise(decimal_or_null(c))


def unit_hash(text: Column) -> Column:
    """A reproducible number in [0, 1) from text.

    The first 8 hex digits of the lower-case MD5 of the UTF-8 text, read as an
    unsigned 32-bit integer and divided by 2^32.  Any engine with MD5 can
    reproduce it, and it does not depend on partitioning or run.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def line_unit(seed: int | str, *parts: Column) -> Column:
    """``unit_hash(seed + ':' + part1 + ':' + part2 ...)``."""
    return unit_hash(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def safe_divide(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def contains_term(c: str | Column, term: str) -> Column:
    """Case-sensitive substring test."""
    return col_(c).contains(term)


def blank_to_zero(c: str | Column) -> Column:
    """Blank (after trimming) gives 0.0; a decimal number its value; other
    text NULL."""
    c = col_(c)
    return F.when(F.trim(c) == "", F.lit(0.0)).otherwise(decimal_or_null(c))


def fill_null(c: str | Column, default) -> Column:
    return F.coalesce(col_(c), F.lit(default))


def array_item(c: str | Column, i: int) -> Column:
    """Element ``i`` counting from 0; NULL when out of range."""
    return F.get(col_(c), i)


def series_id(store: str | Column, dept: str | Column, date: str | Column) -> Column:
    """``store_dept_yyyy-MM-dd``."""
    return F.concat_ws("_", col_(store).cast("string"), col_(dept).cast("string"),
                       F.date_format(col_(date), "yyyy-MM-dd"))


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(col_(c), 256)
