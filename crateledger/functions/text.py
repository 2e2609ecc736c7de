"""Text cleaning, typed parsing and key building as Spark column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def norm(col: str | Column) -> Column:
    """Upper-cased text with surrounding blanks removed, for lookups."""
    return F.upper(F.trim(c(col)))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a NULL condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def blank(col: str | Column) -> Column:
    """True when the text is NULL or empty after trimming blanks."""
    return c(col).isNull() | (F.trim(c(col)) == "")


def decimal_text(col: str | Column, precision: int, scale: int) -> Column:
    """Numeric text as a decimal; anything that is not a number gives NULL."""
    return c(col).try_cast(f"decimal({precision},{scale})")


def strict_decimal(col: str, precision: int, scale: int) -> Column:
    """Numeric text as a decimal; NULL stays NULL and any other text fails the job."""
    parsed = F.col(col).try_cast(f"decimal({precision},{scale})")
    return F.when(
        F.col(col).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"non-numeric {col}: "), F.col(col))),
    ).otherwise(parsed).cast(f"decimal({precision},{scale})")


def money_text(col: str, precision: int, scale: int, keep_sign: bool = False) -> Column:
    """Currency text as a decimal: keep only digits and dots, then read.

    ``$1,250.50`` gives 1250.5 and ``(120.00)`` gives 120, so credit signs are
    lost unless ``keep_sign``, which reads a minus sign or brackets as a
    negative amount; an empty or unreadable rest such as ``1.2.3`` gives NULL.
    """
    dtype = f"decimal({precision},{scale})"
    digits = F.regexp_replace(F.col(col), r"[^0-9.]", "")
    value = F.when(digits != "", digits.try_cast(dtype)).cast(dtype)
    if keep_sign:
        credit = F.col(col).contains("-") | F.trim(F.col(col)).startswith("(")
        value = F.when(credit, -value).otherwise(value).cast(dtype)
    return value


def key_text(*cols: str) -> Column:
    """Pipe-joined natural key with ``NULL`` standing for a missing part."""
    return F.concat_ws("|", *[F.coalesce(F.col(x).cast("string"), F.lit("NULL")) for x in cols])


def null_safe_on(left, right, cols: list[str]) -> Column:
    """Join condition treating NULL keys as equal."""
    return reduce(lambda a, b: a & b, [left[x].eqNullSafe(right[x]) for x in cols])
