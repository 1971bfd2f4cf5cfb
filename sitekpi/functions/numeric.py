"""Numeric helpers: NULL-safe ratios, half-to-even rounding, lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal or scientific number, as text; anything else is "not a number".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even(x: Column, decimals: int = 6) -> Column:
    """Round a double to ``decimals`` places, ties to even, as ``rint(x * 10^n) / 10^n``."""
    scale = float(10**decimals)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def round_numeric_columns(df: DataFrame, decimals: int = 6) -> DataFrame:
    """Round every floating or decimal column to ``decimals`` places, returning doubles."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            out.append(round_half_even(F.col(f.name), decimals).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def lenient_double(txt: Column) -> Column:
    """Text to double; NULL for text that is not a plain number (``n/a``, ``TBD``, empty)."""
    return F.when(txt.rlike(NUMBER_PATTERN), F.trim(txt).try_cast("double"))


def lenient_decimal(txt: Column, without_commas: bool = False, dtype: str = "decimal(18,4)") -> Column:
    """Text to decimal; NULL when it does not parse. Optionally drops thousands commas."""
    t = F.regexp_replace(txt, ",", "") if without_commas else txt
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast(dtype))


def strict_decimal(txt: Column, what: str, dtype: str = "decimal(18,4)") -> Column:
    """Text to decimal; NULL stays NULL, anything unparseable stops the job."""
    parsed = F.when(txt.rlike(NUMBER_PATTERN), F.trim(txt).try_cast(dtype))
    return F.when(
        txt.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), txt)),
    ).otherwise(parsed)
