"""Coerce landed batches to the fact table's columns and stamp their load period.

Columns are matched by name, never by position: a batch whose columns are reordered,
partly absent or stored with other numeric types conforms to the same rows.  NaN and
empty strings become NULL, as the fact table stores them.  A code with a fraction fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import nan_to_null, null_if_empty
from fareline.schemas import FACT_PERIOD, PUBLISHER_FIELDS


def _conformed(df: DataFrame, name: str, target: T.DataType) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    source = df.schema[name].dataType
    col = F.col(name)
    if isinstance(source, (T.FloatType, T.DoubleType)):
        col = nan_to_null(col)
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        col = null_if_empty(F.trim(col))
    if isinstance(target, T.StringType):
        col = null_if_empty(col.cast(target))
    elif isinstance(target, T.LongType) and isinstance(source, (T.FloatType, T.DoubleType,
                                                                  T.StringType)):
        number = col.cast("double")
        broken = F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), number.cast("string")))
        col = F.when(number != F.rint(number), broken).otherwise(number.cast(target))
    else:
        col = col.cast(target)
    return col.alias(name)


def conform_batch(df: DataFrame, *keep: Column) -> DataFrame:
    """The twenty publisher columns in fact-table order and types, matched by name,
    followed by the ``keep`` expressions.

    Other columns are dropped; an absent column becomes a typed NULL."""
    return df.select(*[_conformed(df, name, dtype) for name, dtype in PUBLISHER_FIELDS], *keep)


def stamp_period(df: DataFrame, year: int, month: int) -> DataFrame:
    """Add the requested load year and month to every row, whatever its pickup time."""
    return df.withColumns({FACT_PERIOD[0]: F.lit(year).cast("int"),
                           FACT_PERIOD[1]: F.lit(month).cast("int")})

