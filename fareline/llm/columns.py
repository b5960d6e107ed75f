"""Columns that an operator carries along without knowing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASIDE = "columns_set_aside"


def set_aside(frame: DataFrame, *used: str) -> DataFrame:
    """The used columns and one more, which holds all others under their own names.

    So an operator can add columns of any name; the others come back by :func:`brought_back`.
    """
    others = [F.col(f"`{c}`") for c in frame.columns if c not in used]
    return frame.select(*used, F.struct(*(others or [F.lit(True).alias("none")])).alias(_ASIDE))


def brought_back(columns: list[str], *used: str) -> list[F.Column]:
    """The given columns of a frame after :func:`set_aside`, to select."""
    return [F.col(f"`{c}`" if c in used else f"{_ASIDE}.`{c}`").alias(c) for c in columns]
