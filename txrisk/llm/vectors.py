"""Rows of an embedding table that can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vector() -> Column:
    """A row's vector as doubles; null where the row cannot be compared.

    That is so for null ids and for vectors that are null, all zero or hold a
    null or non-finite component.
    """
    vec = F.col("embedding").cast("array<double>")
    finite = F.forall(vec, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.when(F.col("vec_id").isNotNull() & finite & F.exists(vec, lambda x: x != 0), vec)


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vec`` of the rows that can be compared.  All vectors must have one length."""
    return rows.select("vec_id", usable_vector().alias("vec")).where("vec IS NOT NULL")
