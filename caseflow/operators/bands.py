"""Banding a number into labelled ranges, and zero-filled band tables.

A band set is a list of ``(label, low, high)`` with inclusive bounds (``None``
for open).  Counting against a literal band table (left join of the counts
onto it) makes empty bands appear with zeros.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Band = tuple[str, Optional[float], Optional[float]]


def band_of(value: Column, bands: Sequence[Band], missing: Optional[str] = None,
            otherwise: Optional[str] = None) -> Column:
    """First band whose [low, high] holds ``value``; ``missing`` when NULL."""
    expr = F.when(value.isNull(), F.lit(missing))
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def band_table(spark: SparkSession, labels: Sequence[str], name: str = "band") -> DataFrame:
    """A small literal table of labels with their display order."""
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], f"{name} string, _order int")


def zero_fill(spark: SparkSession, counts: DataFrame, key: str, labels: Sequence[str],
              value_cols: Sequence[str]) -> DataFrame:
    """Left-join ``counts`` onto the full label list; absent counts become 0."""
    full = band_table(spark, labels, key)
    out = full.join(counts, key, "left")
    for c in value_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.drop("_order")
