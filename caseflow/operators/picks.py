"""Pick rows per group: the latest, the earliest, or all rows tied for it.

"Latest" means three different things in the reports, kept apart here:

* :func:`top_one` -- exactly one row per group by an ordering that ends with a
  unique id (e.g. latest date, ties by larger id);
* :func:`top_ties` -- every row sharing the best value (ties kept);
* :func:`as_of` -- the latest row at or before a date, then one of the above.

Both use a window partitioned by the group key, which Catalyst turns into a
``WindowGroupLimit`` that drops losing rows before the shuffle's sort.
"""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Union[str, Column]


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def top_one(df: DataFrame, keys, order: Sequence[Order]) -> DataFrame:
    """One row per group: the first by ``order`` (give ``.desc()`` columns for latest)."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def top_ties(df: DataFrame, keys, order: Sequence[Order]) -> DataFrame:
    """All rows tied for first place by ``order`` within each group."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn("_rk", F.rank().over(w)).filter("_rk = 1").drop("_rk")
