"""Gaps and islands: merge each entity's dated intervals into numbered episodes.

Used for enrolment stints.  The work is two window passes partitioned by the
entity key (a client), so every client's intervals are handled inside one
task; no global ordering and no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_episodes(df: DataFrame, key: str, start: str, end: str, order_id: str,
                    mode: str = "previous") -> DataFrame:
    """Add ``episode_num`` to every row with a non-NULL ``start``.

    Rows are ordered per ``key`` by (``start``, ``order_id``).  A row opens a new
    episode unless its reference end is NULL (open) or on or after its start.
    The reference end is the previous row's end (``previous`` mode) or the
    latest end of all earlier rows, NULL if any of them is open (``running``).
    """
    if mode not in ("previous", "running"):
        raise ValueError(f"unknown episode mode {mode!r}")
    w = Window.partitionBy(key).orderBy(F.col(start), F.col(order_id))
    rows = df.filter(F.col(start).isNotNull())
    if mode == "previous":
        ref_end = F.lag(F.col(end)).over(w)
        is_first = F.row_number().over(w) == 1
        rows = rows.withColumn("_ref_end", ref_end).withColumn("_first", is_first)
    else:
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        any_open = F.max(F.col(end).isNull().cast("int")).over(earlier)
        max_end = F.max(F.col(end)).over(earlier)
        rows = (
            rows.withColumn("_any_open", any_open)
            .withColumn("_ref_end", F.when(F.col("_any_open") == 1, F.lit(None)).otherwise(max_end))
            .withColumn("_first", F.col("_any_open").isNull())
            .drop("_any_open")
        )
    opens = F.when(
        F.col("_first")
        | (F.col("_ref_end").isNotNull() & (F.col("_ref_end") < F.col(start))),
        1,
    ).otherwise(0)
    running = Window.partitionBy(key).orderBy(F.col(start), F.col(order_id)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("_opens", opens)
        .withColumn("episode_num", F.sum("_opens").over(running).cast("int"))
        .drop("_ref_end", "_first", "_opens")
    )


def episodes(df: DataFrame, key: str, start: str, end: str, order_id: str,
             mode: str = "previous") -> DataFrame:
    """One row per (key, episode_num) with first start, last end and member count.

    The end is NULL when any member is open.
    """
    numbered = number_episodes(df, key, start, end, order_id, mode)
    return numbered.groupBy(key, "episode_num").agg(
        F.min(start).alias("episode_start"),
        F.when(F.max(F.col(end).isNull().cast("int")) == 1, F.lit(None))
        .otherwise(F.max(end))
        .alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("n_members"),
    )
