"""Helpers of the corpus operators: source tables and intermediate tables in the shared folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, read by Spark so that any store Spark reaches will do."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate data under `spark.checkpoint.dir`.

    Executors and the driver must all see that folder. Only a session that runs in one
    process may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` computed once, written to the shared folder and read back, so lost executors cost no rework."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """`df`, a table already written, to be broadcast in a join if it has at most `most_rows` rows; else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it was."""
    return F.translate(text, UPPER, LOWER)


def small_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A short list of rows as a DataFrame made of literals. `rows` must not be empty."""
    structs = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
