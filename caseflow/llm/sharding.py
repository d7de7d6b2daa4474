"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets small enough for memory, which belong
to one shard each. The second pass gives each bucket a random order (Fisher-Yates, as Spark's
`shuffle` does it) and writes it. A shard is its buckets one after the other. The record's key and the
number of shards alone decide the shard, and a further shard takes records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.shared import scratch, table


def shard_of(key: Column, shards: int, seed: int = 7) -> Column:
    """The shard whose hash with the key is the largest, so adding one moves keys only to it."""
    scored = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                         lambda i: F.struct(F.xxhash64(key, i, F.lit(seed)).alias("score"), i.alias("shard")))
    return F.array_max(scored)["shard"]


def shuffled_shards(rows: DataFrame, folder: str, shards: int, key_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                    bucket_bytes: int = 16 << 20, broadcast_buckets: int = 1_000_000) -> DataFrame:
    """Writes `rows` in shuffled shards below `folder` and returns them as struct `row` with `shard` and `slot`.

    Slots count from 0 in each shard without gaps. Every column is kept inside `row`. Rows without
    a key share a shard; repeated rows are kept. An empty table gives no shards.
    """
    spark = rows.sparkSession
    size = rows.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 200)).first()[0] or 0
    buckets = int(size // (bucket_bytes * shards)) + 1
    names = [F.col(f"`{c}`") for c in rows.columns]
    scattered = rows.select(
        F.struct(*names).alias("row"), shard_of(F.col(key_col), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(key_col, text_col, F.lit(seed + 1)), F.lit(buckets)).cast("int").alias("bucket"))
    mixed = (scattered.repartition(shards * buckets, "shard", "bucket").groupBy("shard", "bucket")
             .agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
             .select("shard", "bucket", F.posexplode("rows").alias("place", "row")))
    mixed.write.partitionBy("shard").parquet(folder)
    stored = spark.read.schema(mixed.schema).parquet(folder)
    counts = stored.groupBy("shard", "bucket").count()
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    if shards * buckets <= broadcast_buckets:
        starts = F.broadcast(starts)
    return stored.join(starts, ["shard", "bucket"]).select("row", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    placed = shuffled_shards(table(spark, sf_dir, "documents"), scratch(spark, "shards"), shards)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select("row.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                         shard_of(F.col("row.doc_id"), shards + 1).alias("grown_shard"))
