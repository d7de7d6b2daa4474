"""Benchmark decontamination: documents that repeat passages of test items.

Test items become windows of consecutive words. Each window is filed under its longest word,
its anchor, and the windows are broadcast as a hash table. A document's words are looked up
there one by one; where an anchor matches, the ten words around it are compared in full, so
each hit is a verified occurrence. No window of the documents is ever built or shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import ascii_lower, small_side, table, written

#: All ASCII characters but a-z and 0-9, after A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The normalised words of a text; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the test items: `gram`, `anchor`, its place `at`, `span` and the `items` that hold it."""
    grams = (items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
             .where(F.size("w") > 0)
             .select("item", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))),
                                                   lambda i: F.slice("w", i, size))).alias("gram"))
             .groupBy("gram").agg(F.collect_set("item").alias("items")))
    longest = F.array_max(F.transform("gram", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    return (grams.withColumn("anchor", longest).withColumn("at", F.array_position("gram", F.col("anchor")).cast("int"))
            .withColumn("span", F.size("gram")))


def matches(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
            broadcast_windows: int = 500_000) -> DataFrame:
    """Texts with an occurrence: `hit_id`, `hit_hash`, `n_hit` (words inside one) and `items` (sorted ids).

    An item with fewer words than `size` is one window. At most `broadcast_windows` windows are
    broadcast at once; a larger test set is matched in several blocks, each against all documents.
    """
    grams = written(windows(items, size), "windows")
    blocks = max(1, -(-grams.count() // broadcast_windows))
    placed = (docs.select(F.col(id_col).alias("hit_id"), F.xxhash64(text_col).alias("hit_hash"), words(F.col(text_col)).alias("w"))
              .select("hit_id", "hit_hash", "w", F.posexplode("w").alias("pos", "word")))
    start = F.col("pos") + 2 - F.col("at")  # place of the window's first word, from 1
    fits = (start >= 1) & (F.slice("w", F.greatest(start, F.lit(1)), F.col("span")) == F.col("gram"))
    found = reduce(DataFrame.unionByName, (
        placed.join(F.broadcast(grams.where(F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == block)), (F.col("word") == F.col("anchor")) & fits)
        .select("hit_id", "hit_hash", start.alias("start"), "span", "items") for block in range(blocks)))
    # Windows overlap: count the words of their union.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("span")).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")),
        lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["to"]), F.lit(0))).alias("n"),
                              F.greatest(s["to"], x["end"]).alias("to")))["n"]
    return found.groupBy("hit_id", "hit_hash").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def same_text(id_col: str, text_col: str) -> Column:
    """Joins a row of the documents with what `matches` says of its text."""
    return F.col(id_col).eqNullSafe(F.col("hit_id")) & (F.xxhash64(text_col) == F.col("hit_hash"))


def hits(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
         broadcast_windows: int = 500_000) -> DataFrame:
    """For every row of `docs`: `id`, `n_words`, `n_hit` and `items`, as in `matches`.

    Null and empty texts have no words and no hits. Repeated rows each get the same result.
    """
    found = matches(docs, items, size, id_col, text_col, broadcast_windows)
    counts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return counts.join(found, same, "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def decontaminated(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that repeat no window of the test items."""
    found = small_side(written(matches(docs, items, size, id_col, text_col).select("hit_id", "hit_hash"), "contaminated"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(found, same_text(f"row.{id_col}", f"row.{text_col}"), "left_anti").select("row.*")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark, and the items they come from."""
    found = hits(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
