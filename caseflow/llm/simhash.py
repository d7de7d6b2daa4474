"""Near-duplicate documents by SimHash, linked through tiled exact comparison.

Each text gets a 64-bit fingerprint. Distinct fingerprints are grouped into tiles by the
population counts of their bit blocks. Two fingerprints cannot lie within the radius when
those counts differ by more than the radius in sum, so such tile pairs are never compared;
every other pair of tiles is compared in full with exclusive-or and bit counts. A tile pair
returns a spanning forest of its links, not the links themselves, so a group of thousands of
near copies stays linear in size. Connected components then run as Spark joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import small_side, small_table, table, written

SEED = 42
BITS = 64
#: Hashes whose bits are counted at once; bounds memory for very long texts.
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text as a signed 64-bit number; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), SLICE):
        part = hashes[i : i + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes))
    return int(bits.view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """`id`, `text_hash` and `fp` of every row; null and blank texts have fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64(), size=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["id", "text_hash", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "id long, text_hash long, fp long")


def forest(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect what the links within `radius` between two tiles connect, at most one a node."""
    hits = []
    step = max(1, (1 << 21) // max(1, len(right)))
    for i in range(0, len(left), step):
        near = np.bitwise_count(left[i : i + step, None] ^ right[None, :]) <= radius
        a, b = np.nonzero(near)
        hits.append(np.stack([left[a + i], right[b]]))
    a, b = np.concatenate(hits, axis=1)
    a, b = a[a != b], b[a != b]
    if not len(a):
        return []
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return list(zip(nodes[moved].view(np.int64).tolist(), nodes[root[moved]].view(np.int64).tolist()))


def links(prints: DataFrame, radius: int = 2, blocks: int = 4, tile: int = 1024) -> DataFrame:
    """Edges `a`, `b` between distinct fingerprints that link all those within `radius` bits.

    `prints` has a column `fp`. `blocks` bit blocks give the tiles' population counts: more
    blocks skip more tile pairs and copy each tile to more partners. `tile` is the number of
    fingerprints a tile holds on average at most; larger groups of equal counts are split.
    """
    spark, width = prints.sparkSession, BITS // blocks
    count = [F.bit_count(F.shiftrightunsigned("fp", i * width).bitwiseAND((1 << width) - 1)) for i in range(blocks)]
    base = width + 1 + 2 * radius  # room for neighbours below 0 and above the width
    key = sum(((c + radius).cast("long") * base**i for i, c in enumerate(count)), F.lit(0).cast("long"))
    keyed = prints.select("fp").distinct().withColumn("key", key)
    # At most (width + 1) ** blocks rows, however many fingerprints there are.
    parts = keyed.groupBy("key").agg(F.ceil(F.count("*") / tile).cast("int").alias("parts"))
    tiles = (keyed.join(F.broadcast(parts), "key")
             .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")))
             .groupBy("key", "part").agg(F.collect_list("fp").alias("fps")))
    tiles = written(tiles, "simhash-tiles")
    shifts = sorted({sum(s * base**i for i, s in enumerate(shift))
                     for shift in product(range(-radius, radius + 1), repeat=blocks)
                     if sum(map(abs, shift)) <= radius})
    near = small_table(spark, [(s,) for s in shifts if s >= 0], ["shift"])
    left = (tiles.select(F.col("key").alias("key_a"), F.col("part").alias("part_a"), F.col("fps").alias("a"))
            .join(F.broadcast(near)).withColumn("key", F.col("key_a") + F.col("shift")))
    pairs = (left.join(tiles.select("key", "part", F.col("fps").alias("b")), "key")
             .where((F.col("shift") > 0) | (F.col("part") >= F.col("part_a"))).select("a", "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                sides.append(np.split(values, np.cumsum(column.value_lengths().to_numpy())[:-1]))
            edges = [e for a, b in zip(*sides) for e in forest(a, b, radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node reachable) for every node that has an edge.

    Alternates large-star and small-star steps; each writes its edges to the checkpoint folder.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.withColumnRenamed("low", "b")).distinct())
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """`id`, `text_hash`, `fp`, `group` and `component` (the group's smallest id) for every row of `docs`.

    Null, empty and blank texts share fingerprint zero and are linked like any other. Repeated
    rows and repeated ids each keep their row. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = components(links(prints, radius))
    grouped = (first.join(roots, first.fp == roots.node, "left")
               .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    groups = grouped.join(lowest, "root").select("fp", F.col("root").alias("group"), "component")
    return prints.join(groups, "fp").select("id", "text_hash", "fp", "group", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of `docs` for each group of near duplicates, that with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    keys = found.groupBy("group", "id", "text_hash").count()
    kept = found.groupBy("group").agg(F.min(F.struct("id", "text_hash")).alias("kept"))
    judged = keys.join(kept, "group").withColumn("stays", F.struct("id", "text_hash").eqNullSafe(F.col("kept")))
    # Most texts stay as they are. Only the others' keys meet the texts.
    others = written(judged.where("NOT stays OR count > 1").select("id", "text_hash", "stays"), "repeated")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).cast("long").alias("of_id"),
                       F.xxhash64(text_col).alias("of_text"))
    same = F.col("of_id").eqNullSafe(F.col("id")) & (F.col("of_text") == F.col("text_hash"))
    single = rows.join(small_side(others), same, "left_anti")
    several = written(others.where("stays"), "repeated")
    again = rows.join(small_side(several), same, "left_semi").dropDuplicates(["of_id", "of_text"])
    return single.unionByName(again).select("row.*")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document: three-word shingles, two bits or fewer apart."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
