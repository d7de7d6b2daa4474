"""Collocations: phrases whose words occur together far more often than apart.

Each task counts word sequences in a trie of word ids. Under each first word lies a hash container of
the words that follow; one that grows too large bursts into a container for each second word. When a
task holds too much, its largest containers leave as sorted runs, and Spark merges the runs of all
tasks by phrase, dealt out by the phrase's first two words.

Long sequences are mostly unique, and a phrase can be frequent only if every pair of words in it is.
So words and pairs are counted first, and longer phrases only where all pairs pass a filter of the
frequent ones. The filter's size is fixed. It lets some rare pairs through, more of them the larger
the corpus, which costs time and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.shared import table, written

#: Separators of pieces become \n and tabs blanks, so that words are runs of other bytes.
FLAT = bytes.maketrans(b".,;:!?\v\f\r\t", b"\n\n\n\n\n\n\n\n\n ")
ID_BITS = 21
LONGEST = 4
FILTER_BITS = 27
RUNS = "lang string, prefix binary, rest binary, n long"


def chunks(texts: list[bytes], size: int = 1 << 22) -> Iterator[bytes]:
    """The texts in chunks of about `size` bytes, cut between pieces; a longer piece stays whole."""
    data = b"\n".join(texts).lower().translate(FLAT)
    start = 0
    while start < len(data):
        end = len(data) if len(data) - start <= size else data.rfind(b"\n", start, start + size)
        if end <= start:
            end = data.find(b"\n", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end + 1


def word_ids(chunk: bytes, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The id of every word, new words being added to `vocabulary`, and the number of its piece."""
    raw = np.frombuffer(chunk, np.uint8)
    inside = (raw != 32) & (raw != 10)
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    known = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words.dictionary.to_pylist()], np.int64)
    return known[words.indices.to_numpy()], np.cumsum(raw == 10)[starts]


class PhraseTrie:
    """Counts of word sequences of `sizes` words, at most four; `capacity` bounds the entries held."""

    def __init__(self, sizes: tuple[int, ...], pairs: np.ndarray | None = None, capacity: int = 1_000_000, burst: int = 4096):
        self.sizes, self.pairs, self.capacity, self.burst = sizes, pairs, capacity, burst
        self.clear()

    def clear(self) -> None:
        self.vocabulary = {b"": 0}
        self.hashes = np.zeros(1, np.uint64)
        self.containers: dict[int, dict[int, int]] = {}
        self.has_burst = np.zeros(1 << ID_BITS, bool)

    def frequent(self, ids: np.ndarray) -> np.ndarray:
        """Whether each word and the next pass the filter of pairs."""
        new = list(self.vocabulary)[len(self.hashes):]
        self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(w, 42) for w in new], np.uint64))
        found = self.hashes[ids]
        slots = (found[:-1] ^ (found[1:] << np.uint64(1))) & np.uint64((1 << FILTER_BITS) - 1)
        return (self.pairs[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def add(self, chunk: bytes) -> None:
        """Counts the sequences of one chunk. Each word counts once, with the words that follow it."""
        first, piece = word_ids(chunk, self.vocabulary)
        if not len(first):
            return
        linked = piece[:-1] == piece[1:]
        if self.pairs is not None:
            linked &= self.frequent(first)
        rest, reaches = np.zeros_like(first), np.ones(len(first), bool)
        for k in range(1, self.sizes[-1]):
            reaches[-k:] = False
            reaches[:-k] &= linked[k - 1:]
            rest[:-k] |= np.where(reaches[:-k], first[k:], 0) << ID_BITS * (LONGEST - 1 - k)
            if k == self.sizes[0] - 1:
                wanted = reaches.copy()
        if self.sizes[0] > 1:
            first, rest = first[wanted], rest[wanted]
        path = first << ID_BITS | np.where(self.has_burst[first], rest >> ID_BITS * (LONGEST - 2), 0)
        for (p, r), n in zip(*counted(path, rest)):
            container = self.containers.get(p)
            if container is None:
                container = self.containers[p] = {}
            container[r] = container.get(r, 0) + n
        if self.sizes[-1] > 2:
            for p in [p for p, c in self.containers.items() if len(c) > self.burst and not self.has_burst[p >> ID_BITS]]:
                self.has_burst[p >> ID_BITS] = True
                for r, n in self.containers.pop(p).items():
                    self.containers.setdefault(p | r >> ID_BITS * (LONGEST - 2), {})[r] = n

    def spill(self, everything: bool = False) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Sorted runs of prefixes, rests and counts: everything, or the largest containers once there is too much."""
        held = sum(map(len, self.containers.values()))
        everything |= len(self.vocabulary) > 1 << ID_BITS - 1
        if not everything and held <= self.capacity:
            return
        leaving = []
        for p in sorted(self.containers, key=lambda p: -len(self.containers[p])):
            if not everything and held <= self.capacity // 2:
                break
            leaving.append((p, self.containers.pop(p)))
            held -= len(leaving[-1][1])
        words = pa.array(list(self.vocabulary), pa.binary())
        order = pc.array_sort_indices(words).to_numpy()
        words, rank = words.take(pa.array(order)), np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        size = sum(len(c) for _, c in leaving)
        first = rank[np.repeat([p >> ID_BITS for p, _ in leaving], [len(c) for _, c in leaving]).astype(np.int64)]
        packed = np.fromiter(chain.from_iterable(c for _, c in leaving), np.int64, size)
        n = np.fromiter(chain.from_iterable(c.values() for _, c in leaving), np.int64, size)
        columns = [first, *(rank[packed >> ID_BITS * (LONGEST - 1 - k) & (1 << ID_BITS) - 1] for k in range(1, self.sizes[-1]))]
        if self.sizes[0] == 1:
            yield pa.array([b""]), pa.array([b""]), n.sum(keepdims=True)
        for k in self.sizes:
            full = columns[k - 1] > 0
            keys, counts = summed([c[full] for c in columns[:k]], n[full])
            for i in range(0, len(counts), 1 << 16):
                parts = [words.take(pa.array(c[i : i + (1 << 16)])) for c in keys]
                blank = pa.scalar(b"", pa.binary())
                joined = [pc.binary_join_element_wise(*p, b" ") if len(p) > 1 else p[0] for p in (parts[:2], parts[2:]) if p]
                rest = joined[1] if k > 2 else pa.repeat(blank, len(joined[0]))
                yield joined[0], rest, counts[i : i + (1 << 16)]
        if everything:
            self.clear()


def summed(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of `keys` in order, with their sums of `n`."""
    if not len(n):
        return keys, n
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
    return [k[new] for k in keys], np.add.reduceat(n[order], new)


def counted(path: np.ndarray, rest: np.ndarray) -> tuple[Iterator[tuple[int, int]], list[int]]:
    """Distinct pairs of `path` and `rest` with their counts."""
    keys, n = summed([path, rest], np.ones(len(path), np.int64))
    return zip(*(k.tolist() for k in keys)), n.tolist()


def phrase_counts(docs: DataFrame, sizes: tuple[int, ...], at_least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """`lang`, `phrase`, `size` and `n` of phrases of `sizes` words found `at_least` times.

    If `sizes` starts at 1, the empty phrase has the number of all words.
    """
    known = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def spilled(everything: bool = False) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                for prefix, rest, n in trie.spill(everything):
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), prefix, rest, pa.array(n)], ["lang", "prefix", "rest", "n"])

        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                trie = tries.setdefault(lang, PhraseTrie(sizes, known.value))
                for chunk in chunks(group):
                    trie.add(chunk)
                    yield from spilled()
        yield from spilled(everything=True)

    runs = docs.select("lang", "text").where("text IS NOT NULL").mapInArrow(run, RUNS)
    merged = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    phrase = F.rtrim(F.concat(F.col("prefix").cast("string"), F.lit(" "), F.col("rest").cast("string")))
    return written(merged.select("lang", phrase.alias("phrase"), F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("size"), "n"), "phrases")


def pair_filter(counts: DataFrame) -> np.ndarray:
    """A bitmap of 2**27 bits with those of all phrases of two words set, at most 16 MB."""
    words = F.split("phrase", " ")
    slot = F.xxhash64(words[0]).bitwiseXOR(F.shiftleft(F.xxhash64(words[1]), 1)).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    slots = counts.where("size = 2").select(slot.alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, part in parts:
        at = (bucket - 1) * len(part)
        bits[at : at + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", at_least: int = 30,
                 top: int = 2000, covered: int = 80) -> DataFrame:
    """The `top` phrases of two to four words in each language, with `rank`, counts and `score`.

    A phrase found `a` times is cut in two parts, found `l` and `r` times, where its `score`,
    2,000,000 a / (l + r), is least. A phrase is left out if one longer phrase accounts for
    `covered` percent of it or more. `n` is the language's number of words. A null language counts
    as `und`, null and empty texts hold no words, repeated rows each count, and an empty table gives
    an empty result. Equal scores are ordered by count, then phrase.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    short = phrase_counts(docs, (1, 2), at_least)
    counts = short.unionByName(phrase_counts(docs, (3, 4), at_least, pair_filter(short)))
    found = counts.where("size > 1").withColumnRenamed("n", "a")

    cut = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (l + r)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),
                      i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    longer = (found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    place = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(table(spark, sf_dir, "documents"))
