"""Packing tokenised documents into training sequences of fixed capacity.

Which documents share a sequence depends on their lengths alone, so the packing is planned on
the table of lengths and their counts, which has one row for each length up to the capacity
however many documents there are. Pieces above a third of the capacity go first: at most two fit
a sequence, and each is matched with the longest partner that still fits. Shorter pieces then go
where the smallest sufficient gap is left. The plan names ranges of pieces of equal length; every
piece finds its own place from its number within that length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.shared import table, written
from caseflow.llm.token_counts import byte_letters

#: How byte-level BPE cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of the file `path`, made once in each Python process."""
    if path not in LOADED:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"] != BYTE_LEVEL:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        LOADED[path] = tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return LOADED[path]


BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
LOADED: dict[str, tiktoken.Encoding] = {}


def tokenised(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most `capacity` tokens, numbered within their task and length (`task`, `nth`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(tokenizer)
        end, task, seen = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), Counter()
        names = ["id", "piece", "start", "length", "ids", "task", "nth"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        for batch in batches:
            rows, held = [], 0
            for id_, text in zip(batch.column(0), batch.column(1)):
                ids = known.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((id_.as_py(), piece, a, b - a, ids[4 * a : 4 * b], task, seen[b - a]))
                    seen[b - a] += 1
                held += len(ids)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "id long, piece int, start long, length long, ids binary, task int, nth long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of equal pieces and their places: `length, rank, n, each, sequence, offset`.

    The pieces of `length` with numbers from `rank` to `rank + n - 1` go to the sequences from
    `sequence` on, `each` to a sequence, the first of them at `offset`.
    """
    left = {length: n for length, n in counts.items() if n}
    groups: dict[int, list] = defaultdict(list)  # by gap: [contents, sequences alike]
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        n = left[length]
        at = bisect_left(large, capacity - length + 1) - 1
        if at >= 0 and large[at] == length and n == 1:  # the last of its length needs a shorter partner
            at -= 1
        if at < 0:
            contents = ((length, 1),)
        elif (partner := large[at]) == length:
            contents, n = ((length, 2),), n // 2
        else:
            contents, n = ((length, 1), (partner, 1)), min(n, left[partner])
        groups[capacity - sum(a * b for a, b in contents)].append((contents, n))
        for size, each in contents:
            left[size] -= n * each
            if not left[size]:
                large.remove(size)
                del left[size]
    gaps = sorted(groups)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            contents, alike = groups[gap].pop() if at < len(gaps) else ((), n)
            if at < len(gaps) and not groups[gap]:
                gaps.pop(at)
                del groups[gap]
            each = min(gap // length, n)
            filled = min(alike, n // each)
            n -= filled * each
            for rest, more, many in ((gap - each * length, ((length, each),), filled), (gap, (), alike - filled if contents else 0)):
                if many:
                    if rest not in groups:
                        insort(gaps, rest)
                    groups[rest].append((contents + more, many))
    places, ranks, sequence = [], Counter(), 0
    for _, alike in sorted(groups.items()):
        for contents, many in alike:
            offset = 0
            for length, each in contents:
                places.append((length, ranks[length], many * each, each, sequence, offset))
                ranks[length] += many * each
                offset += length * each
            sequence += many
    return places


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text", broadcast_rows: int = 5_000_000) -> DataFrame:
    """Every piece of every document with its token ids and its place: `id, piece, start, length, ids, sequence, offset`.

    A document is its tokens and `end_id`; null and empty texts are the end token alone. Only
    documents above `capacity` are cut, and only their first piece may be shorter. Repeated rows
    are packed once each. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = written(tokenised(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    tasks = written(pieces.groupBy("length", "task").count(), "lengths")
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = plan(counts, capacity) or [(0, 0, 0, 1, 0, 0)]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if tasks.count() <= broadcast_rows:
        before = F.broadcast(before)
    # The plan's size depends on the capacity alone.
    ranges = F.broadcast(spark.createDataFrame(places, "of_length long, rank long, n long, each long, first long, from long"))
    number = F.col("before") + F.col("nth")
    nth = number - F.col("rank")
    return (pieces.join(before, ["length", "task"])
            .join(ranges, (F.col("length") == F.col("of_length")) & (nth >= 0) & (nth < F.col("n")))
            .select("id", "piece", "start", "length", "ids",
                    (F.col("first") + F.floor(nth / F.col("each"))).cast("long").alias("sequence"),
                    (F.col("from") + F.pmod(nth, F.col("each")) * F.col("length")).cast("long").alias("offset")))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(table(spark, sf_dir, "documents"), path)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("sequence").alias("sequence_id"), "offset")
