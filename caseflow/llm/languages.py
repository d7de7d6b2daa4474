"""Languages of a text as a mixture.

Every language has a distribution over hashed four-byte sequences, counted over all labelled texts. A
text is read as a mixture of languages: expectation-maximisation estimates the share of each. Languages
join one by one, and only while the gain in likelihood exceeds the price of another share, so that
names and quotations do not make a text multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import table

BITS = 16
WIDTH = 4
#: ASCII characters other than letters become blanks.
PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"


@dataclass
class Model:
    """Language names, and the probability of every hashed sequence (rows) in each language (columns)."""

    names: list[str]
    likely: np.ndarray


def sequences(text: str, size: int = 1 << 20) -> np.ndarray:
    """How often each hash of four successive bytes occurs in the lower-case text; the rest is zero."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(PLAIN) + b"  "
    counts = np.zeros(1 << BITS, np.int64)
    for i in range(0, len(data) - WIDTH + 1, size):
        counts += np.bincount(hashes(data[i : i + size + WIDTH - 1]), minlength=1 << BITS)
    return counts


def hashes(data: bytes) -> np.ndarray:
    """A number of BITS bits for every four successive bytes that are not all blank."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    windows = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return (windows[windows != 0x20202020] * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", shared: float = 0.05) -> Model:
    """The model of all rows with a text and a language; a table without any gives a model without languages.

    A part `shared` of every distribution is common to all languages, which keeps a rare sequence
    from deciding alone. The driver receives 65,536 counts a language, however many texts there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang] = found.get(lang, 0) + sequences(text)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(at)), pa.array(at), pa.array(counts[at])], ["lang", "slot", "n"])

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = labelled.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums.lang.unique())
    counts = np.zeros((1 << BITS, len(names)))
    counts[sums.slot, pd.Categorical(sums.lang, names).codes] = sums.n
    own = counts / np.maximum(1, counts.sum(0))
    common = (own.mean(1, keepdims=True) if names else own) + 2.0**-BITS
    return Model(names, (1 - shared) * own + shared * common / 2)


def shares(likely: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) by expectation-maximisation, and the text's log likelihood."""
    found = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(rounds if len(found) > 1 else 0):
        found *= (counts / (likely @ found)) @ likely / counts.sum()
    return found, float(counts @ np.log(likely @ found))


def mixture(text: str | None, model: Model, price: float = 4.0) -> dict[str, float]:
    """The languages of a text with their shares, the largest first; none for a text without letters.

    A further language must raise the log likelihood by `price` times the logarithm of the number of
    sequences. Each byte lies in four sequences, so the likelihood counts a quarter.
    """
    if not model.names or not text or not any(map(str.isalpha, text)):
        return {}
    counts = sequences(text)
    at = np.flatnonzero(counts)
    likely, counts = model.likely[at], counts[at]
    total = counts.sum()
    chosen = [int(np.argmax(counts @ np.log(likely)))]
    found, best = shares(likely[:, chosen], counts)
    while True:
        # The likelihood is concave in the shares, so its slope bounds what a language can add.
        most = (counts / (likely[:, chosen] @ found)) @ likely - total
        needed = price * WIDTH * np.log(total + 1)
        trials = [(shares(likely[:, [*chosen, i]], counts), i) for i in np.flatnonzero(most > needed).tolist() if i not in chosen]
        (new, value), i = max(trials, key=lambda t: t[0][1], default=((found, best), -1))
        if value - best <= needed:
            break
        chosen, found, best = [*chosen, i], new, value
    order = np.argsort(-found, kind="stable")
    return {model.names[chosen[i]]: float(found[i]) for i in order}


def languages(text: Column, model: Model) -> Column:
    """The languages and shares of a text column as an array of structs, the largest share first.

    Null and empty texts and those without a letter have an empty array. Texts are read whole, in
    memory that does not depend on their length.
    """
    known = SparkSession.active().sparkContext.broadcast(model)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([[{"lang": k, "share": v} for k, v in mixture(t, known.value).items()] for t in part])

    return F.pandas_udf(run, "array<struct<lang: string, share: double>>")(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of every document and its share, learned from four fifths of the documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    found = docs.select("doc_id", "held_out", languages(F.col("text"), train(docs.where("NOT held_out"))).alias("languages"))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.least(F.coalesce(main["share"], F.lit(0.0)), F.lit(1.0)).alias("score"), "languages")
