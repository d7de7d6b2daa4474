"""Quality filtering by weak supervision.

Simple rules look at each text and vote that it is good or bad, or abstain. How far each rule can
be trusted is estimated from the votes alone: expectation-maximisation fits a class share and, for
each rule, how often it gives each vote on good and on bad texts. A text's verdict is its posterior
probability of being good, so one wrong rule does not reject it. The fit reads the table of vote
patterns and their counts, whose size depends on the number of rules and not on the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import table, written

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
#: Very common words of English, German, French and Spanish.
COMMON = frozenset(w.encode() for w in (
    "the of and to in is that it for was on with as be at by this from are or an "
    "der die und das von zu mit den ist im ein eine dem nicht auch sich für als "
    "le la les de des et en un une du que est pour dans qui sur pas avec au "
    "el los las y del por con para su al no una se lo como").split())
FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_common long, n_shouted long, n_marked long, n_doubled long")


def measures(text: str | None, window: int = 5) -> tuple[int, ...]:
    """What the rules look at, in the order of FEATURES; a word is a run without ASCII white space."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines, n_dup_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE):
            n_dup_lines += line in lines
            lines.add(line)
    repeated = 0
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) < len(grams):
        counts, end = Counter(grams), 0
        for i, gram in enumerate(grams):
            if counts[gram] > 1:
                repeated += i + window - max(i, end)
                end = i + window
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), n_dup_lines, repeated,
            sum(w.lower() in COMMON for w in words), sum(map(bytes.isupper, words)),
            sum(w[-2:] in (b"!!", b"??") or w == b"|" for w in words), sum(map(bytes.__eq__, words, words[1:])))


def features(text_col: str) -> Column:
    """The measures of a text column as one struct."""
    names = [f.split()[0] for f in FEATURES.split(", ")]

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([measures(t) for t in part], columns=names)

    return F.pandas_udf(run, FEATURES)(F.col(text_col))


def rules(m: str) -> dict[str, Column]:
    """A vote of each rule on the measures in struct column `m`: 1 good, -1 bad, 0 abstains."""
    of = lambda name: F.col(f"{m}.{name}")
    words = F.greatest(of("n_words"), F.lit(1))
    vote = lambda good, bad: F.when(bad, -1).when(good, 1).otherwise(0)
    long_enough = of("n_words") >= 20
    return {
        "symbols": vote(of("n_symbols") / words < 0.05, of("n_symbols") / words > 0.3),
        "word_length": vote((of("word_chars") / words).between(3, 10), ~(of("word_chars") / words).between(2, 15)),
        "repeated_words": vote(of("n_repeat_words") == 0, of("n_repeat_words") / words > 0.1),
        "repeated_lines": vote((of("n_dup_lines") == 0) & long_enough, of("n_dup_lines") > 1),
        "common_words": vote(long_enough & (of("n_common") / words > 0.08), long_enough & (of("n_common") / words < 0.01)),
        "shouting": vote(of("n_shouted") / words < 0.1, of("n_shouted") / words > 0.4),
        "doubled_words": vote(of("n_doubled") / words < 0.05, of("n_doubled") / words > 0.2),
        "markers": vote(of("n_marked") / words < 0.02, of("n_marked") / words > 0.2),
    }


def fit(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100, good_share: float = 0.8,
        trust: float = 0.0) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Log odds of a good text, and for each rule the log likelihood ratio of each vote.

    Starts from the belief that `good_share` are good and that a vote is right nine times in ten, which
    also fixes which class is the good one. One made-up text of each kind keeps all probabilities above
    zero. `trust` adds that many more for each real one, with votes as first believed; it holds the rules
    near that belief where their votes alone would split the texts by something else.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    weights = [{-1: -math.log(9), 0: 0.0, 1: math.log(9)} for _ in range(n_rules)]
    prior = math.log(good_share / (1 - good_share))
    total = sum(n for _, n in patterns)
    believed = {-1: (0.06 * trust * total, 0.54 * trust * total), 0: (0.4 * trust * total,) * 2, 1: (0.54 * trust * total, 0.06 * trust * total)}
    for _ in range(rounds if total else 0):
        good, seen = 1.0, [{v: [1 + n for n in believed[v]] for v in (-1, 0, 1)} for _ in range(n_rules)]
        for votes, n in patterns:
            log_odds = prior + sum(w[v] for w, v in zip(weights, votes))
            p = 1 / (1 + math.exp(-max(-500, min(500, log_odds))))
            good += n * p
            for counts, v in zip(seen, votes):
                counts[v][0] += n * p
                counts[v][1] += n * (1 - p)
        prior = math.log(good / (total + 2 - good))
        weights = []
        for counts in seen:
            sums = [sum(c[i] for c in counts.values()) for i in (0, 1)]
            ratio = {v: math.log(c[0] / sums[0]) - math.log(c[1] / sums[1]) for v, c in counts.items()}
            # A rule may turn out useless but never speaks against its own vote.
            weights.append({-1: min(ratio[-1], 0.0), 0: ratio[0], 1: max(ratio[1], 0.0)})
    return prior, weights


def assess(docs: DataFrame, text_col: str = "text", min_words: int = 10, max_repeated: int = 20,
           threshold: float = 0.5) -> DataFrame:
    """Every row of `docs` as struct `row`, with its measures `m`, `base_failed`, `posterior` and `kept`.

    Texts of fewer than `min_words` words, or with over `max_repeated` percent of their words in
    repeated five-word windows, fail at once; null and empty texts are among them. They take no
    part in the fit. Repeated rows are judged alike, and an empty table gives an empty result.
    """
    measured = written(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                                   features(text_col).alias("m")), "measures")
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > max_repeated * F.col("m.n_words"))
    votes = rules("m")
    counts = measured.where(~failed).groupBy(*(v.alias(k) for k, v in votes.items())).count().collect()
    prior, weights = fit([(tuple(r[:-1]), r[-1]) for r in counts])
    weights = weights or [{-1: 0.0, 0: 0.0, 1: 0.0}] * len(votes)
    log_odds = reduce(lambda a, b: a + b, (
        F.when(v == -1, w[-1]).when(v == 1, w[1]).otherwise(w[0]) for v, w in zip(votes.values(), weights)), F.lit(prior))
    return (measured.withColumn("base_failed", failed).withColumn("posterior", 1 / (1 + F.exp(-log_odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= threshold)))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = assess(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept", "posterior")
