"""Benchmark hits against a window-by-window search."""

from __future__ import annotations

import random
import re

from caseflow.llm import decontamination


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, size):
    words, covered, found = plain_words(text), set(), set()
    for item, other in items:
        w = plain_words(other)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            gram = w[i : i + size]
            for j in range(len(words) - len(gram) + 1):
                if words[j : j + len(gram)] == gram:
                    covered.update(range(j, j + len(gram)))
                    found.add(str(item))
    return len(words), len(covered), sorted(found)


def test_matches_plain_search(spark, documents):
    draw = random.Random(1)
    vocabulary = ["the", "of", "and", "Élan", "über", "x1", "longest-word", "a_b"]
    sentence = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, k=n))
    items = [(i, sentence(draw.choice([2, 4, 5, 9]))) for i in range(12)]
    items += [(20, items[0][1]), (21, ""), (22, None), (23, "..."), (24, "the the the the the the")]
    texts = [sentence(draw.choice([1, 3, 20, 80])) for _ in range(40)]
    texts += [f"{sentence(5)} {items[i][1].upper()} {sentence(3)}" for i in range(12)] + [None, "", "!!", "the " * 30]
    rows = list(enumerate(texts))
    tests = spark.createDataFrame(items, "item_id long, text string")
    for blocks in (500_000, 7):
        got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in
               decontamination.hits(documents(rows), tests, size=4, broadcast_windows=blocks).collect()}
        assert got == {i: plain_hits(t, items, 4) for i, t in rows}


def test_empty_tables_repeated_rows_and_clashing_columns(spark, documents):
    tests = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = documents([(1, "one two three four"), (1, "one two three four"), (None, "one two three")])
    docs = docs.selectExpr("*", "0 AS id", "0 AS items", "0 AS w")
    assert sorted(r.n_hit for r in decontamination.hits(docs, tests).collect()) == [3, 3, 3]
    assert [r.n_hit for r in decontamination.hits(docs, tests.limit(0)).collect()] == [0, 0, 0]
    assert decontamination.hits(docs.limit(0), tests).count() == 0
