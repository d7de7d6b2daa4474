"""Collocations of texts made up for the test, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from caseflow.llm import phrases


def plain_counts(text, sizes=(1, 2, 3, 4)):
    found = Counter()
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
        words = re.findall(r"[^\x20\x09]+", piece)
        found.update(tuple(words[i : i + k]) for k in sizes for i in range(len(words) - k + 1))
    return found


def plain_collocations(docs, at_least, top):
    counts = defaultdict(Counter)
    for text, lang in docs:
        counts["und" if lang is None else lang].update(plain_counts(text))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 80 * a for q, b in found.items()
                   if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def made_up_texts(n, draw):
    # Invented words and separators, some of them unusual, drawn so that sequences repeat.
    words = ["a", "B", "b", "É", "é\xa0x", "the the", "of the day", "x\x1cy", "#", "."]
    return ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", "\n", ", ", "\r"]) for _ in range(draw.randrange(60)))
            for _ in range(n)]


def test_collocations_match_plain_counting(spark):
    draw = random.Random(13)
    docs = [(t, draw.choice(["en", "de", None, "und"])) for t in made_up_texts(120, draw)]
    docs += [(None, "en"), ("", None), (" \n\t", "fr"), ("la la la", "fr"), ("so long " * 5000, "en")]
    table = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 AS n", "2 AS rank", "'x' AS phrase")
    for top in (5, 2000):
        got = phrases.collocations(table.repartition(5), at_least=6, top=top).collect()
        assert sorted(map(tuple, got)) == plain_collocations(docs, 6, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_trie_keeps_counts_when_it_bursts_and_spills():
    draw = random.Random(1)
    texts = made_up_texts(80, draw)
    for sizes in ((1, 2), (3, 4)):
        trie, got = phrases.PhraseTrie(sizes, capacity=40, burst=3), Counter()
        for i, text in enumerate(texts):
            for chunk in phrases.chunks([text.encode()], size=20):
                trie.add(chunk)
            for prefix, rest, n in trie.spill(everything=i == len(texts) - 1):
                words = [b" ".join(p).strip() for p in zip(prefix.to_pylist(), rest.to_pylist())]
                assert words == sorted(words, key=lambda p: p.split(b" "))
                got.update(dict(zip(words, n.tolist())))
        total = Counter({(): sum(plain_counts("\n".join(texts), (1,)).values())} if sizes[0] == 1 else {})
        assert got == {" ".join(p).encode(): n for p, n in (plain_counts("\n".join(texts), sizes) + total).items()}


def test_filter_holds_frequent_pairs(spark):
    rows = [("en", f"é{i} b{i}", 2, 30) for i in range(500)] + [("en", "é0", 1, 90)]
    bits = phrases.pair_filter(spark.createDataFrame(rows, "lang string, phrase string, size int, n long"))
    trie = phrases.PhraseTrie((3, 4), bits)
    ids, _ = phrases.word_ids("\n".join(r[1] for r in rows[:-1]).encode(), trie.vocabulary)
    assert trie.frequent(ids)[::2].all() and trie.frequent(ids)[1::2].sum() <= 1
    assert np.unpackbits(bits).sum() >= 498
