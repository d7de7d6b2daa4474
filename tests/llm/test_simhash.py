"""SimHash links and components against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from caseflow.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius=2):
    """{id: smallest id reachable} by comparing every pair."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= radius and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_matches_all_pairs(documents):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "CAFÉ"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([4, 30, 200]))) for _ in range(40)]
    for t in texts[:25]:
        words = t.split()
        words[draw.randrange(len(words))] = "changed"
        texts += [" ".join(words), t.upper(), t.replace(" ", "\n\t")]
    texts += [None, "", " \n", "one", "one two", "one two", "no break space here now"]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    got = {r.id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert {i: r.fp % (1 << 64) for i, r in got.items()} == dict(prints)
    assert {i: r.component for i, r in got.items()} == plain_components(prints)


def test_links_chains_of_fingerprints(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(30)]
    chain = []
    for x in base:
        for _ in range(12):
            chain.append(x)
            x ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
    prints = [(i, x) for i, x in enumerate(dict.fromkeys(chain))]
    signed = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for _, x in prints], "fp long")
    roots = {r.node % (1 << 64): r.root for r in simhash.components(simhash.links(signed, tile=8)).collect()}
    wanted = plain_components(prints)
    groups = lambda of: {frozenset(x for i, x in prints if of(i, x) == g) for g in {of(i, x) for i, x in prints}}
    assert groups(lambda i, x: roots.get(x, x)) == groups(lambda i, x: wanted[i])


def test_large_group_gives_few_edges():
    group = np.array([1 << i | 1 << j for i in range(64) for j in range(i)], np.uint64)
    assert len(simhash.forest(group, group, 4)) == len(group) - 1


def test_repeated_rows_and_empty_table(spark, documents):
    rows = documents([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, None)]).selectExpr("*", "1 AS fp", "2 AS id")
    got = sorted(simhash.near_duplicates(rows).select("id", "component").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1), (1, 1), (2, 1), (None, None)]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_one_row_of_each_group_stays(documents):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "A B C D E"), (3, "something else entirely here"), (None, "a null id and its text"),
            (None, "a null id and its text"), (4, None), (5, "")]
    kept = simhash.without_near_duplicates(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted({rows[0], rows[3], rows[4], rows[6]}, key=str)
    assert simhash.without_near_duplicates(documents([])).count() == 0
