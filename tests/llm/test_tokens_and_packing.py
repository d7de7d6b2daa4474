"""Token counts and packed sequences against the tokenizer library."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseflow.llm import packing, token_counts

PARTS = ["the", "ing", "Σ", "ς", "e\u0301", "İ", "'s", "'ll", "1", "²", "-", "—", " ", "  ", "\n", "\x1c", "\xa0",
         "<|endoftext|>", "<|", "日本", "👍🏽", "\u200b", "\u0301", "\x00"]


def texts(n, longest=30):
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randrange(longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_counts_match_library(documents, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [*enumerate(texts(400)), (900, None), (900, None), (901, "x" * 5000), (902, "word " * 3000)]
    docs = documents(rows).selectExpr("*", "1 AS n_tokens", "2 AS row")
    wanted = sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    for chunk in (1 << 18, 7):
        found = token_counts.token_counts(docs, path, chunk=chunk).collect()
        assert sorted((r.id, r.n_bytes, r.n_tokens) for r in found) == wanted
    assert token_counts.token_counts(documents([]), path).count() == 0
    # Tokens before a chunk are those of the text up to the last white space in front of it.
    whole = dict(rows)
    for r in found:
        text = whole[r.id] or ""
        assert len(r.tokens_before) == max(1, -(-len(text) // 7))
        for i, n in list(enumerate(r.tokens_before))[:40]:
            ends = [m.end() for m in token_counts.SPACE.finditer(text[: i * 7])]
            assert n == len(library.encode(text[: ends[-1]] if ends else "", add_special_tokens=False).ids)


def test_maps_of_chunks_compose_in_any_grouping(folder):
    counter = token_counts.load(os.path.join(folder, "word_bpe_49k.json"))
    for text in texts(200, 60):
        maps = [counter.chunk(text[i : i + 5]) for i in range(0, len(text), 5)]
        left = list(itertools.accumulate(maps, counter.compose))
        assert counter.scan(maps) == left
        if maps:
            assert left[-1][0] + counter.count(left[-1][1]) == counter.count(text)


def test_packed_pieces_give_the_documents_back(documents, folder):
    path, capacity = os.path.join(folder, "byte_bpe_50k.json"), 24
    library = Tokenizer.from_file(path)
    rows = [*enumerate(texts(300, 60)), (900, None), (901, "word " * 500)]
    pieces = packing.pack(documents(rows).repartition(5), path, capacity).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    joined, places = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.id, p.piece)):
        assert p.start == len(joined[p.id]) and len(p.ids) == 4 * p.length
        joined[p.id] += np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence].append((p.offset, p.length))
        assert len(ids[p.id]) > capacity or p.piece == 0
        assert p.length == capacity or p.piece == 0
    assert joined == ids
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert packing.pack(documents([]), path).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once(seed):
    draw, capacity = random.Random(seed), 50
    counts = {length: draw.choice([1, 2, 7, 300]) for length in draw.sample(range(1, 51), draw.randrange(1, 50))}
    used, filled = defaultdict(set), defaultdict(int)
    for length, rank, n, each, first, offset in packing.plan(counts, capacity):
        for i in range(n):
            assert rank + i not in used[length]
            used[length].add(rank + i)
            filled[first + i // each] += length
            assert offset + (i % each + 1) * length <= capacity
    assert {k: set(range(n)) for k, n in counts.items()} == used
    assert max(filled.values()) <= capacity
    floor = sum(k * n for k, n in counts.items()) / capacity
    assert len(filled) <= max(1.5 * floor + 1, sum(n for k, n in counts.items() if 2 * k > capacity) * 1.1 + 1)


def test_last_piece_of_a_length_joins_a_shorter_one():
    for counts, sequences in (({400: 1, 350: 1}, 1), ({400: 3, 350: 1}, 2), ({400: 1}, 1), ({500: 1, 400: 1, 350: 2}, 2)):
        assert len({s + i // each for _, _, n, each, s, _ in packing.plan(counts, 1024) for i in range(n)}) == sequences, counts
