"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "river village boat morning leave carry noon speak house winter garden letter bread stone light cloud road horse field song"


def test_stages_take_effect(spark, documents, tmp_path):
    import random
    draw = random.Random(8)
    prose = lambda n: " ".join("the " + w if draw.random() < 0.3 else w for w in draw.choices([f"{a}{b}" for a in WORDS.split() for b in ("", "s", "ly")], k=n))
    passage = prose(14)
    texts = {i: prose(60) for i in range(30)}
    texts |= {100: texts[3], 101: texts[3].upper(), 102: f"{prose(40)} {passage} {prose(40)}", 103: "", 104: None,
              105: " ".join(f"{w.upper()}*#$!!" for w in prose(40).split()), 106: f"{prose(50)} write to ann@mail.test"}
    documents(list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    import numpy as np
    got = {r.id: library.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {**{i: texts[i] for i in range(30)}, 106: texts[106].replace("ann@mail.test", "<email>")}
