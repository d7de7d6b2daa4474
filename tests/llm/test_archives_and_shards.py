"""Archives and shards give back exactly what was written."""

from __future__ import annotations

import io

import pytest

from caseflow.llm import sharding, warc

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://x.test/{i}\r\nä", f"<p>page {i}</p>" * (i % 50)) for i in range(200)]
    rows += [(500, None, None), (501, "", ""), (502, "u", "same"), (503, "u", "same"), (503, "u", "same"), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 AS digest")
    archives = warc.write_archives(pages, f"{tmp_path.as_uri()}/warc", limit=2000)
    assert archives.agg({"records": "sum"}).first()[0] == len(rows) and archives.count() > 4
    records = warc.read_archives(archives).collect()
    last = {}
    for i, _, html in rows:
        payload = (html or "").encode()
        last[payload] = max(last.get(payload, -1), -1 if i is None else i)
    wanted = [(i, len(p := (h or "").encode()), warc.digest_of(p), None if i in (None, last[p]) else last[p]) for i, _, h in rows]
    key = lambda r: str(r)
    assert sorted(((r.id, r.payload_bytes, r.payload_digest, r.refers_to) for r in records), key=key) == sorted(wanted, key=key)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in records)
    assert {bytes(r.payload) for r in records if r.payload is not None} == set(last)
    nothing = warc.write_archives(pages.limit(0), f"{tmp_path.as_uri()}/none")
    assert warc.read_archives(nothing).count() == 0


def test_damaged_records_are_refused():
    good = warc.record(1, "http://x.test/", b"payload", None)
    assert warc.parse(good)[0] == 1
    for bad in (good[:-5], good.replace(b"payload", b"changed"), good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(ValueError):
            warc.parse(bad)
    file = io.BytesIO()
    warc.write_archive(file, iter([good] * 3), 1 << 20)
    assert list(warc.read_archive(io.BytesIO(file.getvalue()))) == [good] * 3
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(file.getvalue()[:-3])))


def test_shards_keep_all_rows_in_a_new_order(spark, documents, tmp_path):
    rows = [(i, f"text {i}" * (i % 9)) for i in range(500)] + [(None, None), (7, "again"), (7, "again")]
    docs = documents(rows).selectExpr("*", "1 AS shard", "2 AS slot")
    placed = sharding.shuffled_shards(docs, str(tmp_path / "a"), 6, bucket_bytes=2000).collect()
    assert sorted(((r.row.doc_id, r.row.text) for r in placed), key=str) == sorted(rows, key=str)
    for shard in range(6):
        inside = sorted((r.slot, r.row.doc_id) for r in placed if r.shard == shard)
        assert [slot for slot, _ in inside] == list(range(len(inside)))
        assert [i for _, i in inside if i] != sorted(i for _, i in inside if i)
    shard = lambda n: {r.doc_id: r.s for r in docs.select("doc_id", sharding.shard_of(docs.doc_id, n).alias("s")).collect()}
    before, after = shard(6), shard(7)
    assert all(after[i] in (before[i], 6) for i in before) and 6 in after.values()
    assert sharding.shuffled_shards(docs.limit(0), str(tmp_path / "b"), 6).count() == 0
