"""A contact feed over several deliveries, with records made up for the test."""

from __future__ import annotations

import random

from caseflow.streaming import contacts
from helpers import d, rows


def test_totals_do_not_depend_on_how_records_arrive(spark, tmp_path):
    draw = random.Random(4)
    records = [{"session_id": i, "participant_id": draw.randrange(3), "service_type": draw.choice(["Legal", "legal ", "Outreach"]),
                "record_kind": "contact", "session_date": d(draw.choice(["2025-01-31", "2025-02-01", "2019-05-05", "2060-01-01", None])),
                "successful_contact": draw.choice(["Yes", " yes", "No", None]), "total_minutes": draw.choice([None, 5, 60])}
               for i in range(120)]
    source, feed, as_of = f"{tmp_path}/contact_sessions.parquet", f"{tmp_path}/feed", d("2026-01-15")
    delivered = []
    for batch in (records[:50], records[40:90] + records[:5], records[:1], records[90:]):
        delivered += batch
        rows(spark, "contact_sessions", batch).coalesce(1).write.mode("append").parquet(source)
        got = contacts.take_in(spark, source, feed, as_of, files_per_batch=1)
        good = rows(spark, "contact_sessions", delivered).filter("session_date <= '2027-01-15'")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, contacts.monthly_totals(good).collect()))
    again = contacts.take_in(spark, source, feed, as_of)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    bad = {r.session_id: r.reason for r in contacts.quarantined(spark, feed).collect()}
    assert bad == {r["session_id"]: "session date in the far future" if r["session_date"] else "no session date"
                   for r in records if r["session_date"] in (None, d("2060-01-01"))}
    assert again.groupBy().sum("sessions").first()[0] + len(bad) == len(records)
