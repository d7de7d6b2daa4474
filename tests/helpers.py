"""Builders of small source tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from caseflow.context import Context
from caseflow.sources.tables import SCHEMAS, WORKSHEETS, SourceTables, schema_of


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def rows(spark, name, records):
    """A source table from dicts; unnamed columns are NULL."""
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(full, schema)


def make_ctx(spark, t1="2025-01-01", t2="2025-12-31", as_of="2026-01-15", **tables):
    frames = {name: rows(spark, name, recs) for name, recs in tables.items()}
    for name, recs in tables.items():
        assert name in SCHEMAS | WORKSHEETS, name
    return Context(spark, SourceTables.from_frames(spark, frames), d(t1), d(t2), d(as_of))


def person(pid, **kw):
    base = {"participant_id": pid, "first_name": "Ana", "last_name": "Test", "addresses": [], "custody_history": [],
            "created_at": dt.datetime(2020, 1, 1)}
    base.update(kw)
    return base
