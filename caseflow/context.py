"""Report context: the input tables, the report window and the settings.

A :class:`Context` is immutable in what it computes: the window ``[t1, t2]``
(both ends inclusive), the ``as_of`` date that stands for "today", and the
settings.  Derived tables (the cohort, stints, ...) are built lazily, once per
context, and can be persisted when many metrics reuse them.

``as_of`` replaces the wall clock, so a report run twice gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from typing import Callable, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .sources.tables import SourceTables

DEFAULT_T1 = dt.date(2025, 1, 1)
DEFAULT_T2 = dt.date(2025, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 1, 15)


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


@dataclass(frozen=True)
class Settings:
    """Organisation-specific labels and lists, kept out of the query code."""

    # client_initiated value that marks a linkage as made by agency staff
    staff_label: str = "agency staff"
    # program types whose rows make up the core-program cohort
    core_programs: tuple[str, ...] = ("chd", "community navigation", "violence prevention")
    # court case ids left out of the legal audit (none by default)
    excluded_case_ids: tuple[str, ...] = ()
    # communities reported as their own group in regional counts
    focus_communities: tuple[str, ...] = ()


@dataclass
class Context:
    spark: SparkSession
    tables: SourceTables
    t1: dt.date = DEFAULT_T1
    t2: dt.date = DEFAULT_T2
    as_of: dt.date = DEFAULT_AS_OF
    settings: Settings = field(default_factory=Settings)
    # grant type whose cohort replaces the window cohort (funder reports)
    grant: Optional[str] = None
    # part of that cohort to report on: "core_program" or "diversion"; None for all
    population: Optional[str] = None
    persist: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, t1=DEFAULT_T1, t2=DEFAULT_T2,
                  as_of=DEFAULT_AS_OF, **kw) -> "Context":
        return cls(spark, SourceTables(spark, root), as_date(t1), as_date(t2), as_date(as_of), **kw)

    def with_window(self, t1, t2, as_of=None, grant: Optional[str] = "__same__") -> "Context":
        """A new context over another window; source readers are shared."""
        return replace(
            self,
            t1=as_date(t1),
            t2=as_date(t2),
            as_of=self.as_of if as_of is None else as_date(as_of),
            grant=self.grant if grant == "__same__" else grant,
            _cache={},
        )

    def derived(self, key, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived table once per context; persist it if asked."""
        if key not in self._cache:
            df = build()
            if self.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cache[key] = df
        return self._cache[key]

    def release(self) -> None:
        for df in self._cache.values():
            if df.is_cached:
                df.unpersist()
        self._cache.clear()

    def sql(self, query: str, views: Optional[dict] = None, **args) -> DataFrame:
        """Run an ad-hoc Spark SQL query over the source tables.

        Every source table is visible under its own name, plus ``views``
        (name -> DataFrame, e.g. a cohort); ``args`` are bound as named
        parameters (``:t1`` in the text), so dates are never pasted into it.
        """
        from .sources.tables import TABLE_NAMES
        for name in TABLE_NAMES:
            self.tables.get(name).createOrReplaceTempView(name)
        for name, df in (views or {}).items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(query, args=args or None)

    # shorthand for the source tables
    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self.tables, name)
