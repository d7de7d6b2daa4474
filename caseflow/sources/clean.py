"""Load the raw exports: check schemas, drop exact copies, quarantine bad rows,
write clean typed tables.

A row is bad when its first column (the id) is NULL, an interval ends before
it starts, or a date lies more than a year after ``as_of`` (a typo decades
ahead).  Bad rows are kept, with the reason, in a quarantine table next to the
clean one; nothing else about a row changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import INTERVALS, SCHEMAS, TABLE_NAMES, SourceTables, schema_of


class SchemaMismatch(ValueError):
    pass


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail when the file's columns or types differ from the declared schema."""
    want = schema_of(name)
    got = df.schema
    want_cols = [(f.name, f.dataType.simpleString()) for f in want.fields]
    got_cols = [(f.name, f.dataType.simpleString()) for f in got.fields]
    if want_cols != got_cols:
        raise SchemaMismatch(f"{name}: expected {want_cols}, found {got_cols}")
    return df


def bad_reason(df: DataFrame, name: str, as_of: dt.date) -> F.Column:
    """Why a row is bad, or NULL."""
    first = df.columns[0]
    reason = F.when(F.col(first).isNull(), F.lit(f"null {first}"))
    if name in INTERVALS:
        s, e = INTERVALS[name]
        reason = reason.when(F.col(e) < F.col(s), F.lit(f"{e} before {s}"))
    limit = F.lit(as_of + dt.timedelta(days=365))
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            reason = reason.when(F.col(f.name) > limit, F.lit(f"{f.name} more than a year after as_of"))
    return reason


def load_source_tables(spark: SparkSession, source_root: str, output_root: str,
                       as_of: dt.date = dt.date(2026, 1, 15), tables=TABLE_NAMES) -> DataFrame:
    """Clean every source table into ``<output_root>/clean/<table>`` and
    ``<output_root>/quarantine/<table>``; return one summary row per table."""
    src = SourceTables(spark, source_root)
    rows = []
    for name in tables:
        raw = check_schema(src.get(name), name)
        rows_read = raw.count()
        distinct = raw.dropDuplicates()
        flagged = distinct.withColumn("_reason", bad_reason(distinct, name, as_of)).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            flagged.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
                f"{output_root}/clean/{name}")
            flagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.mode(
                "overwrite").parquet(f"{output_root}/quarantine/{name}")
            counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count("_reason").alias("bad")).first()
        finally:
            flagged.unpersist()
        n_distinct, bad = counts["n"], counts["bad"]
        rows.append((name, rows_read, rows_read - n_distinct, bad, n_distinct - bad))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, duplicates bigint, quarantined bigint, rows_written bigint")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the summary of load_source_tables for as_of 2026-01-15
# (a date after 2027-01-15 is more than a year after it).  Built from the
# declared schemas by the same rule: the first column NULL, an interval ending
# before it starts, or a top-level date past the limit marks a bad row.

def _bad_row_sql(name: str) -> str:
    fields = [f.split(" ")[:2] for f in _split_ddl(SCHEMAS[name])]
    conds = [f"{fields[0][0]} IS NULL"]
    if name in INTERVALS:
        s, e = INTERVALS[name]
        conds.append(f"coalesce({e} < {s}, false)")
    conds += [f"coalesce({c} > DATE '2027-01-15', false)" for c, t in fields if t == "date"]
    return " OR ".join(conds)


def _split_ddl(ddl: str) -> list:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    return out + [cur.strip()]


LOAD_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {_bad_row_sql(t)}) AS quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE NOT ({_bad_row_sql(t)})) AS rows_written"""
    for t in TABLE_NAMES)
