"""Monthly session totals of each client, kept current while contact records arrive.

Two streams read the records.  One writes bad records aside with a reason.  The other
drops copies by session id and keeps the totals in Spark's state store.  Each
batch appends the new totals of the clients and months it changed.  Totals are absolute, so
a batch that is written again after a stop changes nothing, and neither does the order
in which records arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_yes, norm
from ..sources.tables import schema_of

KEYS = ["participant_id", "service_type", "month"]
TOTALS = ["sessions", "successful_sessions", "minutes", "latest_session"]
#: Session ids and totals are too many for executor memory in the long run.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def problem(as_of: dt.date) -> Column:
    """Why a record cannot be counted; NULL for a good one."""
    day = F.col("session_date")
    return F.when(day.isNull(), "no session date").when(day > F.date_add(F.lit(as_of), 365), "session date in the far future")


def monthly_totals(records: DataFrame) -> DataFrame:
    """Totals per client, service type and month; copies of a session count once.  Works on tables and streams."""
    return records.select(
        "session_id", "participant_id", norm("service_type").alias("service_type"),
        F.trunc("session_date", "month").alias("month"), is_yes("successful_contact").alias("ok"), "total_minutes", "session_date"
    ).dropDuplicates(["session_id"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("ok").alias("successful_sessions"),
        F.sum(F.coalesce("total_minutes", F.lit(0))).alias("minutes"), F.max("session_date").alias("latest_session"))


def take_in(spark: SparkSession, source: str, root: str, as_of: dt.date, files_per_batch: int = 1000) -> DataFrame:
    """Count every record of ``source`` that has not been counted yet, and return the current totals.

    ``source`` is a folder of Parquet files or a single one.  ``root`` holds the feed: its
    totals, the quarantined records and the streams' progress, from which the next call
    goes on.  It must lie where all executors see it.
    """
    # Spark streams a single file only if it is named by a pattern.
    folder, name = source.rsplit("/", 1)
    records = (spark.readStream.schema(schema_of("contact_sessions")).option("maxFilesPerTrigger", files_per_batch)
               .parquet(f"{folder}/{{{name}}}").withColumn("reason", problem(as_of)))

    def append_totals(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{root}/totals")

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STATE_STORE)
    try:
        bad = records.filter("reason IS NOT NULL").dropDuplicates(["session_id"]).writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{root}/progress/quarantine").format("parquet").start(f"{root}/quarantine")
        good = monthly_totals(records.filter("reason IS NULL")).writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{root}/progress/totals").outputMode("update").foreachBatch(append_totals).start()
    finally:
        spark.conf.set(setting, before)
    for stream in (bad, good):
        stream.awaitTermination()
    return current_totals(spark, root)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals of each client, service type and month."""
    latest = spark.read.parquet(f"{root}/totals").groupBy(*KEYS).agg(F.max_by(F.struct(*TOTALS), "batch").alias("t"))
    return latest.select(*KEYS, "t.*")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Records left out of the totals, with the reason."""
    return spark.read.parquet(f"{root}/quarantine")


# DuckDB SQL for the default as_of.
CONTACT_FEED_SQL = """
SELECT participant_id, lower(trim(service_type)) AS service_type, CAST(date_trunc('month', session_date) AS DATE) AS month,
       count(*) AS sessions, count(*) FILTER (lower(trim(successful_contact)) = 'yes') AS successful_sessions,
       CAST(sum(coalesce(total_minutes, 0)) AS BIGINT) AS minutes, max(session_date) AS latest_session
FROM (SELECT DISTINCT ON (session_id) * FROM contact_sessions) WHERE session_date <= DATE '2027-01-15'
GROUP BY ALL
"""
