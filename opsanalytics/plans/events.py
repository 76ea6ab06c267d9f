"""Forwarded application events and mail flow: deduplicating ingest, descriptions,
word search, hourly error counts and the abnormal undelivered-mail alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.functions.text import has_word
from opsanalytics.functions.timecols import floor_to, ts_lit
from opsanalytics.schemas import FORWARDED_LOG
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.session import fresh_dir
from opsanalytics.sources.stored import ingest_dedup
from opsanalytics.tables import read_table, table_path

RECORD_KEY = ["record_id", "machine_name", "log_name"]
FILE_ORDER = ["_file", "_row"]


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the position of each row in its source file (file name, row index)."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def event_catalog(forwarded_log: DataFrame) -> DataFrame:
    """What each event id is about, (id, description): the provider and task that most of its events name."""
    task = F.concat(F.lit(", task "), F.when(~F.lower(F.trim("task")).isin("", "none"), F.trim("task")))
    named = forwarded_log.groupBy("id", F.concat(F.trim("provider"), F.coalesce(task, F.lit(""))).alias("description")).agg(
        F.count("*").alias("events")).filter("description is not null")
    return named.groupBy("id").agg(F.max(F.struct("events", "description")).getField("description").alias("description"))


def describe_events(forwarded_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events with the description that ``catalog`` (id, description) gives their id, else the id as text.

    Ids are unique in the catalog."""
    return forwarded_log.join(catalog, "id", "left").select(
        *forwarded_log.columns, F.coalesce("description", F.col("id").cast("string")).alias("description"))


DESCRIBE_EVENTS_SQL = """
WITH named AS (
  SELECT id, trim(provider) || CASE WHEN lower(trim(task)) NOT IN ('', 'none') THEN ', task ' || trim(task) ELSE '' END AS description,
         count(*) AS events
  FROM forwarded_log GROUP BY ALL),
catalog AS (SELECT id, max({'events': events, 'description': description}).description AS description
            FROM named WHERE description IS NOT NULL GROUP BY id)
SELECT f.*, coalesce(description, CAST(id AS VARCHAR)) AS description FROM forwarded_log f LEFT JOIN catalog USING (id)
"""


def search_event_messages(forwarded_log: DataFrame, terms: list[str] = ("service", "stopped")) -> DataFrame:
    """Events whose message holds every term as a whole word (any case)."""
    found = F.lit(True)
    for t in terms:
        found = found & has_word("messages", t)
    return forwarded_log.filter(F.col("messages").isNotNull() & found).select(
        "record_id", "machine_name", "log_name", "time_created", "id", "messages")


def error_event_hourly(forwarded_log: DataFrame) -> DataFrame:
    """Error-level events counted per UTC hour and exact message text."""
    return forwarded_log.filter(F.lower(F.trim("level")) == "error").groupBy(
        F.date_trunc("hour", "time_created").alias("hour"), "messages").agg(F.count(F.lit(1)).alias("events"))


ERROR_EVENT_HOURLY_SQL = """
SELECT date_trunc('hour', time_created) AS hour, messages, count(*) AS events
FROM forwarded_log WHERE lower(trim(level)) = 'error' GROUP BY 1, 2
"""

SEARCH_EVENT_MESSAGES_SQL = """
WITH w AS (SELECT *, regexp_split_to_array(lower(messages), '[^[:alnum:]]+') AS ws FROM forwarded_log)
SELECT record_id, machine_name, log_name, time_created, id, messages FROM w
WHERE messages IS NOT NULL AND list_contains(ws, 'service') AND list_contains(ws, 'stopped')
"""


def ingest_forwarded_events(spark: SparkSession, batch: DataFrame, store_path: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Store each forwarded record once: ``batch`` must carry ``_file``/``_row`` positions
    (see :func:`with_file_order`); rows lacking record id or machine go to quarantine.
    The store is partitioned by the event date, which all copies of a record share."""
    return ingest_dedup(spark, batch, store_path, RECORD_KEY, FILE_ORDER, ["record_id", "machine_name"],
                        quarantine_path, partition=("event_date", F.to_date("time_created")))


def read_event_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored forwarded events (input columns; the store is partitioned by ``event_date``)."""
    return spark.read.parquet(store_path).select(*FORWARDED_LOG.fieldNames())


FORWARDED_EVENT_INGEST_SQL = """
SELECT record_id, id, time_created, level, log_name, machine_name, messages, provider, task FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id, machine_name, log_name ORDER BY file_row_number) AS rn
  FROM read_parquet(getvariable('forwarded_log_path'), file_row_number = true))
WHERE rn = 1 AND record_id IS NOT NULL AND machine_name IS NOT NULL
"""


def undelivered_mail(mail_flow: DataFrame, exclude: list[str] = ()) -> DataFrame:
    """Mail that was not delivered (a missing action counts as undelivered), per recipient."""
    action = F.coalesce(F.lower(F.trim("delivery_action")), F.lit(""))
    recipient = F.lower(F.trim("recipient"))
    rows = mail_flow.filter(action != "delivered").withColumn("recipient", recipient).filter(
        F.col("recipient").isNotNull())
    if exclude:
        rows = rows.filter(~F.col("recipient").isin([e.lower().strip() for e in exclude]))
    return rows


def abnormal_mail_flow(mail_flow: DataFrame, as_of: dt.datetime, hours: float = 1000, threshold: int = 100,
                       exclude: list[str] = (), bucket_minutes: int = 30) -> DataFrame:
    """Recipients with more than ``threshold`` undelivered mails in one epoch-aligned 30-minute bucket."""
    end = ts_lit(as_of)
    rows = undelivered_mail(mail_flow.filter(
        (F.col("ts") > end - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")) & (F.col("ts") <= end)), exclude)
    counts = rows.groupBy("recipient", floor_to("ts", bucket_minutes).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("undelivered"))
    return counts.filter(F.col("undelivered") > threshold)


ABNORMAL_MAIL_FLOW_SQL = """
SELECT lower(trim(recipient)) AS recipient,
       make_timestamptz(epoch_us(ts) // 1800000000 * 1800000000) AS bucket_start, count(*) AS undelivered
FROM mail_flow
WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 1000 HOUR AND ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND coalesce(lower(trim(delivery_action)), '') <> 'delivered' AND recipient IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 100
"""


# --- jobs over a folder of tables -------------------------------------------------------------


def describe_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every forwarded event, described by a catalog made from the log itself."""
    log = read_table(spark, folder, "forwarded_log")
    return describe_events(log, event_catalog(log))


def search_event_messages_job(spark: SparkSession, folder: str, terms: list[str] = ("service", "stopped"),
                              ) -> DataFrame:
    return search_event_messages(read_table(spark, folder, "forwarded_log"), terms)


def error_event_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return error_event_hourly(read_table(spark, folder, "forwarded_log"))


def forwarded_event_ingest_job(spark: SparkSession, folder: str, store_path: str | None = None,
                               quarantine_path: str | None = None) -> DataFrame:
    """Load the forwarded log into the event store (empty unless ``store_path`` is given)
    and return the stored table."""
    store = store_path or fresh_dir(spark, "forwarded-events")
    quarantine = quarantine_path or store + "-rejects"
    batch = with_file_order(spark.read.schema(FORWARDED_LOG).parquet(table_path(folder, "forwarded_log")))
    ingest_forwarded_events(spark, batch, store, quarantine)
    return read_event_store(spark, store)


def abnormal_mail_flow_job(spark: SparkSession, folder: str, as_of=None, hours: float = 1000,
                           threshold: int = 100) -> DataFrame:
    return abnormal_mail_flow(read_table(spark, folder, "mail_flow"), resolve_as_of(spark, as_of), hours, threshold)
