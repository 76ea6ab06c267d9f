"""ERP workload reports over login sessions and report orders: logins per quarter
hour, activity against a weekday baseline, daily session and report statistics,
printer use, stalled queues, a queue pivot and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.functions.codes import REPORT_OUTCOME, SESSION_STATUS, decode
from opsanalytics.functions.sql import register
from opsanalytics.functions.timecols import (
    boundaries_between,
    round_to_month,
    round_to_nearest,
    ts_lit,
    whole_units_between,
)
from opsanalytics.operators.baseline import actual_and_baseline
from opsanalytics.operators.relational import bounded_broadcast
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.session import fresh_dir
from opsanalytics.tables import read_table

TOTAL_CLIENT = "_Alla"
DEFAULT_HOLIDAYS = ["2026-01-01", "2026-04-02", "2026-04-03"]


def _days_before(as_of: dt.datetime, days: float) -> F.Column:
    return ts_lit(as_of) - F.expr(f"INTERVAL {int(days * 86400)} SECONDS")


def _status_is(letters: list[str]) -> F.Column:
    return F.lower(F.trim(F.col("status"))).isin([x.lower() for x in letters])


def logins_per_quarter_hour(login_history: DataFrame, as_of: dt.datetime, days: float = 35) -> DataFrame:
    """Normal logins (status ``N``) with a system name, counted per nearest quarter hour."""
    rows = login_history.filter(
        (F.col("login_time") >= _days_before(as_of, days)) & (F.col("login_time") < ts_lit(as_of))
        & (F.trim("status") == "N") & (F.coalesce(F.trim("system_name"), F.lit("")) != ""))
    return rows.groupBy(round_to_nearest("login_time", 15).alias("slot")).agg(F.count(F.lit(1)).alias("logins"))


LOGINS_PER_QUARTER_HOUR_SQL = """
SELECT make_timestamptz((epoch_us(login_time) + 450000000) // 900000000 * 900000000) AS slot, count(*) AS logins
FROM login_history
WHERE login_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 35 DAY
  AND login_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND trim(status) = 'N' AND coalesce(trim(system_name), '') <> ''
GROUP BY 1
"""


def finished_ok_reports_per_quarter_hour(report_runs: DataFrame, as_of: dt.datetime, days: float = 30) -> DataFrame:
    """Successfully finished reports per nearest quarter hour of their end time."""
    rows = report_runs.filter(
        _status_is(["T"]) & (F.col("outcome") == 0)
        & (F.col("date_ended") >= _days_before(as_of, days)) & (F.col("date_ended") < ts_lit(as_of)))
    return rows.groupBy(round_to_nearest("date_ended", 15).alias("slot")).agg(F.count(F.lit(1)).alias("reports"))


def activity_vs_baseline(login_history: DataFrame, report_runs: DataFrame, as_of: dt.datetime,
                         days: float = 30) -> DataFrame:
    """Four series per quarter hour: logins, finished reports, and for each a baseline
    that averages the non-empty quarter hours with the same weekday and hour."""
    logins = logins_per_quarter_hour(login_history, as_of, days).select(
        F.lit("logins").alias("series"), "slot", F.col("logins").alias("value"))
    reports = finished_ok_reports_per_quarter_hour(report_runs, as_of, days).select(
        F.lit("reports").alias("series"), "slot", F.col("reports").alias("value"))
    return actual_and_baseline(logins.unionByName(reports), [], "slot", "series", "value").select(
        "series", "slot", "value")


ACTIVITY_VS_BASELINE_SQL = """
WITH l AS (
  SELECT 'logins' AS series, make_timestamptz((epoch_us(login_time) + 450000000) // 900000000 * 900000000) AS slot,
         count(*)::DOUBLE AS value
  FROM login_history
  WHERE login_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
    AND login_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND trim(status) = 'N' AND coalesce(trim(system_name), '') <> ''
  GROUP BY 2
  UNION ALL
  SELECT 'reports', make_timestamptz((epoch_us(date_ended) + 450000000) // 900000000 * 900000000), count(*)::DOUBLE
  FROM report_runs
  WHERE lower(trim(status)) = 't' AND outcome = 0
    AND date_ended >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
    AND date_ended < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY 2),
b AS (SELECT *, avg(value) OVER (PARTITION BY series, dayofweek(slot), hour(slot)) AS base FROM l)
SELECT series, slot, value FROM b
UNION ALL SELECT series || '_baseline', slot, base FROM b
"""


def user_class(c: str = "user_id") -> F.Column:
    """``S*`` for system users, ``A*`` for administrators, else ``Not A* or S*``."""
    u = F.lower(F.col(c))
    return (F.when(u.startswith("s"), F.lit("S*")).when(u.startswith("a"), F.lit("A*"))
            .otherwise(F.lit("Not A* or S*")))


def session_daily_stats(login_history: DataFrame, as_of: dt.datetime, days: int = 1000) -> DataFrame:
    """Logins and distinct users per completed day, system, client, status and user class,
    plus the same per day with all clients together (client ``_Alla``).

    Each session is counted once under its own client and once under the total, in one
    aggregation; distinct users are counted per group, never summed.
    """
    end_day = as_of.date()
    start_day = end_day - dt.timedelta(days=days)
    return daily_session_groups(login_history.filter(
        (F.col("login_time") >= F.lit(start_day.isoformat()).cast("timestamp"))
        & (F.col("login_time") < F.lit(end_day.isoformat()).cast("timestamp"))))


def daily_session_groups(sessions: DataFrame) -> DataFrame:
    """Daily session statistics over all given sessions (no date window)."""
    status = F.lower(F.trim("status"))
    rows = sessions.select(
        F.to_date("login_time").alias("day"), "system_name",
        F.explode(F.array(F.col("client"), F.lit(TOTAL_CLIENT))).alias("client"),
        status.alias("status"), user_class().alias("user_class"), "user_id")
    return rows.groupBy("day", "system_name", "client", "status", "user_class").agg(
        F.count(F.lit(1)).alias("logins"), F.countDistinct("user_id").alias("users")).select(
        "day", "system_name", "client", "status",
        decode(F.col("status"), SESSION_STATUS, F.col("status")).alias("status_desc"),
        "user_class", "logins", "users")


SESSION_DAILY_STATS_SQL = """
WITH s AS (
  SELECT CAST(timezone('UTC', login_time) AS DATE) AS day, system_name, client, lower(trim(status)) AS status,
         CASE WHEN starts_with(lower(user_id), 's') THEN 'S*' WHEN starts_with(lower(user_id), 'a') THEN 'A*'
              ELSE 'Not A* or S*' END AS user_class, user_id
  FROM login_history
  WHERE login_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 1000 DAY
    AND login_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
u AS (SELECT day, system_name, client, status, user_class, user_id FROM s
      UNION ALL SELECT day, system_name, '_Alla', status, user_class, user_id FROM s)
SELECT day, system_name, client, status,
       CASE status WHEN 'n' THEN 'Normal' WHEN 'u' THEN 'Unknown user'
         WHEN 'c' THEN 'Illegal combination of user and client' WHEN 's' THEN 'Check user status'
         WHEN 'p' THEN 'Illegal password' WHEN 'm' THEN 'Check password parameters'
         WHEN 'x' THEN 'Password expired' WHEN 'e' THEN 'Not allowed to logon at this time (too early)'
         WHEN 'l' THEN 'Not allowed to logon at this time (too late)' ELSE status END AS status_desc,
       user_class, count(*) AS logins, count(DISTINCT user_id) AS users
FROM u GROUP BY day, system_name, client, status, user_class
"""


def report_runtime_stats(report_runs: DataFrame, day: dt.date | None = None,
                         days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Finished reports per day, report and outcome: count, total and integer-mean run
    and queue seconds, plus a ``_Alla`` row per outcome. Days are half-open UTC days;
    ``day`` restricts to one day, ``days`` to a [start, end) range, neither to all days."""
    rows = report_runs.filter(_status_is(["T"]) & F.col("date_ended").isNotNull())
    if day is not None:
        days = (day, day + dt.timedelta(days=1))
    if days is not None:
        rows = rows.filter((F.col("date_ended") >= F.lit(days[0].isoformat()).cast("timestamp"))
                           & (F.col("date_ended") < F.lit(days[1].isoformat()).cast("timestamp")))
    run = F.coalesce(boundaries_between("second", "date_started", "date_ended"), F.lit(0))
    queue = F.coalesce(boundaries_between("second", "order_date", "date_started"), F.lit(0))
    rows = rows.select(
        F.to_date("date_ended").alias("day"),
        F.explode(F.array(F.col("report_name"), F.lit(TOTAL_CLIENT))).alias("report_name"),
        "outcome", run.alias("run"), queue.alias("queue"))
    stats = rows.groupBy("day", "report_name", "outcome").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("run").alias("run_seconds"), F.sum("queue").alias("queue_seconds"))
    return stats.select(
        "day", "report_name", "outcome", "reports", "run_seconds",
        F.expr("run_seconds div reports").alias("mean_run_seconds"),
        "queue_seconds", F.expr("queue_seconds div reports").alias("mean_queue_seconds"))


REPORT_RUNTIME_STATS_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', date_ended) AS DATE) AS day, report_name, outcome,
         coalesce((epoch_us(date_trunc('second', date_ended)) - epoch_us(date_trunc('second', date_started)))
                  // 1000000, 0) AS run,
         coalesce((epoch_us(date_trunc('second', date_started)) - epoch_us(date_trunc('second', order_date)))
                  // 1000000, 0) AS queue
  FROM report_runs WHERE lower(trim(status)) = 't' AND date_ended IS NOT NULL),
u AS (SELECT * FROM r UNION ALL SELECT day, '_Alla', outcome, run, queue FROM r)
SELECT day, report_name, outcome, count(*) AS reports, sum(run)::BIGINT AS run_seconds,
       (sum(run) // count(*))::BIGINT AS mean_run_seconds, sum(queue)::BIGINT AS queue_seconds,
       (sum(queue) // count(*))::BIGINT AS mean_queue_seconds
FROM u GROUP BY 1, 2, 3
"""


REPORT_STATS_HISTORY_SQL = REPORT_RUNTIME_STATS_SQL.replace(
    "date_ended IS NOT NULL",
    "date_ended >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND date_ended < TIMESTAMPTZ '2026-04-01 00:00:00+00'")


HISTORY_COLUMNS = ["day", "report_name", "outcome", "reports", "run_seconds", "mean_run_seconds", "queue_seconds",
                   "mean_queue_seconds"]


def append_daily_partitions(stats: DataFrame, path: str, start: dt.date, end: dt.date) -> None:
    """Write the statistics of the days in [start, end) into a history table partitioned by day.

    Every one of these days is replaced and no other, so rerunning a day never adds copies. Each
    gets a marker row with a null count: a day that has become empty thus loses its old rows."""
    days = stats.sparkSession.range((end - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    (stats.unionByName(days, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_daily_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table without its marker rows."""
    return spark.read.parquet(path).filter("reports is not null").withColumn("day", F.col("day").cast("date")).select(
        *HISTORY_COLUMNS)


def real_printer_jobs(report_runs: DataFrame) -> DataFrame:
    """Report jobs sent to a real printer: not blank, not the default printer, not a file printer."""
    p = F.lower(F.trim("printer"))
    return report_runs.filter(p.isNotNull() & (p != "") & (p != "default") & ~p.startswith("fil"))


def printer_usage(report_runs: DataFrame) -> DataFrame:
    """Printed report jobs per client, description, user and printer."""
    return real_printer_jobs(report_runs).groupBy("client", "description", "user_id", "printer").agg(
        F.count(F.lit(1)).alias("jobs"))


PRINTER_USAGE_SQL = """
SELECT client, description, user_id, printer, count(*) AS jobs FROM report_runs
WHERE lower(trim(printer)) IS NOT NULL AND lower(trim(printer)) NOT IN ('', 'default')
  AND NOT starts_with(lower(trim(printer)), 'fil')
GROUP BY 1, 2, 3, 4
"""


def printer_job_detail(report_runs: DataFrame, as_of: dt.datetime, days: float = 30) -> DataFrame:
    """Printed report jobs of the last ``days`` with the outcome decoded."""
    rows = real_printer_jobs(report_runs).filter(
        (F.col("order_date") >= _days_before(as_of, days)) & (F.col("order_date") < ts_lit(as_of)))
    outcome = F.when(F.col("outcome").isNull(), F.lit("Unknown")).otherwise(
        decode(F.col("outcome"), REPORT_OUTCOME, F.col("outcome").cast("string")))
    return rows.select("order_no", "order_date", "report_name", "user_id", "printer", outcome.alias("outcome_text"))


PRINTER_JOB_DETAIL_SQL = """
SELECT order_no, order_date, report_name, user_id, printer,
       CASE WHEN outcome IS NULL THEN 'Unknown' WHEN outcome = 0 THEN 'OK' WHEN outcome = 1 THEN 'Warning'
            WHEN outcome = 2 THEN 'Error' ELSE CAST(outcome AS VARCHAR) END AS outcome_text
FROM report_runs
WHERE lower(trim(printer)) IS NOT NULL AND lower(trim(printer)) NOT IN ('', 'default')
  AND NOT starts_with(lower(trim(printer)), 'fil')
  AND order_date >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
  AND order_date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""


def stalled_report_orders(report_runs: DataFrame, as_of: dt.datetime, wait: int = 10, run: int = 20) -> DataFrame:
    """Orders of the last day still waiting ``wait`` minutes or running ``run`` minutes or more."""
    now = ts_lit(as_of)
    rows = report_runs.filter((F.col("order_date") >= now - F.expr("INTERVAL 1 DAY")) & (F.col("order_date") < now))
    waited = whole_units_between("minute", F.col("order_date"), now)
    running = whole_units_between("minute", F.coalesce("date_started", "order_date"), now)
    state = (F.when(_status_is(["W", "N"]) & (waited >= wait), F.lit("waiting"))
             .when(_status_is(["R"]) & (running >= run), F.lit("running")))
    minutes = F.when(_status_is(["W", "N"]), waited).otherwise(running)
    return rows.select("order_no", "report_name", "server_queue", state.alias("state"),
                       minutes.alias("minutes")).filter(F.col("state").isNotNull())


STALLED_REPORT_ORDERS_SQL = """
WITH r AS (
  SELECT *, lower(trim(status)) AS st,
         CAST(floor(epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00' - order_date) / 60000000) AS BIGINT) AS waited,
         CAST(floor(epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00' - coalesce(date_started, order_date)) / 60000000)
              AS BIGINT) AS running
  FROM report_runs
  WHERE order_date >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND order_date < TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT order_no, report_name, server_queue,
       CASE WHEN st IN ('w', 'n') THEN 'waiting' ELSE 'running' END AS state,
       CASE WHEN st IN ('w', 'n') THEN waited ELSE running END AS minutes
FROM r WHERE (st IN ('w', 'n') AND waited >= 10) OR (st = 'r' AND running >= 20)
"""


def report_queue_pivot(report_runs: DataFrame, queues: list[str]) -> DataFrame:
    """Finished reports per report name, one column per queue (zeros when empty) plus a total.

    The queue list is passed in, so the output schema does not depend on the data and
    the pivot needs no extra pass to discover its columns.
    """
    finished = report_runs.filter(_status_is(["T"]) & F.col("report_name").isNotNull())
    cells = finished.groupBy("report_name").pivot("server_queue", queues).agg(F.count(F.lit(1)))
    filled = cells.select("report_name", *[F.coalesce(F.col(f"`{q}`"), F.lit(0)).cast("bigint").alias(q)
                                           for q in queues])
    total = sum((F.col(f"`{q}`") for q in queues), F.lit(0)).cast("bigint")
    return filled.withColumn("total", total)


def queue_columns(report_runs: DataFrame) -> list[str]:
    """The queues found in the table, in ascending order. Only these few names reach the driver."""
    return sorted(r[0] for r in report_runs.select("server_queue").distinct().collect() if r[0] is not None)


REPORT_QUEUE_PIVOT_SQL = """
SELECT report_name,
  count(*) FILTER (WHERE server_queue = 'AP') AS "AP",
  count(*) FILTER (WHERE server_queue = 'DEFAULT') AS "DEFAULT",
  count(*) FILTER (WHERE server_queue = 'GL') AS "GL",
  count(*) FILTER (WHERE server_queue = 'INTEGRATION') AS "INTEGRATION",
  count(*) FILTER (WHERE server_queue = 'NIGHT') AS "NIGHT",
  count(*) FILTER (WHERE server_queue = 'PAYROLL') AS "PAYROLL",
  count(*) FILTER (WHERE server_queue IN ('DEFAULT', 'NIGHT', 'GL', 'AP', 'PAYROLL', 'INTEGRATION')) AS total
FROM report_runs WHERE lower(trim(status)) = 't' AND report_name IS NOT NULL
GROUP BY 1
"""


def rounded_order_months(report_runs: DataFrame) -> DataFrame:
    """Order dates rounded to the nearest month start (days 1-15 down, later days up)."""
    day = F.to_date("order_date")
    rounded = round_to_month(day)
    return report_runs.select("order_no", day.alias("order_day"), rounded.alias("rounded"),
                              F.date_sub(rounded, 1).alias("rounded_minus_one"))


ROUND_TO_MONTH_SQL = """
WITH r AS (SELECT order_no, CAST(timezone('UTC', order_date) AS DATE) AS order_day FROM report_runs),
m AS (SELECT *, CASE WHEN day(order_day) <= 15 THEN date_trunc('month', order_day)
                     ELSE date_trunc('month', order_day) + INTERVAL 1 MONTH END::DATE AS rounded FROM r)
SELECT order_no, order_day, rounded, (rounded - INTERVAL 1 DAY)::DATE AS rounded_minus_one FROM m
"""


def workdays_per_month(months: DataFrame, holidays: DataFrame) -> DataFrame:
    """Monday-to-Friday days per month (``month`` = first day) less holidays (``day``)."""
    days = months.select("month", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    days = days.filter(~F.dayofweek("day").isin(1, 7)).join(
        bounded_broadcast(holidays.select("day").distinct()), "day", "left_anti")
    counted = days.groupBy("month").agg(F.count(F.lit(1)).cast("int").alias("workdays"))
    return months.join(counted, "month", "left").select("month", F.coalesce("workdays", F.lit(0)).alias("workdays"))


def login_months(login_history: DataFrame) -> DataFrame:
    """Every calendar month holding a login."""
    return login_history.select(F.trunc(F.to_date("login_time"), "month").alias("month")).filter(
        F.col("month").isNotNull()).distinct()


WORKDAYS_PER_MONTH_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', CAST(timezone('UTC', login_time) AS DATE))::DATE AS month
           FROM login_history WHERE login_time IS NOT NULL),
d AS (SELECT month, unnest(generate_series(month, (month + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE,
                                           INTERVAL 1 DAY))::DATE AS day FROM m)
SELECT month, count(*) FILTER (WHERE isodow(day) <= 5 AND day NOT IN
       (DATE '2026-01-01', DATE '2026-04-02', DATE '2026-04-03'))::INTEGER AS workdays
FROM d GROUP BY month
"""


def stalled_queues(report_runs: DataFrame, as_of: dt.datetime, limits: dict[str, int] | None = None,
                   default_limit: int = 10, wait: int = 10, run: int = 20) -> DataFrame:
    """One alert list of stalled work, with minutes and the limit they passed:

    - ``queue``: queues whose last successful report finished too long ago;
    - ``heartbeat``: queues whose workflow service picked up its last order too long ago;
    - ``waiting`` and ``running``: report orders of the last day that wait or run too long.

    A queue's limit is ``default_limit`` minutes unless ``limits`` names another. A queue that never
    finished a report, or never picked one up, always alerts.
    """
    now = ts_lit(as_of)
    ok = _status_is(["T"]) & (F.col("outcome") == 0) & (F.col("date_ended") <= now)
    # every queue with its last success and last pick-up (null when it never had one), in one aggregation
    last = report_runs.filter(F.col("server_queue").isNotNull()).groupBy("server_queue").agg(
        F.max(F.when(ok, F.col("date_ended"))).alias("queue"),
        F.max(F.when(F.col("date_started") <= now, F.col("date_started"))).alias("heartbeat"))
    limit_col = F.lit(default_limit)
    for q, minutes in (limits or {}).items():
        limit_col = F.when(F.col("server_queue") == q, F.lit(minutes)).otherwise(limit_col)
    signs = F.array(*[F.struct(F.lit(k).alias("kind"), whole_units_between("minute", F.col(k), now).alias("minutes"))
                      for k in ("queue", "heartbeat")])
    queue_alerts = last.select("server_queue", limit_col.alias("limit_minutes"), F.inline(signs)).filter(
        F.col("minutes").isNull() | (F.col("minutes") >= F.col("limit_minutes"))).select(
        "kind", F.col("server_queue").alias("name"), "server_queue", "minutes", "limit_minutes")
    orders = stalled_report_orders(report_runs, as_of, wait, run).select(
        F.col("state").alias("kind"), F.concat_ws(" ", F.col("order_no").cast("string"), "report_name").alias("name"),
        "server_queue", "minutes",
        F.when(F.col("state") == "waiting", F.lit(wait)).otherwise(F.lit(run)).alias("limit_minutes"))
    return queue_alerts.unionByName(orders)


# --- jobs over a folder of tables -------------------------------------------------------------


def logins_per_quarter_hour_job(spark: SparkSession, folder: str, as_of=None, days: float = 35) -> DataFrame:
    return logins_per_quarter_hour(read_table(spark, folder, "login_history"), resolve_as_of(spark, as_of), days)


def activity_vs_baseline_job(spark: SparkSession, folder: str, as_of=None, days: float = 30) -> DataFrame:
    return activity_vs_baseline(read_table(spark, folder, "login_history"), read_table(spark, folder, "report_runs"),
                                resolve_as_of(spark, as_of), days)


def session_daily_stats_job(spark: SparkSession, folder: str, as_of=None, days: int = 1000) -> DataFrame:
    return session_daily_stats(read_table(spark, folder, "login_history"), resolve_as_of(spark, as_of), days)


def report_runtime_stats_job(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    return report_runtime_stats(read_table(spark, folder, "report_runs"), day)


def report_stats_daily_append_job(spark: SparkSession, folder: str, history_path: str | None = None,
                                  start: dt.date = dt.date(2026, 1, 1), end: dt.date = dt.date(2026, 4, 1),
                                  ) -> DataFrame:
    """Append every day in [start, end) to the history table and return the history."""
    path = history_path or fresh_dir(spark, "report-stats-history")
    stats = report_runtime_stats(read_table(spark, folder, "report_runs"), days=(start, end))
    append_daily_partitions(stats, path, start, end)
    return read_daily_history(spark, path)


def printer_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return printer_usage(read_table(spark, folder, "report_runs"))


def printer_job_detail_job(spark: SparkSession, folder: str, as_of=None, days: float = 30) -> DataFrame:
    return printer_job_detail(read_table(spark, folder, "report_runs"), resolve_as_of(spark, as_of), days)


def stalled_report_orders_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return stalled_report_orders(read_table(spark, folder, "report_runs"), resolve_as_of(spark, as_of))


def stalled_queues_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return stalled_queues(read_table(spark, folder, "report_runs"), resolve_as_of(spark, as_of),
                          limits={"NIGHT": 1500, "PAYROLL": 240, "INTEGRATION": 70, "AP": 180})


def report_queue_pivot_job(spark: SparkSession, folder: str, queues: list[str] | None = None) -> DataFrame:
    runs = read_table(spark, folder, "report_runs")
    return report_queue_pivot(runs, queues or queue_columns(runs))


def round_to_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return rounded_order_months(read_table(spark, folder, "report_runs"))


def workdays_per_month_job(spark: SparkSession, folder: str, holidays: list[str] = DEFAULT_HOLIDAYS) -> DataFrame:
    hol = spark.createDataFrame([(dt.date.fromisoformat(h),) for h in holidays], "day date")
    return workdays_per_month(login_months(read_table(spark, folder, "login_history")), hol)


TOP_METRICS = ["executions", "total_run_seconds", "mean_run_seconds", "max_run_seconds", "total_queue_seconds"]


def top_expensive_reports(report_runs: DataFrame, metric: str = "total_run_seconds", k: int = 30,
                          report_name: str | None = None) -> DataFrame:
    """The ``k`` costliest reports by a chosen metric over finished runs, with their other costs.

    A top-k report: per-report statistics are aggregated first (one row per report),
    then ranked, so the limit never cuts input rows.
    """
    if metric not in TOP_METRICS:
        raise ValueError(f"metric must be one of {TOP_METRICS}")
    rows = report_runs.filter(_status_is(["T"]) & F.col("date_ended").isNotNull())
    if report_name is not None:
        rows = rows.filter(F.col("report_name") == report_name)
    run = F.coalesce(boundaries_between("second", "date_started", "date_ended"), F.lit(0))
    queue = F.coalesce(boundaries_between("second", "order_date", "date_started"), F.lit(0))
    stats = rows.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("executions"), F.sum(run).alias("total_run_seconds"),
        F.max(run).alias("max_run_seconds"), F.sum(queue).alias("total_queue_seconds"))
    stats = stats.withColumn("mean_run_seconds", F.expr("total_run_seconds div executions"))
    ranked = stats.orderBy(F.col(metric).desc(), F.col("report_name").asc_nulls_last()).limit(k)
    return ranked.select("report_name", *TOP_METRICS)


TOP_EXPENSIVE_REPORTS_SQL = """
WITH r AS (
  SELECT report_name,
         coalesce((epoch_us(date_trunc('second', date_ended)) - epoch_us(date_trunc('second', date_started)))
                  // 1000000, 0) AS run,
         coalesce((epoch_us(date_trunc('second', date_started)) - epoch_us(date_trunc('second', order_date)))
                  // 1000000, 0) AS queue
  FROM report_runs WHERE lower(trim(status)) = 't' AND date_ended IS NOT NULL)
SELECT report_name, count(*) AS executions, sum(run)::BIGINT AS total_run_seconds,
       (sum(run) // count(*))::BIGINT AS mean_run_seconds, max(run)::BIGINT AS max_run_seconds,
       sum(queue)::BIGINT AS total_queue_seconds
FROM r GROUP BY report_name ORDER BY total_run_seconds DESC, report_name ASC NULLS LAST LIMIT 30
"""


def maintenance_runtime_stats(commands: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Error-free maintenance commands per day (of the start time), database and command
    type: count, total and integer-mean seconds, plus a ``_Alla`` row per day and type.

    ``commands``: (database, command_type, start_time, end_time, error_number).
    """
    rows = commands.filter(F.col("error_number") == 0)
    if day is not None:
        rows = rows.filter((F.col("start_time") >= F.lit(day.isoformat()).cast("timestamp"))
                           & (F.col("start_time") < F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp")))
    secs = F.coalesce(boundaries_between("second", "start_time", "end_time"), F.lit(0))
    rows = rows.select(F.to_date("start_time").alias("day"),
                       F.explode(F.array(F.col("database"), F.lit(TOTAL_CLIENT))).alias("database"),
                       "command_type", secs.alias("secs"))
    stats = rows.groupBy("day", "database", "command_type").agg(
        F.count(F.lit(1)).alias("commands"), F.sum("secs").alias("runtime_seconds"))
    return stats.withColumn("mean_runtime_seconds",
                            F.expr("runtime_seconds div commands"))


def top_expensive_queries_job(spark: SparkSession, folder: str, metric: str = "total_run_seconds",
                              k: int = 30) -> DataFrame:
    return top_expensive_reports(read_table(spark, folder, "report_runs"), metric, k)


def session_concurrency(login_history: DataFrame, until: dt.datetime) -> DataFrame:
    """Sessions, users and the peak of simultaneous sessions for each client and hour before ``until``.

    Equal rows count once. A session lasts from its login up to its logout; without a known length it is left
    out. Sessions are shuffled as one row a day and listed by hour afterwards; a user counts again in the hours
    that no earlier session of the day has reached. The peak is the number of sessions open when the hour began
    plus the highest running sum of logins and logouts in it, so no session is compared with another."""
    spark = login_history.sparkSession
    register(spark)
    sessions = login_history.distinct().filter("logout_time > login_time").select(
        F.trim("client").alias("client"), "user_id", "login_time", "logout_time",
        F.least("logout_time", ts_lit(until)).alias("counted_until")).filter("counted_until > login_time")

    by_day = spark.sql(
        """
        SELECT client, user_id, day, greatest(date_trunc('HOUR', login_time), day) AS first_hour,
               least(date_trunc('HOUR', counted_until - INTERVAL 1 MICROSECOND), day + INTERVAL 23 HOURS) AS last_hour
        FROM {sessions}, LATERAL date_list(DATE(login_time), DATE(counted_until - INTERVAL 1 MICROSECOND))
        """, sessions=sessions)
    earlier = Window.partitionBy("client", "user_id", "day").orderBy("first_hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = spark.sql(
        """
        SELECT client, hour, 1 AS session, user_id IS NOT NULL AND (reached IS NULL OR hour > reached) AS another_user
        FROM {by_day}, LATERAL hour_list(first_hour, last_hour + INTERVAL 1 HOUR)
        """, by_day=by_day.withColumn("reached", F.max("last_hour").over(earlier)))

    # A session that ends with the full hour is not open in the next one.
    steps = F.explode(F.array(F.struct(F.col("login_time").alias("moment"), F.lit(1).alias("step")),
                              F.struct(F.col("logout_time").alias("moment"), F.lit(-1).alias("step"))))
    moments = sessions.select("client", steps.alias("s")).select("client", "s.*", F.date_trunc("hour", "s.moment").alias("hour")).filter(
        "step > 0 OR moment > hour")
    so_far = F.sum("step").over(Window.partitionBy("client", "hour").orderBy("moment"))
    begun = F.count_if(F.col("step") > 0)
    return hourly.unionByName(moments.select("client", "hour", "step", so_far.alias("more")), allowMissingColumns=True).groupBy(
        "client", "hour").agg(
            F.count("session").alias("sessions"), F.count_if("another_user").alias("users"),
            (F.count("session") - begun + F.greatest(F.max("more"), F.lit(0))).alias("peak")).filter("sessions > 0")


SESSION_CONCURRENCY_SQL = """
WITH s AS (SELECT row_number() OVER () AS id, trim(client, ' ') AS client, user_id, login_time, logout_time
           FROM (SELECT DISTINCT * FROM login_history) WHERE logout_time > login_time),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', login_time), logout_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM s),
k AS (SELECT *, greatest(login_time, hour) AS opened FROM h WHERE hour < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
p AS (SELECT a.client, a.hour, a.id, count(*) AS n FROM k a JOIN k b ON a.client = b.client AND a.hour = b.hour
        AND b.opened <= a.opened AND b.logout_time > a.opened GROUP BY ALL)
SELECT client, hour, count(*) AS sessions, count(DISTINCT user_id) AS users, max(n) AS peak
FROM k JOIN p USING (client, hour, id) GROUP BY client, hour
"""


def session_concurrency_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Hourly sessions, users and peaks of each client, to size licences."""
    return session_concurrency(read_table(spark, folder, "login_history"), resolve_as_of(spark, as_of))
