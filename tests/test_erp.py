import datetime as dt

from pyspark.sql import functions as F

from opsanalytics.plans import erp
from opsanalytics.tables import read_table
from tests.oracle import assert_matches_sql, duck, rows_of_df, rows_of_sql


def test_logins_per_quarter_hour(spark, sf):
    assert_matches_sql(erp.logins_per_quarter_hour_job(spark, sf), erp.LOGINS_PER_QUARTER_HOUR_SQL, sf)


def test_activity_vs_baseline(spark, sf):
    assert_matches_sql(erp.activity_vs_baseline_job(spark, sf), erp.ACTIVITY_VS_BASELINE_SQL, sf)


def test_session_daily_stats(spark, sf):
    assert_matches_sql(erp.session_daily_stats_job(spark, sf), erp.SESSION_DAILY_STATS_SQL, sf)


def test_report_runtime_stats(spark, sf):
    assert_matches_sql(erp.report_runtime_stats_job(spark, sf), erp.REPORT_RUNTIME_STATS_SQL, sf)


def test_daily_append_is_idempotent(spark, sf, tmp_path):
    path = str(tmp_path / "history")
    first = rows_of_df(erp.report_stats_daily_append_job(spark, sf, path))
    runs = read_table(spark, sf, "report_runs")
    day, after = dt.date(2026, 2, 3), dt.date(2026, 2, 4)
    erp.append_daily_partitions(erp.report_runtime_stats(runs, day=day), path, day, after)
    again = rows_of_df(erp.read_daily_history(spark, path))
    assert first == again
    cols, expected = rows_of_sql(duck(sf), erp.REPORT_RUNTIME_STATS_SQL.replace(
        "date_ended IS NOT NULL", "date_ended >= TIMESTAMPTZ '2026-01-01 00:00:00+00' "
        "AND date_ended < TIMESTAMPTZ '2026-04-01 00:00:00+00'"))
    assert first == expected
    erp.append_daily_partitions(erp.report_runtime_stats(runs.limit(0), day=day), path, day, after)
    emptied = erp.read_daily_history(spark, path)
    assert emptied.filter(F.col("day") == day).count() == 0 and emptied.filter(F.col("day") == after).count() > 0


def test_printer_usage(spark, sf):
    assert_matches_sql(erp.printer_usage_job(spark, sf), erp.PRINTER_USAGE_SQL, sf)


def test_printer_job_detail(spark, sf):
    assert_matches_sql(erp.printer_job_detail_job(spark, sf), erp.PRINTER_JOB_DETAIL_SQL, sf)


def test_stalled_report_orders(spark, sf):
    assert_matches_sql(erp.stalled_report_orders_job(spark, sf), erp.STALLED_REPORT_ORDERS_SQL, sf,
                       allow_empty=True)


def test_report_queue_pivot(spark, sf):
    assert_matches_sql(erp.report_queue_pivot_job(spark, sf), erp.REPORT_QUEUE_PIVOT_SQL, sf)


def test_round_to_month(spark, sf):
    assert_matches_sql(erp.round_to_month_job(spark, sf), erp.ROUND_TO_MONTH_SQL, sf)


def test_workdays_per_month(spark, sf):
    assert_matches_sql(erp.workdays_per_month_job(spark, sf), erp.WORKDAYS_PER_MONTH_SQL, sf)


def test_workdays_april_2018(spark):
    months = spark.createDataFrame([(dt.date(2018, 4, 1),)], "month date")
    hol = spark.createDataFrame([(dt.date(2018, 4, 2),)], "day date")
    assert erp.workdays_per_month(months, hol).collect()[0].workdays == 20


def test_round_to_month_december(spark):
    df = spark.createDataFrame([(1, dt.datetime(2023, 12, 15, 5)), (2, dt.datetime(2023, 12, 16, 5))],
                               "order_no long, order_date timestamp")
    got = {r.order_no: r.rounded for r in erp.rounded_order_months(df).collect()}
    assert got == {1: dt.date(2023, 12, 1), 2: dt.date(2024, 1, 1)}


def test_one_user_two_clients(spark):
    t = dt.datetime(2026, 3, 2, 9)
    df = spark.createDataFrame([(t, "SAM", "10", "ERP", "N"), (t, "SAM", "20", "ERP", "N")],
                               "login_time timestamp, user_id string, client string, system_name string, status string")
    rows = {r.client: (r.logins, r.users) for r in erp.daily_session_groups(df).collect()}
    assert rows == {"10": (1, 1), "20": (1, 1), "_Alla": (2, 1)}


def test_stalled_queues_runs(spark, sf):
    out = erp.stalled_queues_job(spark, sf)
    assert set(out.columns) == {"kind", "name", "server_queue", "minutes", "limit_minutes"}
    out.collect()


def test_stalled_queues_small_rows(spark):
    from opsanalytics.schemas import REPORT_RUNS

    as_of = dt.datetime(2026, 4, 1)

    def run(no, queue, status, outcome, ended, ordered=dt.datetime(2026, 3, 1)):
        return (no, "R1", "10", "u", None, None, queue, status, outcome, ordered, ordered, ordered, ended)

    rows = [
        run(1, "FAST", "T", 0, as_of - dt.timedelta(minutes=3)),      # recent success: no alert
        run(2, "SLOW", " t", 0, as_of - dt.timedelta(minutes=45)),    # last success 45 minutes ago
        run(3, "SLOW", "T", 0, as_of + dt.timedelta(minutes=5)),      # ends after the cut-off: ignored
        run(4, "BROKEN", "T", 1, as_of - dt.timedelta(minutes=1)),    # only failed runs: never succeeded
        run(5, None, "T", 0, as_of - dt.timedelta(days=9)),           # no queue: not a queue alert
        run(6, "FAST", "W", None, None, as_of - dt.timedelta(minutes=30)),  # waiting 30 minutes
    ]
    out = erp.stalled_queues(spark.createDataFrame(rows, REPORT_RUNS), as_of, limits={"SLOW": 60})
    got = {(r.kind, r.server_queue, r.minutes, r.limit_minutes) for r in out.collect()}
    month = 31 * 24 * 60  # since the last order of SLOW and BROKEN was picked up
    assert got == {("queue", "BROKEN", None, 10), ("waiting", "FAST", 30, 10), ("heartbeat", "FAST", 30, 10),
                   ("heartbeat", "SLOW", month, 60), ("heartbeat", "BROKEN", month, 10)}
    out = erp.stalled_queues(spark.createDataFrame(rows, REPORT_RUNS), as_of)
    assert ("queue", "SLOW", 45, 10) in {(r.kind, r.server_queue, r.minutes, r.limit_minutes) for r in out.collect()}
