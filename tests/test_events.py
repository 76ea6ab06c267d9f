
from opsanalytics.plans import events
from opsanalytics.schemas import FORWARDED_LOG
from opsanalytics.tables import table_path
from tests.oracle import assert_matches_sql, duck, rows_of_df, rows_of_sql


def test_error_event_hourly(spark, sf):
    assert_matches_sql(events.error_event_hourly_job(spark, sf), events.ERROR_EVENT_HOURLY_SQL, sf)


def test_search_event_messages(spark, sf):
    assert_matches_sql(events.search_event_messages_job(spark, sf), events.SEARCH_EVENT_MESSAGES_SQL, sf)


def test_abnormal_mail_flow(spark, sf):
    assert_matches_sql(events.abnormal_mail_flow_job(spark, sf), events.ABNORMAL_MAIL_FLOW_SQL, sf)


def test_events_outside_the_catalog_keep_their_id(spark, sf):
    log = spark.read.parquet(table_path(sf, "forwarded_log"))
    catalog = spark.createDataFrame([(1000, "made up for the test")], "id int, description string")
    got = {r.id: r.description for r in events.describe_events(log, catalog).select("id", "description").distinct().collect()}
    assert got.pop(1000) == "made up for the test" and got == {i: str(i) for i in got}


def _expected_store(folder):
    con = duck(folder)
    con.execute(f"SET VARIABLE forwarded_log_path = '{table_path(folder, 'forwarded_log')}'")
    return rows_of_sql(con, events.FORWARDED_EVENT_INGEST_SQL)[1]


def test_ingest_matches_first_in_file_order(spark, sf):
    assert rows_of_df(events.forwarded_event_ingest_job(spark, sf)) == _expected_store(sf)


def test_ingest_rerun_and_halves(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    once = rows_of_df(events.forwarded_event_ingest_job(spark, odd, store))
    twice = rows_of_df(events.forwarded_event_ingest_job(spark, odd, store))
    assert once == twice == _expected_store(odd)
    # two halves, loaded in order, give the same store
    src = events.with_file_order(spark.read.schema(FORWARDED_LOG).parquet(table_path(odd, "forwarded_log")))
    halves = str(tmp_path / "halves")
    n = src.count()
    events.ingest_forwarded_events(spark, src.filter(src._row < n // 2), halves)
    events.ingest_forwarded_events(spark, src.filter(src._row >= n // 2), halves)
    assert rows_of_df(events.read_event_store(spark, halves)) == once


def test_describe_events_sql(spark, sf):
    assert_matches_sql(events.describe_events_job(spark, sf), events.DESCRIBE_EVENTS_SQL, sf)
