import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from opsanalytics.functions import sql as sqlf
from opsanalytics.functions.text import has_word, key_value_lines, words
from opsanalytics.functions.timecols import format_directory_time, parse_directory_time
from opsanalytics.plans import security
from opsanalytics.sources import files
from opsanalytics.tables import read_table
from tests.oracle import rows_of_df


def test_sql_report_equals_dataframe_report(spark, sf):
    log = read_table(spark, sf, "security_log")
    via_sql = sqlf.failed_logons_per_hour_sql(spark, log, "2026-04-01 00:00:00")
    assert rows_of_df(via_sql) == rows_of_df(security.failed_logons_per_hour_job(spark, sf))


def test_sql_functions(spark):
    sqlf.register(spark)
    row = spark.sql("SELECT account_key(' CORP\\\\WS01$ ') AS a, principal_user(' Bob@X ') AS p, "
                    "quarter_hour(TIMESTAMP '2026-01-01 10:07:30') AS q, signin_succeeded(' 0') AS s").collect()[0]
    assert (row.a, row.p, row.q, row.s) == ("ws01", "bob", dt.datetime(2026, 1, 1, 10, 15), True)
    days = spark.sql("SELECT * FROM date_list(DATE '2024-02-27', DATE '2024-03-01')").collect()
    assert [d.day for d in days] == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                                     dt.date(2024, 3, 1)]


def test_directory_time_and_key_values(spark):
    df = spark.createDataFrame([("20210901120000.0Z", "AzureAdJoined : YES\n DomainJoined: NO \nnoise")],
                               "t string, out string")
    row = df.select(parse_directory_time("t").alias("ts"), key_value_lines("out").alias("kv")).collect()[0]
    assert row.ts == dt.datetime(2021, 9, 1, 12, 0)
    assert [(k.name, k.value) for k in row.kv] == [("AzureAdJoined", "YES"), ("DomainJoined", "NO")]
    back = df.select(format_directory_time(parse_directory_time("t")).alias("x")).collect()[0].x
    assert back == "20210901120000.0Z"


def test_json_pages(spark, tmp_path):
    # made-up paged API responses for the test
    def save(i, page, **following):
        (tmp_path / f"page{i}.json").write_text(json.dumps({"value": page} | following, indent=2))

    save(0, [{"id": "r1", "capacity": 4}], **{files.NEXT_PAGE: "https://api.example/pages/page1.json"})
    save(1, [{"id": "r2", "capacity": None}, {"id": "r3"}])
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("id", StringType()), StructField("capacity", IntegerType())])
    got = {(r.id, r.capacity) for r in files.read_json_pages(spark, str(tmp_path), schema).collect()}
    assert got == {("r1", 4), ("r2", None), ("r3", None)}
    save(2, [])
    with pytest.raises(ValueError, match="2 chains"):
        files.read_json_pages(spark, str(tmp_path), schema)
    save(2, [], **{files.NEXT_PAGE: "page3.json"})
    with pytest.raises(ValueError, match="page3.json is linked"):
        files.read_json_pages(spark, str(tmp_path), schema)


def test_rotated_logs_and_listing(spark, tmp_path):
    # made-up server error log lines for the test
    (tmp_path / "ERRORLOG").write_text("2026-03-01 10:00:01.12 spid12 Error: 18456, Severity: 14\n"
                                       "continuation line\n2026-03-01 10:05:00.00 Server Started\n")
    (tmp_path / "ERRORLOG.1").write_text("2026-02-28 23:59:59.99 Logon Error: 17806\n")
    logs = files.read_rotated_logs(spark, [str(tmp_path / "ERRORLOG"), str(tmp_path / "ERRORLOG.1")])
    rows = sorted((r.process, r.text) for r in logs.collect())
    assert rows == [("Logon", "Error: 17806"), ("Server", "Started"), ("spid12", "Error: 18456, Severity: 14")]
    errors = logs.filter(F.col("text").ilike("error%")).groupBy(F.date_trunc("hour", "log_time").alias("h")).count()
    assert errors.count() == 2
    listing = files.list_files(spark, str(tmp_path))
    assert {(r.name, r.extension) for r in listing.collect()} == {("ERRORLOG", ""), ("ERRORLOG.1", "1")}


def test_has_word_agrees_with_word_split(spark):
    texts = ["Service stopped.", "service2 stopped", "the SERVICE-stopped", "müservice stopped", "straße service",
             "services stopped", "", None, "service", "x service\ny", "Ærlig service ærlig", "stopped_service"]
    terms = ["service", "stopped", "straße", "ærlig", "re-try", "Service", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for term in terms:
        got = df.select(has_word("text", term).alias("a"),
                        F.coalesce(F.array_contains(words("text"), term.lower()), F.lit(False)).alias("b")).collect()
        assert [bool(r.a) for r in got] == [bool(r.b) for r in got], term
