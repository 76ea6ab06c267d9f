from pyspark.sql import functions as F

from opsanalytics.plans import loads, security, signins
from opsanalytics.tables import read_table
from tests.oracle import assert_matches_sql, rows_of_df


def test_security_log_load(spark, sf, tmp_path):
    path = str(tmp_path / "t")
    df = loads.security_log_load_job(spark, sf, path)
    assert_matches_sql(df, loads.SECURITY_LOG_LOAD_SQL, sf)
    before = rows_of_df(df)
    # reloading one day replaces only that day
    one_day = loads.normalize_security_log(read_table(spark, sf, "security_log")).filter(
        F.col("event_date") == "2026-02-01")
    loads.write_by_date(one_day, path)
    assert rows_of_df(spark.read.parquet(path).select(*loads.SECURITY_LOAD_COLUMNS)) == before


def test_flatten_quarantine(spark, sf, tmp_path):
    t = str(tmp_path / "q")
    flat = loads.signin_log_flatten_job(spark, sf, t)
    assert_matches_sql(flat, signins.SIGNIN_FLATTEN_SQL, sf)
    assert spark.read.parquet(loads.quarantine_path(t)).count() == flat.filter("bad_json").count() > 0


def test_inventory_records(spark, sf, tmp_path):
    path = str(tmp_path / "j")
    df = loads.inventory_json_records_job(spark, sf, path=path)
    assert_matches_sql(df, signins.DEVICE_INVENTORY_SQL, sf)
    assert (tmp_path / "j" / "log_type=DeviceInventory").is_dir()


def test_report_round_trip(spark, sf, tmp_path):
    path = str(tmp_path / "r")
    rows = loads.failed_logon_report_export_job(spark, sf, path)
    back = loads.read_failed_logon_report(spark, path)
    to_seconds = rows.withColumn("ts", F.date_trunc("second", "ts"))
    assert rows_of_df(back) == rows_of_df(to_seconds)
    first = open(loads.report_files(path)[0], encoding="utf-8").readline().strip()
    assert first == '"ts";"target_account";"computer";"workstation";"ip_address";"code";"reason"'
    assert rows_of_df(rows) == rows_of_df(security.failed_logon_reasons_job(spark, sf))


def test_time_range_scan_prunes_partitions(spark, sf, tmp_path):
    import contextlib
    import datetime as dt
    import io

    from opsanalytics.tables import scan_time_range
    path = str(tmp_path / "t")
    loads.security_log_load_job(spark, sf, path)
    df = scan_time_range(spark, path, "ts", dt.datetime(2026, 4, 1), 3)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "PartitionFilters: [isnotnull(event_date" in buf.getvalue()
    rows = read_table(spark, sf, "security_log").filter(
        (F.col("ts") > F.lit("2026-03-29 00:00:00").cast("timestamp"))
        & (F.col("ts") <= F.lit("2026-04-01 00:00:00").cast("timestamp")))
    assert df.count() == rows.count() > 0


def test_failed_logons_per_hour_on_loaded_table_reads_only_its_dates(spark, sf, tmp_path):
    import datetime as dt

    path = str(tmp_path / "t")
    loaded = loads.security_log_load_job(spark, sf, path)
    as_of = dt.datetime(2026, 4, 1)
    report = security.failed_logons_per_hour(loaded, as_of)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan.split("PartitionFilters")[1]
    raw = security.failed_logons_per_hour(read_table(spark, sf, "security_log"), as_of)
    assert rows_of_df(report) == rows_of_df(raw)
    assert report.count() > 0


def test_mail_fix_rewrites_only_touched_partitions(spark, sf, tmp_path):
    import glob
    import os

    from opsanalytics.sources.stored import update_with_audit
    table = str(tmp_path / "users")
    assert_matches_sql(loads.mail_fix_audit_job(spark, sf, table), loads.MAIL_FIX_AUDIT_SQL, sf)
    schema = read_table(spark, sf, "directory_users").schema
    stored = spark.read.schema(schema).parquet(table)
    assert stored.count() == read_table(spark, sf, "directory_users").count()
    assert stored.filter("mail != lower(trim(mail))").count() == 0
    one = stored.filter("company_code = '100'").first().sam
    before = {p: set(os.listdir(p)) for p in glob.glob(f"{table}/company_code=*")}

    def rename():
        return update_with_audit(spark, table, schema, "company_code", "sam", {"title": F.lit("Lead"), "office": F.col("office")},
                                 F.col("sam") == one, str(tmp_path / "audit"), "rename").collect()

    first = rename()
    assert [(r.company_code, r.key, r.column, r.new_value) for r in first] == [("100", one, "title", "Lead")]
    changed = [os.path.basename(p) for p in before if set(os.listdir(p)) != before[p]]
    assert changed == ["company_code=100"] and rename() == first  # a repeated run records nothing twice
    assert [r.title for r in spark.read.schema(schema).parquet(table).filter(F.col("sam") == one).collect()] == ["Lead"]
