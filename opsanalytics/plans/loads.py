"""Loads and exports: the date-partitioned security log, flattened sign-ins with a
quarantine for unparsable JSON, device inventory as JSON records, and the failed
logon report as delimited text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.functions.accounts import account_key
from opsanalytics.plans.security import failed_logon_reasons
from opsanalytics.plans.signins import device_inventory, flatten_signins
from opsanalytics.session import fresh_dir
from opsanalytics.sources.files import read_csv_report, read_json_records, write_csv_report, write_json_records
from opsanalytics.sources.stored import update_with_audit
from opsanalytics.tables import read_table

SECURITY_LOAD_COLUMNS = ["ts", "event_date", "event_id", "account_key", "target_account", "account", "account_type",
                         "computer", "workstation", "ip_address", "port", "status", "sub_status"]


def normalize_security_log(security_log: DataFrame) -> DataFrame:
    """Raw security events with the normalised account, the numeric port and the UTC event date."""
    return security_log.select(
        "ts", F.to_date("ts").alias("event_date"), "event_id", account_key("target_account").alias("account_key"),
        "target_account", "account", "account_type", "computer", "workstation", "ip_address",
        F.expr("try_cast(trim(ip_port) AS INT)").alias("port"), "status", "sub_status")


def write_by_date(df: DataFrame, path: str, date_column: str = "event_date", max_records_per_file: int = 5_000_000,
                  ) -> None:
    """Write partitioned by date, replacing only the dates present in ``df``.

    Rows are rebalanced by date first: small dates then lie in one file each, and a date that
    holds more than a task should write is split over several.
    """
    (df.hint("rebalance", F.col(date_column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file).partitionBy(date_column).parquet(path))


SECURITY_LOG_LOAD_SQL = r"""
SELECT ts, CAST(timezone('UTC', ts) AS DATE) AS event_date, event_id,
       regexp_replace(regexp_replace(regexp_replace(lower(trim(target_account)),
         '^[^\\]*\\', ''), '@.*$', ''), '\$$', '') AS account_key,
       target_account, account, account_type, computer, workstation, ip_address,
       TRY_CAST(trim(ip_port) AS INTEGER) AS port, status, sub_status
FROM security_log
"""


def security_log_load_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the security log into a date-partitioned table and return the table."""
    path = table or fresh_dir(spark, "security-log-table")
    write_by_date(normalize_security_log(read_table(spark, folder, "security_log")), path)
    return spark.read.parquet(path).select(*SECURITY_LOAD_COLUMNS)


FLAT_COLUMNS = ["ts", "upn", "app", "client_app", "methods", "passed", "policy_names", "policy_results",
                "network_names", "bad_json"]


def signin_log_flatten_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Flatten sign-ins in one pass into a table partitioned by ``bad_json``; the
    ``bad_json=true`` partition is the quarantine of rows whose JSON does not parse.
    Returns all flattened rows."""
    path = table or fresh_dir(spark, "signins-flat")
    flatten_signins(read_table(spark, folder, "signin_log")).write.mode("overwrite").partitionBy(
        "bad_json").parquet(path)
    back = spark.read.parquet(path).withColumn("bad_json", F.col("bad_json").cast("boolean"))
    return back.select(*FLAT_COLUMNS)


def quarantine_path(table: str) -> str:
    """Folder of the rows whose JSON did not parse."""
    return os.path.join(table, "bad_json=true")


def inventory_json_records_job(spark: SparkSession, folder: str, log_type: str = "DeviceInventory",
                               path: str | None = None) -> DataFrame:
    """Device inventory records written as JSON lines under a folder per log type, read back."""
    out = path or fresh_dir(spark, "inventory-records")
    records = device_inventory(read_table(spark, folder, "signin_log"), log_type)
    write_json_records(records, out)
    back = read_json_records(spark, out, "device string, last_seen timestamp, os string, trust_type string, "
                                         "log_type string")
    return back.select("log_type", "device", "last_seen", "os", "trust_type")


REPORT_SCHEMA = ("ts timestamp, target_account string, computer string, workstation string, ip_address string, "
                 "code string, reason string")


def failed_logon_report_export_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the failed logon reasons as a ';'-separated UTF-8 report folder; return the report rows."""
    out = path or fresh_dir(spark, "failed-logon-report")
    rows = failed_logon_reasons(read_table(spark, folder, "security_log"))
    write_csv_report(rows, out)
    return rows


def read_failed_logon_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_report(spark, path, REPORT_SCHEMA)


def report_files(path: str) -> list[str]:
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))


def mail_fix_audit_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store the directory by company, correct mail addresses that are padded or in upper case, and return
    one row for each corrected address."""
    path = table or fresh_dir(spark, "directory-table")
    users = read_table(spark, folder, "directory_users")
    users.hint("rebalance", "company_code").write.mode("overwrite").partitionBy("company_code").parquet(path)
    plain = F.lower(F.trim("mail"))
    return update_with_audit(spark, path, users.schema, "company_code", "sam", {"mail": plain}, F.col("mail") != plain,
                             path + "-audit", "plain-mail")


MAIL_FIX_AUDIT_SQL = """
SELECT company_code, sam AS key, 'mail' AS "column", mail AS old_value, lower(trim(mail, ' ')) AS new_value
FROM directory_users WHERE mail <> lower(trim(mail, ' '))
"""
