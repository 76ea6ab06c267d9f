"""The column logic as SQL functions, for analysts who write ``spark.sql`` reports.

``register(spark)`` creates temporary SQL functions (bodies are SQL expressions, so they
run in generated code like the DataFrame versions) and the ``date_list`` table function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUNCTIONS = {
    "account_key": (
        "s STRING", "STRING",
        r"regexp_replace(regexp_replace(regexp_replace(lower(trim(s)), '^[^\\\\]*\\\\', ''), '@.*$', ''), '\\$$', '')"),
    "principal_user": ("s STRING", "STRING", "substring_index(lower(trim(s)), '@', 1)"),
    "quarter_hour": (
        "t TIMESTAMP", "TIMESTAMP",
        "timestamp_micros(unix_micros(t) + 450000000 - pmod(unix_micros(t) + 450000000, 900000000))"),
    "signin_succeeded": ("r STRING", "BOOLEAN", "coalesce(trim(r) = '0', false)"),
}


def register(spark: SparkSession) -> None:
    """Create the temporary SQL functions and two table functions: ``date_list(start, stop)``, both days
    included, and ``hour_list(start, stop)``, the hours that the time from ``start`` up to ``stop`` touches.

    Called for each row, as in ``FROM sessions, LATERAL hour_list(login_time, logout_time)``, they add no join:
    Spark plans them as a step that generates rows."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION date_list(start DATE, stop DATE) RETURNS TABLE (day DATE) "
              "RETURN SELECT explode(sequence(start, stop)) AS day")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION hour_list(start TIMESTAMP, stop TIMESTAMP) RETURNS TABLE (hour TIMESTAMP) "
              "RETURN SELECT explode(sequence(date_trunc('HOUR', start), date_trunc('HOUR', stop - INTERVAL 1 MICROSECOND), "
              "INTERVAL 1 HOUR)) AS hour")


def failed_logons_per_hour_sql(spark: SparkSession, security_log: DataFrame, as_of: str, days: int = 3) -> DataFrame:
    """The hourly failed-logon report written in SQL with named parameters, over a view."""
    register(spark)
    security_log.createOrReplaceTempView("security_log_view")
    return spark.sql(
        """
        SELECT account_key(target_account) AS account_key, date_trunc('HOUR', ts) AS hour, count(1) AS failures
        FROM security_log_view
        WHERE event_id = 4625 AND account_type = 'User'
          AND ts > to_timestamp(:as_of) - make_dt_interval(:days) AND ts <= to_timestamp(:as_of)
        GROUP BY 1, 2
        """, args={"as_of": as_of, "days": days})
