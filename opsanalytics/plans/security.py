"""Domain-controller security log reports: failed logons, Kerberos and NTLM failures,
account timelines, dormant accounts and the last user of each computer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.functions.accounts import account_key, principal_user
from opsanalytics.functions.codes import (
    STATUS_REASONS,
    decode,
    normalized_code,
    sql_case,
)
from opsanalytics.functions.sql import failed_logons_per_hour_sql
from opsanalytics.functions.timecols import ts_lit, within_lookback
from opsanalytics.operators.trailing import counts_before
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.session import state_root
from opsanalytics.tables import read_table

LOGON_OK, LOGON_FAILED, KERBEROS_PREAUTH_FAILED, NTLM_VALIDATION = 4624, 4625, 4771, 4776


def failed_user_logons(security_log: DataFrame) -> DataFrame:
    """Event 4625 rows of user accounts."""
    return security_log.filter((F.col("event_id") == LOGON_FAILED) & (F.col("account_type") == "User"))


def failed_logons_per_hour(security_log: DataFrame, as_of: dt.datetime, days: float = 3) -> DataFrame:
    """Failed user logons per normalised target account and UTC hour over the lookback.

    Partial counts are combined before the shuffle, so a single very busy account
    (a service account) costs no more than any other group.
    """
    rows = within_lookback(failed_user_logons(security_log), "ts", as_of, days)
    return (
        rows.groupBy(account_key("target_account").alias("account_key"), F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


FAILED_LOGONS_PER_HOUR_SQL = r"""
SELECT regexp_replace(regexp_replace(regexp_replace(lower(trim(target_account)),
         '^[^\\]*\\', ''), '@.*$', ''), '\$$', '') AS account_key,
       date_trunc('hour', ts) AS hour,
       count(*) AS failures
FROM security_log
WHERE event_id = 4625 AND account_type = 'User'
  AND ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 3 DAY
  AND ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2
"""


def failed_logon_reasons(security_log: DataFrame) -> DataFrame:
    """Every failed user logon with its sub-status decoded to a reason."""
    code = normalized_code("sub_status")
    return failed_user_logons(security_log).select(
        "ts", "target_account", "computer", "workstation", "ip_address",
        code.alias("code"),
        decode(code, STATUS_REASONS, "Unknown").alias("reason"),
    )


def _coded_failures(rows: DataFrame, table: list, summarize: bool) -> DataFrame:
    rows = rows.withColumn("code", normalized_code("status")).withColumn(
        "reason", decode(F.col("code"), table, "Unknown"))
    if summarize:
        return rows.groupBy("code").agg(F.first("reason").alias("reason"), F.count(F.lit(1)).alias("failures"))
    return rows.select("ts", "target_account", "computer", "workstation", "ip_address", "code", "reason").orderBy(
        F.col("ts").desc())


def kerberos_failures(security_log: DataFrame, summarize: bool = True) -> DataFrame:
    """Kerberos pre-authentication failures (4771) with decoded status: counts per code, or detail newest first."""
    return _coded_failures(security_log.filter(F.col("event_id") == KERBEROS_PREAUTH_FAILED),
                           STATUS_REASONS, summarize)


KERBEROS_FAILURE_COUNTS_SQL = f"""
SELECT code, {sql_case("code", STATUS_REASONS, "'Unknown'")} AS reason, count(*) AS failures
FROM (SELECT lower(trim(status)) AS code FROM security_log WHERE event_id = 4771)
GROUP BY 1
"""


def ntlm_failures(security_log: DataFrame, summarize: bool = True) -> DataFrame:
    """NTLM validation failures (4776) other than success statuses, decoded."""
    code = normalized_code("status")
    rows = security_log.filter(
        (F.col("event_id") == NTLM_VALIDATION) & (code.isNull() | ~code.isin("0x0", "0xc0000000")))
    return _coded_failures(rows, STATUS_REASONS, summarize)


NTLM_FAILURE_COUNTS_SQL = f"""
SELECT code, {sql_case("code", STATUS_REASONS, "'Unknown'")} AS reason, count(*) AS failures
FROM (SELECT lower(trim(status)) AS code FROM security_log WHERE event_id = 4776)
WHERE code IS NULL OR code NOT IN ('0x0', '0xc0000000')
GROUP BY 1
"""


def account_timeline(security_log: DataFrame, account: str = "svc-sync") -> DataFrame:
    """Every event whose target account contains ``account`` (any case), newest first,
    with a reason from the sub-status or status code."""
    sub = normalized_code("sub_status")
    code = F.when(sub.isNotNull() & (sub != "0x0"), sub).otherwise(normalized_code("status"))
    rows = security_log.filter(F.lower("target_account").contains(account.lower()))
    reason = F.coalesce(
        decode(code, STATUS_REASONS),
        F.when(F.col("event_id") == LOGON_OK, F.lit("success")),
        F.lit("unknown"),
    )
    return rows.select(
        "ts", "event_id", "target_account", "computer", "workstation", "ip_address",
        code.alias("code"), reason.alias("reason"),
    ).orderBy(F.col("ts").desc())


def risky_kerberos_ports(security_log: DataFrame) -> DataFrame:
    """Kerberos pre-authentication failures from a source port between 1 and 1023."""
    port = F.expr("try_cast(trim(ip_port) AS INT)")
    return (
        security_log.filter(F.col("event_id") == KERBEROS_PREAUTH_FAILED)
        .withColumn("port", port)
        .filter(F.col("port").between(1, 1023))
        .select("ts", "target_account", "computer", "ip_address", "port", "status")
    )


RISKY_KERBEROS_PORTS_SQL = """
SELECT ts, target_account, computer, ip_address, TRY_CAST(trim(ip_port) AS INTEGER) AS port, status
FROM security_log
WHERE event_id = 4771 AND TRY_CAST(trim(ip_port) AS INTEGER) BETWEEN 1 AND 1023
"""


def dormant_accounts(security_log: DataFrame, signin_log: DataFrame, watchlist: DataFrame,
                     as_of: dt.datetime, days: float = 30) -> DataFrame:
    """Watched users whose latest activity in either log is older than ``as_of - days``.

    ``watchlist`` has one column ``user`` (lower-case account names). Both logs are
    first reduced to one latest time per user with partial aggregation; only then
    is the (small) result joined to the watchlist, and only then is the cutoff
    applied, so that recent activity in one log hides old activity in the other.
    """
    onprem = security_log.filter(F.col("event_id") == LOGON_OK).select(
        account_key("target_account").alias("user"), "ts", F.lit(1).alias("priority"), F.lit("onprem").alias("source"))
    cloud = signin_log.select(
        principal_user("upn").alias("user"), "ts", F.lit(0).alias("priority"), F.lit("cloud").alias("source"))
    latest = (
        onprem.unionByName(cloud)
        .filter(F.col("user").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user")
        .agg(F.max(F.struct("ts", "priority", "source")).alias("last"))
    )
    watched = watchlist.select("user").distinct()
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days * 86400)} SECONDS")
    return (
        latest.join(watched, "user", "left_semi")
        .select("user", F.col("last.ts").alias("last_seen"), F.col("last.source").alias("source"))
        .filter(F.col("last_seen") < cutoff)
    )


def enabled_directory_watchlist(directory_users: DataFrame) -> DataFrame:
    """Watch every enabled directory account (by lower-cased, trimmed sam)."""
    return directory_users.filter(F.col("enabled")).select(F.lower(F.trim("sam")).alias("user"))


DORMANT_ACCOUNTS_SQL = r"""
WITH watch AS (
  SELECT DISTINCT lower(trim(sam)) AS u FROM directory_users WHERE enabled
), act AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(lower(trim(target_account)),
           '^[^\\]*\\', ''), '@.*$', ''), '\$$', '') AS u, ts, 1 AS prio, 'onprem' AS source
  FROM security_log WHERE event_id = 4624
  UNION ALL
  SELECT split_part(lower(trim(upn)), '@', 1), ts, 0, 'cloud' FROM signin_log
), ranked AS (
  SELECT u, ts, source, row_number() OVER (PARTITION BY u ORDER BY ts DESC, prio DESC) AS rn
  FROM act WHERE u IS NOT NULL AND ts IS NOT NULL AND u IN (SELECT u FROM watch)
)
SELECT u AS "user", ts AS last_seen, source FROM ranked
WHERE rn = 1 AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
"""


def _clean_ip(c: str) -> F.Column:
    ip = F.regexp_replace(F.trim(F.col(c)), "^::ffff:", "")
    return F.when(ip.isin("", "-", "127.0.0.1", "::1"), F.lit(None)).otherwise(ip)


def _latest_logon_ips(logons: DataFrame) -> DataFrame:
    """Per account: its latest logon time and every address seen at that time.

    The log is read once and reduced to one row for each account and address before accounts are
    grouped, so a very busy account is a few rows by then. The result is kept: both of its uses
    would otherwise read the log again."""
    seen = logons.groupBy("account_type", "name", "ip").agg(F.max("ts").alias("ts"))
    latest = seen.withColumn("last", F.max("ts").over(Window.partitionBy("account_type", "name")))
    state_root(logons.sparkSession)
    return latest.filter((F.col("ts") == F.col("last")) & F.col("ip").isNotNull()).drop("last").checkpoint()


def computer_last_user(security_log: DataFrame, computers: list[str] | None = None) -> DataFrame:
    """For each computer (optionally only the listed ones), the user whose latest logon
    came from an address the computer's latest logon used; the newest such user wins.
    """
    logons = _latest_logon_ips(security_log.filter(
        (F.col("event_id") == LOGON_OK) & F.col("account_type").isin("Machine", "User")).select(
        account_key("target_account").alias("name"), "account_type", "ts", _clean_ip("ip_address").alias("ip")))
    m = logons.filter((F.col("account_type") == "Machine") & F.col("name").isNotNull()).select(
        F.col("name").alias("computer"), F.col("ts").alias("computer_last_logon"), "ip")
    if computers is not None:
        m = m.filter(F.col("computer").isin([c.lower().strip().rstrip("$") for c in computers]))
    # Newest user per address first: a shared address (a proxy, a terminal server) then
    # contributes one candidate instead of every machine-user pair behind it.
    u = logons.filter((F.col("account_type") == "User") & F.col("name").isNotNull()).groupBy("ip").agg(
        F.max(F.struct(F.col("ts").alias("user_last_logon"), F.col("name").alias("user"), F.col("ip").alias("ip")))
        .alias("pick"))
    best = m.join(u, "ip").groupBy("computer").agg(
        F.max("computer_last_logon").alias("computer_last_logon"), F.max("pick").alias("pick"))
    return best.select(
        "computer", "computer_last_logon", F.col("pick.user").alias("user"),
        F.col("pick.user_last_logon").alias("user_last_logon"), F.col("pick.ip").alias("ip_address"))


# --- jobs over a folder of tables -------------------------------------------------------------


def failed_logons_per_hour_job(spark: SparkSession, folder: str, as_of=None, days: float = 3) -> DataFrame:
    return failed_logons_per_hour(read_table(spark, folder, "security_log"), resolve_as_of(spark, as_of), days)


def failed_logon_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    return failed_logon_reasons(read_table(spark, folder, "security_log"))


def kerberos_failures_job(spark: SparkSession, folder: str, summarize: bool = True) -> DataFrame:
    return kerberos_failures(read_table(spark, folder, "security_log"), summarize)


def ntlm_failures_job(spark: SparkSession, folder: str, summarize: bool = True) -> DataFrame:
    return ntlm_failures(read_table(spark, folder, "security_log"), summarize)


def account_timeline_job(spark: SparkSession, folder: str, account: str = "svc-sync") -> DataFrame:
    return account_timeline(read_table(spark, folder, "security_log"), account)


def risky_kerberos_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return risky_kerberos_ports(read_table(spark, folder, "security_log"))


def dormant_accounts_job(spark: SparkSession, folder: str, as_of=None, days: float = 30) -> DataFrame:
    return dormant_accounts(
        read_table(spark, folder, "security_log"), read_table(spark, folder, "signin_log"),
        enabled_directory_watchlist(read_table(spark, folder, "directory_users")),
        resolve_as_of(spark, as_of), days)


def computer_last_user_job(spark: SparkSession, folder: str, computers: list[str] | None = None) -> DataFrame:
    return computer_last_user(read_table(spark, folder, "security_log"), computers)


FAILED_LOGON_REASONS_SQL = f"""
SELECT ts, target_account, computer, workstation, ip_address, lower(trim(sub_status)) AS code,
       {sql_case("lower(trim(sub_status))", STATUS_REASONS, "'Unknown'")} AS reason
FROM security_log WHERE event_id = 4625 AND account_type = 'User'
"""

ACCOUNT_TIMELINE_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN lower(trim(sub_status)) IS NOT NULL AND lower(trim(sub_status)) <> '0x0'
                 THEN lower(trim(sub_status)) ELSE lower(trim(status)) END AS code
  FROM security_log WHERE contains(lower(target_account), 'svc-sync'))
SELECT ts, event_id, target_account, computer, workstation, ip_address, code,
       coalesce({sql_case("code", STATUS_REASONS, "NULL")},
                CASE WHEN event_id = 4624 THEN 'success' END, 'unknown') AS reason
FROM r
"""


def lockout_sources(security_log: DataFrame, hours: int = 24) -> DataFrame:
    """Failed logons of each locked account in the ``hours`` up to the lockout, how many addresses they came from
    and the address of most of them: (account_key, locked_at, failures, addresses, top_address).

    Equal rows count once. An account's failures are read once a day in order of time, however many lockouts they
    count for, and the days of an account that fails all the time are read apart from each other."""
    events = security_log.filter(F.col("event_id").isin(4740, 4625)).distinct().select(
        "event_id", "ts", account_key("target_account").alias("account_key"),
        F.regexp_replace(F.trim("ip_address"), "(?i)^::ffff:", "").alias("address"))
    locked = events.filter("event_id = 4740").select("account_key", F.col("ts").alias("at")).distinct()
    failed = events.filter("event_id = 4625").select(
        "account_key", F.col("ts").alias("at"), F.when(~F.col("address").isin("", "-"), F.col("address")).alias("source"))
    return counts_before(locked, failed, "account_key", hours).select(
        "account_key", F.col("at").alias("locked_at"), F.col("events").alias("failures"),
        F.col("sources").alias("addresses"), F.col("top_source").alias("top_address"))


LOCKOUT_SOURCES_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM security_log WHERE event_id IN (4740, 4625)),
k AS (SELECT event_id, ts, regexp_replace(regexp_replace(regexp_replace(lower(trim(target_account)), '^[^\\]*\\', ''), '@.*$', ''), '\$$', '') AS account_key,
             nullif(nullif(regexp_replace(trim(ip_address, ' '), '^::ffff:', '', 'i'), ''), '-') AS address FROM e),
l AS (SELECT DISTINCT account_key, ts AS locked_at FROM k WHERE event_id = 4740),
f AS (SELECT l.account_key, locked_at, address, count(*) AS n FROM l JOIN k ON k.event_id = 4625 AND k.account_key = l.account_key
        AND ts BETWEEN locked_at - INTERVAL 24 HOUR AND locked_at GROUP BY ALL)
SELECT account_key, locked_at, coalesce(sum(n), 0)::BIGINT AS failures, count(address) AS addresses,
       (list(address ORDER BY n DESC, address) FILTER (address IS NOT NULL))[1] AS top_address
FROM l LEFT JOIN f USING (account_key, locked_at) GROUP BY ALL
"""


def lockout_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the failed logons before each account lockout came from."""
    return lockout_sources(read_table(spark, folder, "security_log"))


def failed_logon_trend_job(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    """Hourly failed logons of a quarter, written in SQL with the library's SQL functions."""
    return failed_logons_per_hour_sql(spark, read_table(spark, folder, "security_log"), str(resolve_as_of(spark, as_of)), days)


FAILED_LOGON_TREND_SQL = FAILED_LOGONS_PER_HOUR_SQL.replace("INTERVAL 3 DAY", "INTERVAL 90 DAY")
