"""Cloud sign-in reports: office users, named networks, authentication methods,
report-only policy failures, legacy authentication and device inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.functions.codes import SIGNIN_INTERRUPT_CODES
from opsanalytics.functions.jsoncols import AUTH_DETAILS, NETWORKS, POLICIES, json_array, with_json_arrays
from opsanalytics.functions.timecols import humanize_age, ts_lit, week_start
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.tables import read_table

JOINED_TRUST_TYPES = ["Hybrid Azure AD joined", "Azure AD joined", "Azure AD registered"]
OFFICE_PREFIXES = ["198.51.100."]


def succeeded() -> F.Column:
    """A sign-in succeeds when its result code, trimmed, is ``0``."""
    return F.coalesce(F.trim(F.col("result_type")) == "0", F.lit(False))


def _lookback(as_of: dt.datetime, days: float) -> F.Column:
    end = ts_lit(as_of)
    return (F.col("ts") > end - F.expr(f"INTERVAL {int(days * 86400)} SECONDS")) & (F.col("ts") <= end)


def _user_key() -> F.Column:
    return F.lower(F.trim(F.col("upn")))


def office_signins(signin_log: DataFrame, as_of: dt.datetime, days: float, prefixes: list[str]) -> DataFrame:
    from_office = F.lit(False)
    for prefix in prefixes:
        from_office = from_office | F.coalesce(F.col("ip_address").startswith(prefix), F.lit(False))
    return signin_log.filter(_lookback(as_of, days) & succeeded() & from_office).select(
        F.to_date("ts").alias("day"), F.col("device.trustType").alias("trust_type"), _user_key().alias("user"))


def office_users_per_day(signin_log: DataFrame, as_of: dt.datetime, days: float = 180,
                         prefixes: list[str] = OFFICE_PREFIXES) -> DataFrame:
    """Exact distinct users per UTC day and device trust type signing in from an office address."""
    return office_signins(signin_log, as_of, days, prefixes).groupBy("day", "trust_type").agg(
        F.countDistinct("user").alias("users"))


def office_users_per_day_approx(signin_log: DataFrame, as_of: dt.datetime, days: float = 180,
                                prefixes: list[str] = OFFICE_PREFIXES, rsd: float = 0.01) -> DataFrame:
    """As :func:`office_users_per_day` with a HyperLogLog++ estimate of the distinct count;
    its sketch merges across partitions without shuffling the users themselves."""
    return office_signins(signin_log, as_of, days, prefixes).groupBy("day", "trust_type").agg(
        F.approx_count_distinct("user", rsd).alias("users"))


OFFICE_USERS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, device.trustType AS trust_type,
       count(DISTINCT lower(trim(upn))) AS users
FROM signin_log
WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 180 DAY
  AND ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND trim(result_type) = '0' AND starts_with(ip_address, '198.51.100.')
GROUP BY 1, 2
"""


def users_per_network(signin_log: DataFrame, as_of: dt.datetime, days: float = 90) -> DataFrame:
    """Weekly distinct successful users per named network, keyed by the first location's
    whole list of network names written as compact JSON."""
    networks = json_array("networks", NETWORKS)
    network = F.to_json(F.get(networks, 0).getField("networkNames"))
    rows = signin_log.filter(
        _lookback(as_of, days) & succeeded()
        & ~F.lower("display_name").contains("admin") & ~F.lower("display_name").contains("svc-")
    ).select(week_start("ts").alias("week_start"), network.alias("network"), _user_key().alias("user"))
    rows = rows.filter(F.col("network").isNotNull() & ~F.col("network").isin("", "[]"))
    return rows.groupBy("week_start", "network").agg(F.countDistinct("user").alias("users"))


def auth_method_trend(signin_log: DataFrame, as_of: dt.datetime, days: float = 90,
                      app: str = "Windows Sign In") -> DataFrame:
    """Weekly count of successful authentication steps by method for Windows sign-ins
    on joined or registered devices, without the directory sync account."""
    rows = signin_log.filter(
        _lookback(as_of, days) & (F.col("app") == app) & succeeded()
        & F.col("device.trustType").isin(JOINED_TRUST_TYPES)
        & ~_user_key().startswith("svc-sync")
    )
    steps = rows.select(week_start("ts").alias("week_start"),
                        F.explode(json_array("auth_details", AUTH_DETAILS)).alias("step"))
    steps = steps.filter(F.col("step.succeeded") & (F.col("step.authenticationMethod") != "Previously satisfied"))
    return steps.groupBy("week_start", F.col("step.authenticationMethod").alias("method")).agg(
        F.count(F.lit(1)).alias("steps"))


def report_only_policy_failures(signin_log: DataFrame) -> DataFrame:
    """One row per sign-in and access policy whose report-only evaluation failed."""
    pol = signin_log.select("ts", "upn", "app", F.explode(json_array("policies", POLICIES)).alias("p"))
    return pol.filter(F.col("p.result") == "reportOnlyFailure").select(
        "ts", "upn", "app", F.col("p.displayName").alias("policy_name"))


def _client() -> F.Column:
    c = F.col("client_app")
    return F.when(c.isNull() | (c == ""), F.lit("Unknown")).otherwise(c)


def legacy_auth_details(signin_log: DataFrame, as_of: dt.datetime, limit: int = 20000) -> DataFrame:
    """The newest sign-ins from legacy clients (anything but browsers, modern apps or
    unknown clients; Exchange ActiveSync counts as legacy), with status class and age."""
    client = _client()
    legacy = ~(client.contains("Browser") | client.contains("Mobile Apps and Desktop clients")
               | client.contains("Unknown"))
    code = F.col("status.errorCode")
    status = (F.when(code == 0, "Success").when(code.isin(SIGNIN_INTERRUPT_CODES), "Interrupt")
              .otherwise("Failure"))
    rows = signin_log.filter(legacy).select(
        "ts", "display_name", "app", client.alias("client"), code.alias("code"), status.alias("sign_in_status"),
        humanize_age("ts", ts_lit(as_of)).alias("age"),
        F.col("device.operatingSystem").alias("os"), F.col("device.browser").alias("browser"),
        F.col("place.countryOrRegion").alias("country"), F.col("place.state").alias("state"),
        F.col("place.city").alias("city"),
    )
    return rows.orderBy(F.col("ts").desc()).limit(limit)


def _legacy_other_clients(signin_log: DataFrame) -> DataFrame:
    """Successful 'Other clients' sign-ins; Exchange ActiveSync does not count here."""
    client = _client()
    keep = (client.contains("Other clients") & ~client.contains("Browser")
            & ~client.contains("Mobile Apps and Desktop clients") & ~client.contains("Exchange ActiveSync"))
    return signin_log.filter(keep & succeeded()).withColumn("client", client)


def legacy_auth_users(signin_log: DataFrame) -> DataFrame:
    """Successful legacy ('Other clients') sign-ins counted by identity and app."""
    return _legacy_other_clients(signin_log).groupBy("identity", "app").agg(F.count(F.lit(1)).alias("sign_ins"))


LEGACY_AUTH_USERS_SQL = """
SELECT identity, app, count(*) AS sign_ins
FROM (SELECT *, CASE WHEN client_app IS NULL OR client_app = '' THEN 'Unknown' ELSE client_app END AS client
      FROM signin_log)
WHERE contains(client, 'Other clients') AND NOT contains(client, 'Browser')
  AND NOT contains(client, 'Mobile Apps and Desktop clients') AND NOT contains(client, 'Exchange ActiveSync')
  AND trim(result_type) = '0'
GROUP BY 1, 2
"""

# Legacy client names and the mail protocol each stands for.
LEGACY_PROTOCOLS = [
    ("Other clients; POP", "POP"),
    ("Other clients; MAPI", "MAPI"),
    ("Other clients; SMTP", "SMTP"),
    ("Other clients; IMAP", "IMAP"),
    ("Other clients", "OtherClients"),
    ("Other clients; Older Office clients", "OlderOfficeclients"),
]


def legacy_auth_protocols(signin_log: DataFrame) -> DataFrame:
    """Successful legacy sign-ins with the protocol decoded, counted by user, app, place, device and time."""
    protocol = F.concat(F.lit("Unknown reason substatus: "), F.col("client"))
    for name, label in reversed(LEGACY_PROTOCOLS):
        protocol = F.when(F.col("client") == name, F.lit(label)).otherwise(protocol)
    rows = _legacy_other_clients(signin_log).select(
        "upn", "identity", "app", protocol.alias("protocol"), F.col("place.state").alias("state"),
        F.col("device.browser").alias("browser"), F.col("device.operatingSystem").alias("os"), "ip_address", "ts")
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("sign_ins"))


def flatten_signins(signin_log: DataFrame) -> DataFrame:
    """Sign-ins with their JSON text columns parsed into typed arrays and a flag for unparsable JSON."""
    parsed = with_json_arrays(
        signin_log.select("ts", "upn", "app", "client_app", "auth_details", "policies", "networks"),
        {"auth_details": AUTH_DETAILS, "policies": POLICIES, "networks": NETWORKS})
    return parsed.select(
        "ts", "upn", "app", "client_app",
        F.col("auth_details.authenticationMethod").alias("methods"), F.col("auth_details.succeeded").alias("passed"),
        F.col("policies.displayName").alias("policy_names"), F.col("policies.result").alias("policy_results"),
        F.get("networks", 0).getField("networkNames").alias("network_names"),
        (F.col("bad_auth_details") | F.col("bad_policies") | F.col("bad_networks")).alias("bad_json"))


def device_inventory(signin_log: DataFrame, log_type: str = "DeviceInventory") -> DataFrame:
    """One record per device name: latest sign-in time with the operating system and
    trust type of that sign-in (ties: smallest operating system)."""
    latest = (
        signin_log.filter(F.col("device.displayName").isNotNull())
        .groupBy(F.col("device.displayName").alias("device"))
        .agg(F.min(F.struct(
            (-F.unix_micros("ts")).alias("neg_ts"), F.col("device.operatingSystem").alias("os"),
            F.col("device.trustType").alias("trust_type"), F.col("ts").alias("ts"))).alias("pick"))
    )
    return latest.select(F.lit(log_type).alias("log_type"), "device", F.col("pick.ts").alias("last_seen"),
                         F.col("pick.os").alias("os"), F.col("pick.trust_type").alias("trust_type"))


DEVICE_INVENTORY_SQL = """
SELECT 'DeviceInventory' AS log_type, device, last_seen, os, trust_type FROM (
  SELECT device.displayName AS device, ts AS last_seen, device.operatingSystem AS os,
         device.trustType AS trust_type,
         row_number() OVER (PARTITION BY device.displayName
                            ORDER BY ts DESC, device.operatingSystem ASC NULLS FIRST,
                                     device.trustType ASC NULLS FIRST) AS rn
  FROM signin_log WHERE device.displayName IS NOT NULL)
WHERE rn = 1
"""


# --- jobs over a folder of tables -------------------------------------------------------------


def office_users_per_day_job(spark: SparkSession, folder: str, as_of=None, days: float = 180) -> DataFrame:
    return office_users_per_day(read_table(spark, folder, "signin_log"), resolve_as_of(spark, as_of), days)


def office_users_per_day_approx_job(spark: SparkSession, folder: str, as_of=None, days: float = 180) -> DataFrame:
    return office_users_per_day_approx(read_table(spark, folder, "signin_log"), resolve_as_of(spark, as_of), days)


def users_per_network_job(spark: SparkSession, folder: str, as_of=None, days: float = 90) -> DataFrame:
    return users_per_network(read_table(spark, folder, "signin_log"), resolve_as_of(spark, as_of), days)


def auth_method_trend_job(spark: SparkSession, folder: str, as_of=None, days: float = 90) -> DataFrame:
    return auth_method_trend(read_table(spark, folder, "signin_log"), resolve_as_of(spark, as_of), days)


def report_only_policy_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_only_policy_failures(read_table(spark, folder, "signin_log"))


def legacy_auth_details_job(spark: SparkSession, folder: str, as_of=None, limit: int = 20000) -> DataFrame:
    return legacy_auth_details(read_table(spark, folder, "signin_log"), resolve_as_of(spark, as_of), limit)


def legacy_auth_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return legacy_auth_users(read_table(spark, folder, "signin_log"))


def legacy_auth_protocols_job(spark: SparkSession, folder: str) -> DataFrame:
    return legacy_auth_protocols(read_table(spark, folder, "signin_log"))


def _duck_json(col: str) -> str:
    """DuckDB expression for the JSON text of ``col``, decoding a double-encoded string once."""
    t = f"trim({col})"
    return (f"CASE WHEN starts_with({t}, '\"') THEN (CASE WHEN json_valid({t}) "
            f"THEN trim(json_extract_string({t}, '$')) END) ELSE {t} END")


def _duck_is_array(u: str) -> str:
    return f"coalesce(CASE WHEN json_valid({u}) THEN json_type({u}) = 'ARRAY' ELSE false END, false)"


USERS_PER_NETWORK_SQL = f"""
WITH s AS (SELECT *, {_duck_json('networks')} AS u FROM signin_log),
n AS (SELECT *, CASE WHEN {_duck_is_array('u')} THEN json_extract(u, '$[0].networkNames')::VARCHAR END AS net FROM s)
SELECT timezone('UTC', date_trunc('week', timezone('UTC', ts))) AS week_start, net AS network,
       count(DISTINCT lower(trim(upn))) AS users
FROM n
WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY
  AND ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND trim(result_type) = '0'
  AND NOT contains(lower(display_name), 'admin') AND NOT contains(lower(display_name), 'svc-')
  AND net IS NOT NULL AND net NOT IN ('', '[]', 'null')
GROUP BY 1, 2
"""

AUTH_METHOD_TREND_SQL = f"""
WITH s AS (SELECT *, {_duck_json('auth_details')} AS u FROM signin_log
           WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY
             AND ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
             AND app = 'Windows Sign In' AND trim(result_type) = '0'
             AND device.trustType IN ('Hybrid Azure AD joined', 'Azure AD joined', 'Azure AD registered')
             AND NOT starts_with(lower(trim(upn)), 'svc-sync')),
steps AS (SELECT timezone('UTC', date_trunc('week', timezone('UTC', ts))) AS week_start,
                 unnest(CASE WHEN {_duck_is_array('u')} THEN json_extract(u, '$[*]') END) AS step FROM s)
SELECT week_start, json_extract_string(step, '$.authenticationMethod') AS method, count(*) AS steps
FROM steps
WHERE json_extract(step, '$.succeeded')::BOOLEAN
  AND json_extract_string(step, '$.authenticationMethod') <> 'Previously satisfied'
GROUP BY 1, 2
"""

REPORT_ONLY_POLICY_FAILURES_SQL = f"""
WITH s AS (SELECT ts, upn, app, {_duck_json('policies')} AS u FROM signin_log),
p AS (SELECT ts, upn, app, unnest(CASE WHEN {_duck_is_array('u')} THEN json_extract(u, '$[*]') END) AS pol FROM s)
SELECT ts, upn, app, json_extract_string(pol, '$.displayName') AS policy_name
FROM p WHERE json_extract_string(pol, '$.result') = 'reportOnlyFailure'
"""

LEGACY_AUTH_PROTOCOLS_SQL = """
WITH s AS (SELECT *, CASE WHEN client_app IS NULL OR client_app = '' THEN 'Unknown' ELSE client_app END AS client
           FROM signin_log)
SELECT upn, identity, app,
       CASE client WHEN 'Other clients; POP' THEN 'POP' WHEN 'Other clients; MAPI' THEN 'MAPI'
                   WHEN 'Other clients; SMTP' THEN 'SMTP' WHEN 'Other clients; IMAP' THEN 'IMAP'
                   WHEN 'Other clients' THEN 'OtherClients'
                   WHEN 'Other clients; Older Office clients' THEN 'OlderOfficeclients'
                   ELSE 'Unknown reason substatus: ' || client END AS protocol,
       place.state AS state, device.browser AS browser, device.operatingSystem AS os, ip_address, ts,
       count(*) AS sign_ins
FROM s
WHERE contains(client, 'Other clients') AND NOT contains(client, 'Browser')
  AND NOT contains(client, 'Mobile Apps and Desktop clients') AND NOT contains(client, 'Exchange ActiveSync')
  AND trim(result_type) = '0'
GROUP BY ALL
"""

SIGNIN_FLATTEN_SQL = f"""
WITH s AS (SELECT *, {_duck_json('auth_details')} AS ua, {_duck_json('policies')} AS up,
                  {_duck_json('networks')} AS un FROM signin_log),
v AS (SELECT *, {_duck_is_array('ua')} AS oka, {_duck_is_array('up')} AS okp, {_duck_is_array('un')} AS okn FROM s)
SELECT ts, upn, app, client_app,
  CASE WHEN oka THEN json_extract_string(ua, '$[*].authenticationMethod') END AS methods,
  CASE WHEN oka THEN list_transform(json_extract(ua, '$[*].succeeded'), lambda x: x::BOOLEAN) END AS passed,
  CASE WHEN okp THEN json_extract_string(up, '$[*].displayName') END AS policy_names,
  CASE WHEN okp THEN json_extract_string(up, '$[*].result') END AS policy_results,
  CASE WHEN okn AND json_array_length(un) > 0
            AND json_type(json_extract(un, '$[0].networkNames')) = 'ARRAY'
       THEN json_extract_string(un, '$[0].networkNames[*]') END AS network_names,
  (coalesce(trim(auth_details), '') <> '' AND NOT oka) OR (coalesce(trim(policies), '') <> '' AND NOT okp)
    OR (coalesce(trim(networks), '') <> '' AND NOT okn) AS bad_json
FROM v
"""


LEGACY_AUTH_DETAILS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN client_app IS NULL OR client_app = '' THEN 'Unknown' ELSE client_app END AS client,
                  CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(ts)) / 1000000) AS BIGINT)
                    AS secs
           FROM signin_log)
SELECT ts, display_name, app, client, status.errorCode AS code,
       CASE WHEN status.errorCode = 0 THEN 'Success'
            WHEN status.errorCode IN ({", ".join(str(c) for c in SIGNIN_INTERRUPT_CODES)}) THEN 'Interrupt'
            ELSE 'Failure' END AS sign_in_status,
       CASE WHEN secs < 120 THEN secs || ' seconds ago' WHEN secs < 7200 THEN (secs // 60) || ' minutes ago'
            WHEN secs < 172800 THEN (secs // 3600) || ' hours ago' ELSE (secs // 86400) || ' days ago' END AS age,
       device.operatingSystem AS os, device.browser AS browser, place.countryOrRegion AS country,
       place.state AS state, place.city AS city
FROM s
WHERE NOT (contains(client, 'Browser') OR contains(client, 'Mobile Apps and Desktop clients')
           OR contains(client, 'Unknown'))
ORDER BY ts DESC LIMIT 20000
"""
