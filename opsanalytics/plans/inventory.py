"""Computer, device, file and authentication-method inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.functions.accounts import account_key
from opsanalytics.functions.codes import decode
from opsanalytics.functions.jsoncols import AUTH_DETAILS, json_array
from opsanalytics.functions.timecols import ts_lit
from opsanalytics.plans.signins import succeeded
from opsanalytics.operators.textsearch import join_substring
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.tables import read_table

# Windows 10 build numbers and the release each belongs to.
WINDOWS_RELEASES = [
    ("10240", "1507"), ("10586", "1511"), ("14393", "1607"), ("15063", "1703"),
    ("16299", "1709"), ("17134", "1803"), ("17763", "1809"),
]
# Methods that are a password, not a second factor.
SINGLE_FACTOR_METHODS = ["Password", "Previously satisfied"]


def machine_last_logons(security_log: DataFrame) -> DataFrame:
    """Computers seen logging on (machine accounts of event 4624) with their last logon time."""
    return security_log.filter((F.col("event_id") == 4624) & (F.col("account_type") == "Machine")).groupBy(
        account_key("target_account").alias("name")).agg(F.max("ts").alias("last_logon"))


def known_computers(security_log: DataFrame, devices: DataFrame) -> DataFrame:
    """Every computer that logged on or is a managed device: (name, last_logon), names in lower case.

    A synchronisation of the device counts as a logon; a device with neither never logged on."""
    managed = devices.select(F.lower(F.trim("name")).alias("name"), F.col("last_sync").alias("last_logon"))
    return machine_last_logons(security_log).unionByName(managed).filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.max("last_logon").alias("last_logon"))


def inactive_computers(computers: DataFrame, as_of: dt.datetime, days: int = 180, scope: str = "both",
                       exclude: list[str] = ()) -> DataFrame:
    """Enabled computers inactive for ``days`` (scope 'inactive'), never logged on ('never'),
    or either ('both'), less excluded names. ``computers``: (name, last_logon[, enabled])."""
    enabled = F.coalesce(F.col("enabled"), F.lit(True)) if "enabled" in computers.columns else F.lit(True)
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    never = F.col("last_logon").isNull()
    stale = F.coalesce(F.col("last_logon") < cutoff, F.lit(False))
    cond = {"inactive": stale, "never": never, "both": stale | never}[scope]
    rows = computers.filter(enabled & cond)
    if exclude:
        rows = rows.filter(~F.lower("name").isin([e.lower() for e in exclude]))
    return rows.select("name", "last_logon",
                       F.when(never, F.lit("never")).otherwise(F.lit("inactive")).alias("reason"))


def clean_os_name(c: str) -> F.Column:
    """The name without trade mark signs and outer blanks."""
    return F.trim(F.regexp_replace(F.col(c), "[®™]", ""))


def os_release(version: str) -> F.Column:
    """Release name for a known Windows build found in the version text, else the version."""
    out = F.col(version)
    for build, release in reversed(WINDOWS_RELEASES):
        out = F.when(F.col(version).contains(build), F.lit(f"{build}:{release}")).otherwise(out)
    return out


def os_inventory(devices: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Devices seen in the last ``days`` counted by cleaned OS name and release.
    ``devices``: (name, os, os_version, last_seen)."""
    recent = devices.filter((F.col("last_seen") >= ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS"))
                            & (F.col("last_seen") <= ts_lit(as_of)))
    return recent.groupBy(clean_os_name("os").alias("os"), os_release("os_version").alias("release")).agg(
        F.countDistinct("name").alias("devices"))


def signin_devices(signin_log: DataFrame) -> DataFrame:
    """Devices named in sign-ins with their operating system and last sign-in time."""
    return signin_log.filter(F.col("device.displayName").isNotNull()).groupBy(
        F.col("device.displayName").alias("name")).agg(
        F.max(F.struct("ts", F.col("device.operatingSystem").alias("os"))).alias("last")).select(
        "name", F.col("last.os").alias("os"),
        F.nullif(F.regexp_extract("last.os", r"(\d+(?:\.\d+)*)", 1), F.lit("")).alias("os_version"),
        F.col("last.ts").alias("last_seen"))


OS_INVENTORY_SQL = r"""
WITH d AS (SELECT name, os, last_seen FROM (
             SELECT device.displayName AS name, device.operatingSystem AS os, ts AS last_seen,
                    row_number() OVER (PARTITION BY device.displayName
                                       ORDER BY ts DESC, device.operatingSystem DESC NULLS LAST) AS rn
             FROM signin_log WHERE device.displayName IS NOT NULL) WHERE rn = 1)
SELECT trim(regexp_replace(os, '[®™]', '', 'g')) AS os,
       nullif(regexp_extract(os, '(\d+(\.\d+)*)', 1), '') AS release, count(DISTINCT name) AS devices
FROM d WHERE last_seen >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND last_seen <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2
"""


def file_type_counts(listing: DataFrame) -> DataFrame:
    """Per directory, file counts by extension, largest first, joined as one line
    (``parquet: 12, json: 3``). ``listing``: (directory, extension)."""
    per_ext = listing.groupBy("directory", F.coalesce(F.nullif(F.col("extension"), F.lit("")), F.lit("(none)"))
                              .alias("extension")).agg(F.count(F.lit(1)).alias("files"))
    per_dir = per_ext.groupBy("directory").agg(
        F.sum("files").alias("files"),
        F.array_sort(F.collect_list(F.struct((-F.col("files")).alias("neg"), "extension", "files"))).alias("c"))
    line = F.array_join(F.transform("c", lambda s: F.concat(s["extension"], F.lit(": "), s["files"].cast("string"))),
                        ", ")
    return per_dir.select("directory", "files", line.alias("extensions"))


def auth_methods_per_user(signin_log: DataFrame) -> DataFrame:
    """Successful authentication steps per user and method."""
    steps = signin_log.filter(succeeded()).select(F.lower(F.trim("upn")).alias("upn"),
                              F.explode(json_array("auth_details", AUTH_DETAILS)).alias("s"))
    steps = steps.filter(F.col("s.succeeded") & F.col("s.authenticationMethod").isNotNull() & F.col("upn").isNotNull())
    return steps.groupBy("upn", F.col("s.authenticationMethod").alias("method")).agg(F.count(F.lit(1)).alias("steps"))


def mfa_user_details(signin_log: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Per enabled directory user: authentication methods used in successful sign-ins, the
    most used one (ties: first by name) and whether a second factor is in use."""
    per = auth_methods_per_user(signin_log)
    users = per.groupBy("upn").agg(
        F.array_sort(F.collect_list("method")).alias("methods"),
        F.min(F.struct((-F.col("steps")).alias("neg"), "method")).alias("top"),
        F.max((~F.col("method").isin(SINGLE_FACTOR_METHODS)).cast("int")).alias("mfa"))
    directory = directory_users.filter(F.coalesce("enabled", F.lit(False))).select(
        F.lower(F.trim("upn")).alias("upn"), "sam", "display_name", "department")
    return directory.join(users, "upn", "left").select(
        "upn", "sam", "display_name", "department", "methods", F.col("top.method").alias("default_method"),
        F.when(F.col("mfa") == 1, F.lit("Enabled")).otherwise(F.lit("Disabled")).alias("mfa_state"))


def mfa_summary(details: DataFrame) -> DataFrame:
    """User counts and rounded percentages (half-even, 2 decimals) by default method and by MFA state.

    Each user row yields one (dimension, value) pair per dimension, so the details are
    computed and aggregated once for both dimensions."""
    method = F.coalesce("default_method", F.lit("(none)"))
    pairs = F.explode(F.array(
        F.struct(F.lit("default_method").alias("dimension"), method.alias("value")),
        F.struct(F.lit("mfa_state").alias("dimension"), F.col("mfa_state").alias("value"))))
    both = details.select(pairs.alias("p")).groupBy(F.col("p.dimension").alias("dimension"),
                                                     F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy("dimension"))
    return both.select("dimension", "value", "users", F.bround(F.col("users") * 100.0 / total, 2).alias("percent"))


# --- jobs over a folder of tables -------------------------------------------------------------


def inactive_computers_job(spark: SparkSession, folder: str, as_of=None, days: int = 180) -> DataFrame:
    return inactive_computers(known_computers(read_table(spark, folder, "security_log"), read_table(spark, folder, "devices")),
                              resolve_as_of(spark, as_of), days)


def os_inventory_job(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    return os_inventory(signin_devices(read_table(spark, folder, "signin_log")), resolve_as_of(spark, as_of), days)


def database_files(file_samples: DataFrame) -> DataFrame:
    """Every database file once, as (directory, extension): the server and folder it lies in."""
    path = r"^(.*)[\\/]([^\\/]*?)(?:\.([^.\\/]+))?$"
    return file_samples.select("server", "physical_name").distinct().select(
        F.concat_ws(" ", "server", F.regexp_extract("physical_name", path, 1)).alias("directory"),
        F.lower(F.regexp_extract("physical_name", path, 3)).alias("extension"))


def file_type_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many database files of each type every folder of a server holds."""
    return file_type_counts(database_files(read_table(spark, folder, "file_samples")))


FILE_TYPE_COUNTS_SQL = r"""
WITH f AS (SELECT DISTINCT server, physical_name FROM file_samples),
e AS (SELECT server || ' ' || regexp_extract(physical_name, '^(.*)[\\/]', 1) AS directory,
             coalesce(nullif(lower(regexp_extract(physical_name, '\.([^.\\/]+)$', 1)), ''), '(none)') AS extension, count(*) AS files FROM f GROUP BY ALL)
SELECT directory, sum(files)::BIGINT AS files, string_agg(extension || ': ' || files, ', ' ORDER BY files DESC, extension) AS extensions
FROM e GROUP BY directory
"""


def mfa_user_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return mfa_user_details(read_table(spark, folder, "signin_log"), read_table(spark, folder, "directory_users"))


def mfa_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return mfa_summary(mfa_user_details_job(spark, folder))


# Domain role numbers of a computer and their meaning.
DOMAIN_ROLES = [(0, "Standalone workstation"), (1, "Member workstation"), (2, "Standalone server"),
                (3, "Member server"), (4, "Backup domain controller"), (5, "Primary domain controller")]
# Logical drive type numbers and their meaning.
DRIVE_TYPES = [(0, "Unknown"), (1, "No root directory"), (2, "Removable disk"), (3, "Local disk"),
               (4, "Network drive"), (5, "Compact disc"), (6, "RAM disk")]


def model_families(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Model family per model code: the first catalog line (by line number) holding the code anywhere,
    in any case; the family is the text before ``(``. ``models``: (model); ``catalog``: (line_no, line)."""
    codes = models.select(F.upper(F.trim("model")).alias("code")).distinct()
    hit = join_substring(catalog.select("line_no", "line", F.upper("line").alias("_line")), codes, "_line", "code")
    return hit.groupBy("code").agg(F.min(F.struct("line_no", "line")).alias("first")).select(
        "code", F.trim(F.substring_index(F.col("first.line"), "(", 1)).alias("family"))


def hardware_inventory(systems: DataFrame, memory: DataFrame, disks: DataFrame, adapters: DataFrame,
                       catalog: DataFrame | None = None) -> DataFrame:
    """Per computer: decoded domain role, total memory, local disks, IP-enabled adapters and
    model family. Each child table is reduced to one row per computer before any join.

    ``systems``: (computer, model, domain_role); ``memory``: (computer, capacity_bytes);
    ``disks``: (computer, drive, drive_type, size_bytes, free_bytes); ``adapters``:
    (computer, description, ip_enabled, ip_addresses array<string>).
    """
    mem = memory.groupBy("computer").agg((F.sum("capacity_bytes") / F.lit(1 << 30)).alias("memory_gb"))
    dsk = disks.groupBy("computer").agg(
        F.count(F.lit(1)).alias("disks"),
        F.sum(F.when(F.col("drive_type") == 3, F.col("size_bytes"))).alias("local_bytes"),
        F.sum(F.when(F.col("drive_type") == 3, F.col("free_bytes"))).alias("local_free_bytes"),
        F.array_join(F.array_sort(F.collect_set(F.concat_ws(" ", "drive", decode_drive("drive_type")))), ", ")
        .alias("drives"))
    net = adapters.filter(F.coalesce("ip_enabled", F.lit(False))).groupBy("computer").agg(
        F.count(F.lit(1)).alias("ip_adapters"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.coalesce("ip_addresses", F.array().cast("array<string>")))))), ", ").alias("ip_addresses"))
    out = systems.join(mem, "computer", "left").join(dsk, "computer", "left").join(net, "computer", "left")
    out = out.withColumn("role", decode(F.col("domain_role"), DOMAIN_ROLES, "Unknown"))
    if catalog is not None:
        fam = model_families(systems.select("model"), catalog)
        out = out.withColumn("code", F.upper(F.trim("model"))).join(fam, "code", "left").drop("code")
    else:
        out = out.withColumn("family", F.lit(None).cast("string"))
    return out.select("computer", "model", "family", "role", F.round("memory_gb", 1).alias("memory_gb"), "disks",
                      (F.col("local_bytes") / F.lit(1 << 30)).cast("bigint").alias("local_gb"),
                      (F.col("local_free_bytes") / F.lit(1 << 30)).cast("bigint").alias("local_free_gb"),
                      "drives", "ip_adapters", "ip_addresses")


def decode_drive(c: str) -> F.Column:
    return decode(F.col(c), DRIVE_TYPES, "Unknown")


def computers_by_unit(computers: DataFrame) -> DataFrame:
    """Each computer with its direct organisational unit (the distinguished name after the
    first component), and the count of computers per unit and OS."""
    unit = F.regexp_extract("dn", r"^(?:\\,|[^,])*,(.*)$", 1)
    listed = computers.select("name", "os", unit.alias("unit"))
    counts = listed.groupBy("unit", "os").agg(F.count(F.lit(1)).alias("computers"))
    return listed.join(counts, ["unit", "os"]).select("unit", "name", "os", "computers")
