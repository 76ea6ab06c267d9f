"""Database server fleet reports over exported catalogs: compatibility levels, support
status, encryption, volume space, disk trends, backup restore chains, audited
corrections, masked test copies and message attachments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsanalytics.functions.codes import decode
from opsanalytics.functions.text import fold_diacritics
from opsanalytics.functions.timecols import ts_lit
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.tables import read_table

# Database compatibility levels and the server release each belongs to.
COMPATIBILITY_RELEASES = [
    (80, "SQL Server 2000"), (90, "SQL Server 2005"), (100, "SQL Server 2008"), (110, "SQL Server 2012"),
    (120, "SQL Server 2014"), (130, "SQL Server 2016"), (140, "SQL Server 2017"), (150, "SQL Server 2019"),
    (160, "SQL Server 2022"),
]
# Transparent data encryption states of a database.
ENCRYPTION_STATES = [
    (0, "No database encryption key present, no encryption"), (1, "Unencrypted"),
    (2, "Encryption in progress"), (3, "Encrypted"), (4, "Key change in progress"),
    (5, "Decryption in progress"), (6, "Protection change in progress"),
]
MB = 1048576


def compatibility_mismatch(databases: DataFrame) -> DataFrame:
    """Databases whose compatibility level differs from database 1 (master) on the same
    server, with the release name and the number of 10-level steps behind master.
    ``databases``: (server, name, database_id, compatibility_level)."""
    master = databases.filter(F.col("database_id") == 1).select(
        "server", F.col("compatibility_level").alias("master_level"))
    out = databases.join(master, "server").filter(F.col("compatibility_level") != F.col("master_level"))
    return out.select(
        "server", "name", "compatibility_level", "master_level",
        decode(F.col("compatibility_level"), COMPATIBILITY_RELEASES, "Unknown").alias("release"),
        ((F.col("master_level") - F.col("compatibility_level")) / 10).cast("int").alias("steps"))


def version_key(c: str | Column) -> Column:
    """A dotted version as numbers that sort as versions do: 15.0.999 before 15.0.4123, and 15.0 equal to 15.

    Null for text that is not a dotted version."""
    x = F.trim(F.col(c) if isinstance(c, str) else c)
    parts = F.split(F.regexp_replace(x, r"(\.0+)+$", ""), r"\.")
    return F.when(x.rlike(r"^[0-9]{1,9}(\.[0-9]{1,9})*$"), F.transform(parts, lambda p: p.cast("int")))


def version_support_status(installed: DataFrame, releases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``installed`` rows (product, version, ...) with their release, its support status and the update to install.

    ``releases``: (product, release, first_version, next_version, latest_patch, support_ends), where a release
    holds the versions from ``first_version`` up to, not including, ``next_version`` (null: open) and versions
    below ``latest_patch`` lack an update. Of overlapping releases the one that begins last counts.

    Versions are few, whatever the number of installations: each different one is looked up once."""
    bounds = releases.select(F.col("product").alias("_of"), "release", "latest_patch", "support_ends", version_key("first_version").alias("_from"),
                             version_key("next_version").alias("_before"), version_key("latest_patch").alias("_patch"))
    versions = installed.select("product", "version").distinct().withColumn("_key", version_key("version"))
    within = (F.lower(F.trim("product")) == F.lower(F.trim("_of"))) & (F.col("_key") >= F.col("_from")) & (
        F.col("_before").isNull() | (F.col("_key") < F.col("_before")))
    ended = F.coalesce(F.col("support_ends") < F.lit(as_of.date()), F.lit(False))
    behind = F.coalesce(F.col("_key") < F.col("_patch"), F.lit(False))
    found = versions.join(bounds, within, "left").groupBy("product", "version").agg(F.max(F.struct(
        "_from", "release",
        F.when(F.col("release").isNull(), "unknown version").when(ended, "unsupported").when(behind, "update missing").otherwise(
            "supported").alias("support_status"),
        F.when(behind, F.col("latest_patch")).alias("update_to_install"))).alias("_found"))
    found = found.select(F.col("product").alias("_product"), F.col("version").alias("_version"), "_found")
    same = F.col("product").eqNullSafe(F.col("_product")) & F.col("version").eqNullSafe(F.col("_version"))
    return installed.join(found, same, "left").select(
        *installed.columns, *[F.col(f"_found.{c}").alias(c) for c in ("release", "support_status", "update_to_install")])


# Releases of the operating systems and browsers that sign in, with the days their support ended.
CLIENT_RELEASES = [
    ("Windows", "Windows 10", "10", "11", None, "2025-10-14"),
    ("Windows", "Windows 11", "11", None, None, None),
    ("Android", "Android 14", "14", "15", None, None),
    ("iOS", "iOS 17", "17", "18", "17.7", None),
    ("IE", "Internet Explorer 7", "7", "8", None, "2016-01-12"),
    ("Safari", "Safari 17", "17", "18", "17.6", None),
    ("Chrome", "Chrome 131", "131", "132", None, "2025-01-14"),
    ("Edge", "Edge 131", "131", "132", None, "2025-01-17"),
]


def client_versions(signin_log: DataFrame) -> DataFrame:
    """Operating systems and browsers of sign-ins, split into product and version, with the number of sign-ins."""
    name = r"^\s*(.*?)\s+([0-9][0-9.]*)\s*$"
    clients = signin_log.select(F.explode(F.array("device.operatingSystem", "device.browser")).alias("client")).filter(
        F.trim("client") != "").groupBy("client").agg(F.count("*").alias("sign_ins"))
    product, version = (F.regexp_extract("client", name, i) for i in (1, 2))
    return clients.select(F.when(product != "", product).otherwise(F.trim("client")).alias("product"),
                          F.when(version != "", version).alias("version"), "sign_ins").groupBy("product", "version").agg(
        F.sum("sign_ins").alias("sign_ins"))


def client_support_status_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Support status of every operating system and browser version that signs in."""
    releases = spark.createDataFrame(CLIENT_RELEASES, "product string, release string, first_version string, "
                                     "next_version string, latest_patch string, support_ends string")
    return version_support_status(client_versions(read_table(spark, folder, "signin_log")),
                                  releases.withColumn("support_ends", F.to_date("support_ends")), resolve_as_of(spark, as_of))


def _releases_sql() -> str:
    return ", ".join("(" + ", ".join("NULL" if v is None else f"'{v}'" for v in r) + ")" for r in CLIENT_RELEASES)


CLIENT_SUPPORT_STATUS_SQL = f"""
WITH c AS (SELECT trim(unnest([device.operatingSystem, device.browser])) AS client FROM signin_log),
v AS (SELECT CASE WHEN client ~ ' [0-9][0-9.]*$' THEN regexp_replace(client, ' +[0-9.]+$', '') ELSE client END AS product,
             nullif(regexp_extract(client, ' ([0-9][0-9.]*)$', 1), '') AS version, count(*) AS sign_ins
      FROM c WHERE client <> '' GROUP BY ALL),
k AS (SELECT *, list_transform(string_split(regexp_replace(version, '(\\.0+)+$', ''), '.'), lambda x: x::INT) AS key FROM v),
r AS (SELECT * FROM (VALUES {_releases_sql()}) AS t(of, release, first_version, next_version, latest_patch, support_ends))
SELECT product, version, sign_ins::BIGINT AS sign_ins, release,
       CASE WHEN release IS NULL THEN 'unknown version' WHEN support_ends < '2026-04-01' THEN 'unsupported'
            WHEN key < list_transform(string_split(latest_patch, '.'), lambda x: x::INT) THEN 'update missing' ELSE 'supported' END AS support_status,
       CASE WHEN key < list_transform(string_split(latest_patch, '.'), lambda x: x::INT) THEN latest_patch END AS update_to_install
FROM k LEFT JOIN r ON of = product AND key[1] = first_version::INT
"""


def encryption_status(databases: DataFrame, keys: DataFrame) -> DataFrame:
    """Encryption state decoded per database (3 means encrypted), with the key algorithm.
    ``databases``: (server, database_id, name); ``keys``: (server, database_id,
    encryption_state, key_algorithm)."""
    out = databases.join(keys, ["server", "database_id"], "left")
    state = F.coalesce(F.col("encryption_state"), F.lit(0))
    return out.select("server", "name", state.alias("encryption_state"),
                      decode(state, ENCRYPTION_STATES, "Unknown").alias("state_text"),
                      (state == 3).alias("encrypted"), "key_algorithm")


def volume_free_space(files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Distinct volumes holding database files with whole free and total megabytes, least free first.
    ``files``: (server, database_id, file_id); ``volumes``: (server, database_id, file_id,
    mount_point, name, available_bytes, total_bytes)."""
    v = files.join(volumes, ["server", "database_id", "file_id"]).select(
        "server", "mount_point", "name", (F.col("available_bytes") / MB).cast("bigint").alias("free_mb"),
        (F.col("total_bytes") / MB).cast("bigint").alias("total_mb")).distinct()
    return v.orderBy("free_mb", "server", "mount_point")


def disk_free_trend(perf: DataFrame, as_of: dt.datetime, days: int = 90, computers: list[str] | None = None,
                    ) -> DataFrame:
    """Hourly minimum free megabytes per computer and logical disk, without the ``_Total``
    instance and raw volumes. ``perf``: (ts, computer, object_name, counter_name, instance_name, value)."""
    rows = perf.filter((F.col("object_name") == "LogicalDisk") & (F.col("counter_name") == "Free Megabytes")
                       & (F.col("instance_name") != "_Total") & ~F.lower("instance_name").contains("harddiskvolume")
                       & (F.col("ts") > ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")) & (F.col("ts") <= ts_lit(as_of)))
    if computers is not None:
        rows = rows.filter(F.col("computer").isin(computers))
    return rows.groupBy("computer", "instance_name", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("value").alias("free_mb"))


DISK_FREE_TREND_SQL = """
SELECT computer, instance_name, date_trunc('hour', ts) AS hour, min(value) AS free_mb FROM perf_counters
WHERE object_name = 'LogicalDisk' AND counter_name = 'Free Megabytes' AND instance_name <> '_Total'
  AND NOT contains(lower(instance_name), 'harddiskvolume')
  AND ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY AND ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY ALL
"""


def disk_free_trend_job(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    return disk_free_trend(read_table(spark, folder, "perf_counters"), resolve_as_of(spark, as_of), days)


BACKUP_NAME = r"^(.+)_([^_]+)_(\d{14})(?:\+\d+)?\.(bak|log)$"


def backup_restore_chain(listing: DataFrame, max_gap_hours: float = 24) -> DataFrame:
    """Steps that restore each database: its latest full backup, the log backups after it in time order,
    then a recovery: (database, seq, step, directory, name, taken, gap).

    ``gap`` marks a log backup taken more than ``max_gap_hours`` after the backup before it: one between them
    is probably missing, and the restore cannot go on past it. A database without a full backup gets a single
    step that says so. ``listing``: (directory, name) with names ``<db>_<tag>_<yyyyMMddHHmmss>[+NN].bak|.log``;
    other files are ignored.

    Only what follows the latest full backup is sorted, so old backups cost one aggregation."""
    name = [F.regexp_extract("name", BACKUP_NAME, i) for i in (1, 3, 4)]
    files = listing.select("directory", "name", name[0].alias("database"), name[2].alias("kind"), F.try_to_timestamp(
        name[1], F.lit("yyyyMMddHHmmss")).alias("taken")).filter("database != '' and taken is not null")
    full = F.when(F.col("kind") == "bak", F.struct("taken", "name"))
    last_full = files.groupBy("database").agg(F.max(full).alias("full"))
    used = files.join(last_full, "database").filter(
        (F.struct("taken", "name") == F.col("full")) | ((F.col("kind") == "log") & (F.col("taken") > F.col("full.taken"))))
    order = Window.partitionBy("database").orderBy("taken", F.col("kind") == "log", "name")
    hours = (F.unix_micros("taken") - F.unix_micros(F.lag("taken").over(order))) / 3_600_000_000
    chain = used.select("database", F.row_number().over(order).alias("seq"),
                        F.when(F.col("kind") == "bak", "restore_full").otherwise("restore_log").alias("step"),
                        "directory", "name", "taken", F.coalesce(hours > max_gap_hours, F.lit(False)).alias("gap"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("directory", "string"), ("name", "string"), ("taken", "timestamp"))]
    end = chain.groupBy("database").agg((F.max("seq") + 1).alias("seq")).select(
        "database", "seq", F.lit("recover").alias("step"), *nothing, F.lit(False).alias("gap"))
    missing = last_full.filter("full is null").select(
        "database", F.lit(0).alias("seq"), F.lit("no_full_backup").alias("step"), *nothing, F.lit(False).alias("gap"))
    return chain.unionByName(end).unionByName(missing)


def fix_msg_mime_types(files: DataFrame, doc_pages: DataFrame, docs: DataFrame, as_of: dt.datetime,
                       new_type: str = "application/vnd.ms-outlook") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Correct ``msg`` files stored as ``text/plain`` and the documents that hold them.

    Returns the corrected files, the corrected documents and one audit row per changed
    row (table, key, old value, new value, time). Parquet tables are rewritten, not updated.
    """
    wrong = (F.lower(F.trim("suffix")) == "msg") & (F.lower(F.trim("mime_type")) == "text/plain")
    bad_files = files.filter(wrong).select("file_guid").distinct()
    bad_docs = doc_pages.join(bad_files, "file_guid").select("doc_guid").distinct()
    stamp = ts_lit(as_of)
    f = files.join(bad_files.withColumn("hit", F.lit(True)), "file_guid", "left")
    d = docs.filter(F.lower(F.trim("mime_type")) == "text/plain").join(
        bad_docs.withColumn("hit", F.lit(True)), "doc_guid", "left")
    d_all = docs.join(d.select("doc_guid", "hit"), "doc_guid", "left")
    new_files = f.withColumn("mime_type", F.when(F.col("hit"), F.lit(new_type)).otherwise(F.col("mime_type"))).drop("hit")
    new_docs = d_all.withColumn("mime_type", F.when(F.col("hit"), F.lit(new_type)).otherwise(F.col("mime_type"))) \
        .drop("hit")
    audit = f.filter("hit").select(F.lit("files").alias("table"), F.col("file_guid").alias("key"),
                                   F.col("mime_type").alias("old_value"), F.lit(new_type).alias("new_value"),
                                   stamp.alias("changed_at")).unionByName(
        d_all.filter("hit").select(F.lit("docs").alias("table"), F.col("doc_guid").alias("key"),
                                   F.col("mime_type").alias("old_value"), F.lit(new_type).alias("new_value"),
                                   stamp.alias("changed_at")))
    return new_files, new_docs, audit


def mask_test_copy(clients: DataFrame, servers: DataFrame, users: DataFrame, extracted: dt.datetime,
                   host_map: dict[str, str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mark a copied ERP database as a test copy: client names get a ``TEST <extract date>``
    prefix, host names of active server rows are swapped by ``host_map``, and ``@`` in user
    e-mail becomes ``!`` so no mail can be sent. This stops mail; it does not anonymise."""
    new_clients = clients.withColumn("client_name", _test_client_name(extracted))
    new_servers = servers.withColumn("host", _test_host(host_map))
    new_users = users.withColumn("email", _unmailable_email())
    return new_clients, new_servers, new_users


def _test_client_name(extracted: dt.datetime) -> F.Column:
    return F.concat(F.lit(f"TEST {extracted:%Y-%m-%d} "), F.col("client_name"))


def _test_host(host_map: dict[str, str]) -> F.Column:
    # host_map is a handful of configured names, so it is inlined as a map literal
    mapping = F.create_map(*[x for k, v in host_map.items() for x in (F.lit(k.lower()), F.lit(v))])
    swapped = F.coalesce(F.try_element_at(mapping, F.lower("host")), F.col("host"))
    return F.when(F.lower(F.trim("status")) == "active", swapped).otherwise(F.col("host"))


def _unmailable_email() -> F.Column:
    return F.replace(F.col("email"), F.lit("@"), F.lit("!"))


def masking_changes(clients: DataFrame, servers: DataFrame, users: DataFrame, extracted: dt.datetime,
                      host_map: dict[str, str]) -> DataFrame:
    """What :func:`mask_test_copy` changes, one row per changed value:
    (table, key, column, old_value, new_value). Rows it leaves as they were are not listed.

    Each table is projected once with its old and masked value side by side, so the
    listing needs no join back to the masked copy and no shuffle.
    """
    def listed(df: DataFrame, table: str, key: str, column: str, new: F.Column) -> DataFrame:
        return df.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                         F.lit(column).alias("column"), F.col(column).alias("old_value"), new.alias("new_value"))

    out = listed(clients, "clients", "client", "client_name", _test_client_name(extracted)).unionByName(
        listed(servers, "servers", "host", "host", _test_host(host_map))).unionByName(
        listed(users, "users", "user_id", "email", _unmailable_email()))
    return out.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


ILLEGAL_FILE_CHARS = r'[\\/:*?"<>|\r\n\t]'


def extract_attachments(messages: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Attachments of messages created in [start, end): decoded bytes and a cleaned file name.
    When several share a name, the earliest keeps it and the others become
    ``name (<message id>-<position>).ext``, unique without numbering the whole group
    (a common name may hold a large share of all attachments).
    ``messages``: (id, created, attachments array<struct<name, content_base64>>)."""
    rows = messages.filter((F.col("created") >= ts_lit(start)) & (F.col("created") < ts_lit(end))).select(
        F.col("id").alias("message_id"), "created", F.posexplode("attachments").alias("pos", "a"))
    clean = F.trim(F.regexp_replace(fold_diacritics(F.col("a.name")), ILLEGAL_FILE_CHARS, "_"))
    rows = rows.select("message_id", "created", "pos", clean.alias("file_name"),
                       F.unbase64(F.col("a.content_base64")).alias("content"))
    first = rows.groupBy(F.lower("file_name").alias("k")).agg(
        F.min(F.struct("created", "message_id", "pos")).alias("first"))
    rows = rows.withColumn("k", F.lower("file_name")).join(first, "k")
    is_first = (F.col("first.message_id") == F.col("message_id")) & (F.col("first.pos") == F.col("pos"))
    stem = F.regexp_extract("file_name", r"^(.*?)(\.[^.]*)?$", 1)
    ext = F.regexp_extract("file_name", r"^(.*?)(\.[^.]*)?$", 2)
    renamed = F.when(is_first, F.col("file_name")).otherwise(
        F.concat(stem, F.lit(" ("), F.col("message_id"), F.lit("-"), F.col("pos").cast("string"), F.lit(")"), ext))
    return rows.select("message_id", renamed.alias("file_name"), "content", F.length("content").alias("bytes"))


def disk_full_forecast(perf_counters: DataFrame) -> DataFrame:
    """Straight-line trend of each disk's free megabytes, and the days left until it is full.

    A day counts with its smallest value, so a disk is one row a day before the line is fitted by least
    squares. Disks seen on a single day have no line and are left out. ``days_left`` is null for a disk
    that is not filling up, and 0 where the line has reached zero."""
    free = perf_counters.filter(
        (F.col("object_name") == "LogicalDisk") & (F.col("counter_name") == "Free Megabytes") & (F.col("instance_name") != "_Total")
        & ~F.lower("instance_name").contains("harddiskvolume") & (F.abs("value") < float("inf")))  # NaN is above infinity
    daily = free.groupBy("computer", "instance_name", F.to_date("ts").alias("day")).agg(F.min("value").alias("mb"))
    number = F.datediff("day", F.lit("2000-01-01").cast("date")).cast("double")
    lines = daily.groupBy("computer", "instance_name").agg(
        F.max("day").alias("last_day"), F.regr_slope("mb", number).alias("mb_per_day"), F.avg("mb").alias("_mb"),
        F.avg(number).alias("_day"), F.max(number).alias("_last"), F.count("*").alias("_days")).filter("_days > 1")
    lines = lines.withColumn("line_mb", F.col("_mb") + F.col("mb_per_day") * (F.col("_last") - F.col("_day")))
    left = F.when(F.col("mb_per_day") < -0.001, F.greatest(F.lit(0.0), -F.col("line_mb") / F.col("mb_per_day")))
    return lines.select("computer", "instance_name", "last_day", "mb_per_day", "line_mb", left.alias("days_left"))


DISK_FULL_FORECAST_SQL = """
WITH d AS (SELECT computer, instance_name, CAST(timezone('UTC', ts) AS DATE) AS day, min(value) AS mb FROM perf_counters
           WHERE object_name = 'LogicalDisk' AND counter_name = 'Free Megabytes' AND instance_name <> '_Total'
             AND NOT contains(lower(instance_name), 'harddiskvolume') AND isfinite(value) GROUP BY ALL),
l AS (SELECT computer, instance_name, max(day) AS last_day, regr_slope(mb, day - DATE '2000-01-01') AS mb_per_day,
             regr_intercept(mb, day - DATE '2000-01-01') + regr_slope(mb, day - DATE '2000-01-01') * (max(day) - DATE '2000-01-01') AS line_mb
      FROM d GROUP BY ALL HAVING count(*) > 1)
SELECT *, CASE WHEN mb_per_day >= -0.001 THEN NULL WHEN line_mb <= 0 THEN 0 ELSE -line_mb / mb_per_day END AS days_left FROM l
"""


def disk_full_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days until each logical disk is full."""
    return disk_full_forecast(read_table(spark, folder, "perf_counters"))


def volumes_from_counters(file_samples: DataFrame, perf_counters: DataFrame) -> DataFrame:
    """The volume that holds each database file, with the free and total bytes its newest counters tell; the total is
    null for volumes without a counter of the free share."""
    disks = perf_counters.filter((F.col("object_name") == "LogicalDisk") & F.col("counter_name").isin("Free Megabytes", "% Free Space"))
    newest = disks.filter("value is not null").groupBy(
        F.substring_index("computer", ".", 1).alias("server"), F.lower("instance_name").alias("volume")).agg(
        *[F.max_by("value", F.when(F.col("counter_name") == c, F.col("ts"))).alias(n) for c, n in (("Free Megabytes", "mb"), ("% Free Space", "percent"))])
    files = file_samples.select("server", "database_id", "file_id", F.substring_index("physical_name", "\\", 1).alias("mount_point")).distinct()
    same = (files["server"] == newest["server"]) & (F.lower("mount_point") == F.col("volume"))
    return files.join(newest, same).select(
        files["server"], "database_id", "file_id", "mount_point", F.col("volume").alias("name"), (F.col("mb") * MB).alias("available_bytes"),
        F.when(F.col("percent") > 0, F.col("mb") * MB * 100 / F.col("percent")).alias("total_bytes"))


def volume_free_space_job(spark: SparkSession, folder: str) -> DataFrame:
    """Free and total space of the volumes that hold database files, least free first."""
    files = read_table(spark, folder, "file_samples")
    return volume_free_space(files.select("server", "database_id", "file_id").distinct(),
                             volumes_from_counters(files, read_table(spark, folder, "perf_counters")))
