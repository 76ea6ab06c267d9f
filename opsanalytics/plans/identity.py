"""Cloud identity, application, mailbox and device reports over exported snapshots.

Inputs are snapshot tables exported from the directory and mail services (one row per
object, nested fields as structs and arrays); nothing here calls a service.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.functions.timecols import ts_lit
from opsanalytics.operators.relational import lookup_with_fallback
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.tables import read_table

# Tags that mark an enterprise application as a single-sign-on (SAML) application.
SSO_TAGS = ["WindowsAzureActiveDirectoryCustomSingleSignOnApplication",
            "WindowsAzureActiveDirectoryGalleryApplicationPrimaryV1",
            "WindowsAzureActiveDirectoryGalleryApplicationNonPrimaryV1"]
# Endpoint checks: (check, expected value).
ENDPOINT_RULES = [("realtime_protection", "true"), ("pin_enrolled", "true"), ("lsa_protection", "1")]


def license_assignment_source(users: DataFrame, sku: str | None = None) -> DataFrame:
    """Per user and licence: assigned directly (no assigner, or the user itself) and/or
    inherited (any other assigner, a group). ``users``: (object_id, upn, licenses
    array<struct<sku, assigners array<string>>>)."""
    lic = users.select("object_id", "upn", F.explode("licenses").alias("l"))
    if sku is not None:
        lic = lic.filter(F.col("l.sku") == sku)
    assigners = F.coalesce(F.col("l.assigners"), F.array().cast("array<string>"))
    direct = (F.size(assigners) == 0) | F.array_contains(assigners, F.col("object_id"))
    inherited = F.exists(assigners, lambda a: a != F.col("object_id"))
    return lic.select("upn", F.col("l.sku").alias("sku"), direct.alias("direct"), inherited.alias("inherited"),
                      F.when(direct & inherited, "Both").when(direct, "Direct").otherwise("Inherited").alias("source"))


def unused_licenses(users: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Licensed but sign-in-blocked users with their mailbox's last logon (null without a mailbox)."""
    blocked = users.filter(F.col("licensed") & F.col("blocked")).select("upn", F.lower(F.trim("upn")).alias("k"))
    boxes = mailboxes.groupBy(F.lower(F.trim("upn")).alias("k")).agg(F.max("last_logon").alias("last_logon"))
    return blocked.join(boxes, "k", "left").select("upn", "last_logon")


def app_permission_grants(grants: DataFrame, assignments: DataFrame, principals: DataFrame,
                          users: DataFrame) -> DataFrame:
    """One row per delegated scope and per application role held by a service principal,
    with client, resource, permission and user names resolved.

    ``grants``: (client_id, resource_id, principal_id, consent_type, scope with space-separated
    scopes); ``assignments``: (principal_id, principal_type, resource_id, role_id);
    ``principals``: (id, name, roles array<struct<id, value>>); ``users``: (id, upn).
    """
    names = principals.select(F.col("id").alias("pid"), F.col("name").alias("pname"))
    scopes = grants.select("client_id", "resource_id", "principal_id", "consent_type",
                           F.explode(F.split(F.trim("scope"), r"\s+")).alias("permission")).filter(
        F.col("permission") != "")
    delegated = (scopes.join(names.withColumnsRenamed({"pid": "client_id", "pname": "client"}), "client_id", "left")
                 .join(names.withColumnsRenamed({"pid": "resource_id", "pname": "resource"}), "resource_id", "left")
                 .join(users.select(F.col("id").alias("principal_id"), F.col("upn").alias("user")), "principal_id",
                       "left")
                 .select(F.lit("delegated").alias("kind"), "client", "resource", "permission", "consent_type", "user"))
    roles = principals.select(F.col("id").alias("resource_id"), F.col("name").alias("resource"),
                              F.explode_outer("roles").alias("r")).select(
        "resource_id", "resource", F.col("r.id").alias("role_id"), F.col("r.value").alias("permission"))
    app = (assignments.filter(F.col("principal_type") == "ServicePrincipal")
           .join(names.withColumnsRenamed({"pid": "principal_id", "pname": "client"}), "principal_id", "left")
           .join(roles, ["resource_id", "role_id"], "left")
           .select(F.lit("application").alias("kind"), "client", "resource", "permission"))
    return delegated.unionByName(app, allowMissingColumns=True)


def expiring_app_secrets(apps: DataFrame, owners: DataFrame, users: DataFrame, as_of: dt.datetime,
                         days: int = 28) -> DataFrame:
    """One row per owner of an app with a secret ending within ``days`` of ``as_of``;
    each secret is tested against both bounds. ``apps``: (id, name, secret_ends array<timestamp>)."""
    now, until = ts_lit(as_of), ts_lit(as_of) + F.expr(f"INTERVAL {days} DAYS")
    soon = apps.filter(F.exists("secret_ends", lambda e: (e >= now) & (e <= until))).select(
        F.col("id").alias("app_id"), F.col("name").alias("app"),
        F.array_join(F.transform(F.array_sort("secret_ends"), lambda e: F.date_format(e, "yyyy-MM-dd HH:mm:ss")),
                     ", ").alias("end_dates"))
    return soon.join(owners, "app_id").join(users.select(F.col("id").alias("user_id"), "upn"), "user_id", "left") \
        .select("app", "upn", "end_dates")


def tagged_directory_objects(objects: DataFrame, tags: list[str] = SSO_TAGS) -> DataFrame:
    """Apps carrying a single-sign-on tag, and dynamic groups with their rule on one line.
    ``objects``: (id, name, kind 'app' or 'group', tags array<string>, rule string)."""
    wanted = F.array(*[F.lit(t) for t in tags])
    apps = objects.filter((F.col("kind") == "app") & F.arrays_overlap(F.coalesce("tags", F.array().cast(
        "array<string>")), wanted)).select("kind", "id", "name", F.lit(None).cast("string").alias("rule"))
    groups = objects.filter((F.col("kind") == "group") & F.col("rule").isNotNull()).select(
        "kind", "id", "name", F.trim(F.regexp_replace("rule", r"[\r\n\t ]+", " ")).alias("rule"))
    return apps.unionByName(groups)


def stale_devices(devices: DataFrame, directory_devices: DataFrame, as_of: dt.datetime, days: int,
                  agent: str | None = None, compliance: str | None = None, state: str | None = None) -> DataFrame:
    """Managed devices last synced at or before ``as_of - days``, optionally by management agent,
    compliance and management state (all filters apply together), with their directory device."""
    cond = F.col("last_sync") <= ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    for column, value in (("agent", agent), ("compliance_state", compliance), ("management_state", state)):
        if value is not None:
            cond = cond & (F.lower("`" + column + "`") == value.lower())
    stale = devices.filter(cond)
    directory = directory_devices.withColumnsRenamed({"device_id": "directory_device_id", "name": "directory_name"})
    return stale.join(directory, "directory_device_id", "left").select(
        "id", "name", "user_id", "last_sync", "agent", "compliance_state", "directory_device_id",
        *[c for c in directory.columns if c != "directory_device_id"])


def stale_devices_job(spark: SparkSession, folder: str, as_of=None, days: int = 90, agent: str | None = None,
                      compliance: str | None = None) -> DataFrame:
    """Stale devices with the number of directory groups that hold them (null: not in the directory)."""
    device = F.lower(F.trim("device_id"))
    devices = read_table(spark, folder, "devices").withColumnRenamed("managed_id", "id").withColumn(
        "directory_device_id", device)
    links = read_table(spark, folder, "group_links").filter(F.lower(F.trim("member_type")) == "device")
    known = links.groupBy(F.lower(F.trim("member_id")).alias("device_id")).agg(
        F.countDistinct(F.lower(F.trim("group_id"))).alias("directory_groups"))
    return stale_devices(devices, known, resolve_as_of(spark, as_of), days, agent, compliance)


def endpoint_compliance(facts: DataFrame, rules: list[tuple[str, str]] = ENDPOINT_RULES) -> DataFrame:
    """Pass or fail per device and check; a missing fact fails. ``facts``: (device, check, value).

    Each device row is expanded by the literal rule list (no join to a rules table), then
    left-joined to its facts on (device, check).
    """
    rule_array = F.array(*[F.struct(F.lit(c).alias("check"), F.lit(v).alias("expected")) for c, v in rules])
    wanted = facts.select("device").distinct().select("device", F.inline(rule_array))
    got = facts.groupBy("device", "check").agg(F.max("value").alias("value"))
    out = wanted.join(got, ["device", "check"], "left")
    return out.select("device", "check", "value",
                      F.when(F.coalesce(F.lower(F.trim("value")) == F.col("expected"), F.lit(False)), "pass")
                      .otherwise("fail").alias("result"))


def mailbox_status(users: DataFrame, mailboxes: DataFrame, permissions: DataFrame) -> DataFrame:
    """Mailbox state, last logon and settings; for disabled owners also size and the delegates
    that are neither inherited nor the owner. Users without a mailbox get nulls.

    ``users``: (upn, enabled); ``mailboxes``: (upn, type, last_logon, size, audit_enabled,
    junk_enabled); ``permissions``: (upn, grantee, inherited).
    """
    k = lambda c: F.lower(F.trim(c))
    boxes = mailboxes.select(k("upn").alias("k"), "type", "last_logon", "size", "audit_enabled", "junk_enabled")
    delegates = permissions.filter(~F.coalesce("inherited", F.lit(False)) & (k("grantee") != k("upn"))).groupBy(
        k("upn").alias("k")).agg(F.array_join(F.array_sort(F.collect_set(k("grantee"))), ", ").alias("delegates"))
    out = users.select("upn", "enabled", k("upn").alias("k")).join(boxes, "k", "left").join(delegates, "k", "left")
    disabled = ~F.coalesce("enabled", F.lit(False))
    return out.select("upn", "enabled", "type", "last_logon", "audit_enabled", "junk_enabled",
                      F.when(disabled, F.col("size")).alias("size"),
                      F.when(disabled, F.col("delegates")).alias("delegates"))


def mail_forwarding_rules(users: DataFrame, rules: DataFrame) -> DataFrame:
    """Inbox rules of enabled member (non-guest) users that forward, forward as attachment or redirect."""
    members = users.filter(F.coalesce("enabled", F.lit(False)) & ~F.col("upn").contains("#EXT#")).select(
        F.lower(F.trim("upn")).alias("k"))
    empty = F.array().cast("array<string>")
    targets = F.concat(F.coalesce("forward_to", empty), F.coalesce("forward_as_attachment_to", empty),
                       F.coalesce("redirect_to", empty))
    return rules.withColumn("k", F.lower(F.trim("upn"))).join(members, "k").filter(F.size(targets) > 0).select(
        "upn", "name", "enabled", targets.alias("targets"))


def sender_list_audit(lists: DataFrame, domain: str) -> DataFrame:
    """Trusted or blocked sender entries that match the home ``domain``."""
    entries = lists.select("upn", F.explode(F.array(
        F.struct(F.lit("trusted").alias("list"), F.col("trusted").alias("v")),
        F.struct(F.lit("blocked").alias("list"), F.col("blocked").alias("v")))).alias("l"))
    flat = entries.select("upn", "l.list", F.explode("l.v").alias("entry"))
    pattern = "(?i)(^|@|\\.)" + domain.replace(".", "\\.") + "$"
    return flat.filter(F.trim("entry").rlike(pattern))


def room_activity(rooms: DataFrame, calendar: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Room attributes with the latest meeting start within ``days`` either side of ``as_of``
    (cancelled meetings included); rooms without one get null."""
    now = ts_lit(as_of)
    window = calendar.filter((F.col("start") >= now - F.expr(f"INTERVAL {days} DAYS"))
                             & (F.col("start") <= now + F.expr(f"INTERVAL {days} DAYS")))
    latest = window.groupBy(F.lower("room").alias("k")).agg(F.max("start").alias("latest_meeting"))
    return rooms.withColumn("k", F.lower("room")).join(latest, "k", "left").drop("k")


def account_owners(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Owner of each external account (service, account): the user with that mail or, if there is none, with
    that principal name: (service, account, matched_by, owners, sam, status)."""
    found = lookup_with_fallback(accounts.distinct(), users, [("account", "mail"), ("account", "upn")], ["sam", "enabled"])
    status = F.when(F.col("matches") == 0, "missing").when(F.col("matches") > 1, "ambiguous").when(
        F.col("enabled"), "enabled").otherwise("disabled")
    return found.select("service", "account", F.col("matched_on").alias("matched_by"), F.col("matches").alias("owners"),
                        "sam", status.alias("status"))


def external_account_owners_job(spark: SparkSession, folder: str) -> DataFrame:
    """Who owns the accounts seen in cloud sign-ins and as mail recipients, to find those nobody active owns."""
    cloud, mail = (read_table(spark, folder, t).select(F.lit(s).alias("service"), F.col(c).alias("account")).distinct()
                   for t, s, c in (("signin_log", "cloud", "upn"), ("mail_flow", "mail", "recipient")))
    return account_owners(cloud.unionByName(mail).filter("account is not null"), read_table(spark, folder, "directory_users"))


EXTERNAL_ACCOUNT_OWNERS_SQL = """
WITH a AS (SELECT DISTINCT 'cloud' AS service, upn AS account FROM signin_log WHERE upn IS NOT NULL
           UNION ALL SELECT DISTINCT 'mail', recipient FROM mail_flow WHERE recipient IS NOT NULL),
u AS (SELECT sam, enabled, nullif(lower(trim(mail, ' ')), '') AS mail, nullif(lower(trim(upn, ' ')), '') AS upn FROM directory_users),
m AS (SELECT service, account, list({'sam': u.sam, 'enabled': u.enabled}) FILTER (u.sam IS NOT NULL) AS found
      FROM a LEFT JOIN u ON u.mail = lower(trim(account, ' ')) GROUP BY ALL),
p AS (SELECT service, account, list({'sam': u.sam, 'enabled': u.enabled}) FILTER (u.sam IS NOT NULL) AS found
      FROM a LEFT JOIN u ON u.upn = lower(trim(account, ' ')) GROUP BY ALL),
b AS (SELECT service, account, CASE WHEN m.found IS NOT NULL THEN 'mail' WHEN p.found IS NOT NULL THEN 'upn' END AS matched_by,
             coalesce(m.found, p.found) AS found FROM m JOIN p USING (service, account))
SELECT service, account, matched_by, coalesce(len(found), 0) AS owners, CASE WHEN len(found) = 1 THEN found[1].sam END AS sam,
       CASE WHEN found IS NULL THEN 'missing' WHEN len(found) > 1 THEN 'ambiguous' WHEN found[1].enabled THEN 'enabled' ELSE 'disabled' END AS status
FROM b
"""
