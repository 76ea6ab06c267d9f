"""Directory reports and change plans.

Reports: nested group membership, membership cycles, direct members with attributes,
the manager feed, attribute-rule groups, cleaned names and parsed leave dates.
Change plans (rows of what to change, never applied here): HR expiry alignment,
offboarding stages, access removal, address-list hiding, mail domain migration and
new mail addresses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.functions.accounts import folded_key, is_blank, is_resource_account, mail_local_part
from opsanalytics.functions.text import fold_diacritics, strip_non_alnum
from opsanalytics.functions.timecols import parse_date_multi, ts_lit
from opsanalytics.operators.graph import reachable_members, shortest_cycles
from opsanalytics.operators.latest import latest_per_key
from opsanalytics.session import as_of as resolve_as_of
from opsanalytics.tables import read_table

DEFAULT_ROOTS = ["grp-all-staff", "grp-all-devices"]
LEAVE_DATE_FORMATS = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy"]
# Attribute rules of the dynamic distribution groups: (group, attribute, value), compared
# case-insensitively after trimming.
DYNAMIC_GROUP_RULES = [
    ("dyn-finance", "department", "finance"),
    ("dyn-it", "department", "it"),
    ("dyn-oslo", "office", "oslo"),
    ("dyn-board", "title", "board member"),
]


def normalized_edges(group_links: DataFrame) -> DataFrame:
    """Membership edges with trimmed, lower-cased ids and member types."""
    return group_links.select(
        folded_key("group_id").alias("parent"), folded_key("member_id").alias("child"),
        F.lower(F.trim("member_type")).alias("child_type")).filter(
        F.col("parent").isNotNull() & F.col("child").isNotNull())


def transitive_members(group_links: DataFrame, roots: list[str] = DEFAULT_ROOTS, member_type: str = "user") -> DataFrame:
    """Members of ``member_type`` under each root group at any nesting depth, cycle-safe,
    with the shortest path length."""
    spark = group_links.sparkSession
    root_df = spark.createDataFrame([(r.strip().lower(),) for r in roots], "root string")
    return reachable_members(normalized_edges(group_links), root_df, member_type.lower(), "group")


def nested_group_cycles(group_links: DataFrame) -> DataFrame:
    """Groups that contain themselves through nested groups, with the shortest cycle length."""
    edges = normalized_edges(group_links).filter(F.col("child_type") == "group")
    return shortest_cycles(edges)


def group_member_attributes(group_links: DataFrame, directory_users: DataFrame,
                            group: str = "grp-all-staff") -> DataFrame:
    """Direct user members of one group with their display name and department."""
    members = group_links.filter(
        (folded_key("group_id") == group.strip().lower()) & (F.col("member_type") == "user")).select(
        folded_key("member_id").alias("member_id")).distinct()
    users = directory_users.groupBy(folded_key("sam").alias("member_id")).agg(
        F.min(F.struct("sam", "display_name", "department")).alias("u"))
    return members.join(users, "member_id", "left").select(
        "member_id", F.col("u.display_name").alias("display_name"), F.col("u.department").alias("department"))


GROUP_MEMBER_ATTRIBUTES_SQL = """
WITH m AS (SELECT DISTINCT lower(trim(member_id)) AS member_id FROM group_links
           WHERE lower(trim(group_id)) = 'grp-all-staff' AND member_type = 'user' AND member_id IS NOT NULL),
u AS (SELECT lower(trim(sam)) AS k, arg_min(display_name, sam) AS display_name, arg_min(department, sam) AS department
      FROM directory_users GROUP BY 1)
SELECT m.member_id, u.display_name, u.department FROM m LEFT JOIN u ON u.k = m.member_id
"""


def _manager_lookup(directory_users: DataFrame) -> DataFrame:
    """One manager per distinguished name (the smallest sam when several share it)."""
    return directory_users.filter(F.col("dn").isNotNull()).groupBy(folded_key("dn").alias("dn_key")).agg(
        F.min(F.struct("sam", "display_name")).alias("m"))


def user_manager_feed(directory_users: DataFrame) -> DataFrame:
    """Each user with the display name of their manager and whether the account is active."""
    managers = _manager_lookup(directory_users)
    users = directory_users.withColumn("dn_key", folded_key("manager_dn"))
    return users.join(managers, "dn_key", "left").select(
        "sam", "display_name", "manager_dn", F.col("m.display_name").alias("manager_name"),
        (F.coalesce(F.col("enabled"), F.lit(False)) & ~is_resource_account()).alias("active"))


USER_MANAGER_FEED_SQL = """
WITH m AS (SELECT lower(trim(dn)) AS k, arg_min(display_name, sam) AS manager_name FROM directory_users
           WHERE dn IS NOT NULL GROUP BY 1)
SELECT u.sam, u.display_name, u.manager_dn, m.manager_name,
       coalesce(u.enabled, false) AND NOT (coalesce(u.title = 'Resource', false)
         OR coalesce(contains(lower(u.dn), 'ou=resources'), false)) AS active
FROM directory_users u LEFT JOIN m ON m.k = lower(trim(u.manager_dn))
"""


def rule_based_groups(directory_users: DataFrame, rules: list[tuple[str, str, str]] = DYNAMIC_GROUP_RULES,
                      ) -> DataFrame:
    """(group, sam) for every rule an enabled user with a mail address meets, in one scan."""
    eligible = directory_users.filter(F.coalesce(F.col("enabled"), F.lit(False)) & ~is_blank("mail"))
    hits = F.array(*[F.when(folded_key(attr) == value.strip().lower(), F.lit(group)) for group, attr, value in rules])
    return eligible.select(F.explode(F.array_compact(hits)).alias("group"), "sam")


RULE_BASED_GROUPS_SQL = """
WITH e AS (SELECT * FROM directory_users WHERE coalesce(enabled, false) AND coalesce(trim(mail), '') <> '')
SELECT 'dyn-finance' AS "group", sam FROM e WHERE lower(trim(department)) = 'finance'
UNION ALL SELECT 'dyn-it', sam FROM e WHERE lower(trim(department)) = 'it'
UNION ALL SELECT 'dyn-oslo', sam FROM e WHERE lower(trim(office)) = 'oslo'
UNION ALL SELECT 'dyn-board', sam FROM e WHERE lower(trim(title)) = 'board member'
"""


def clean_display_names(directory_users: DataFrame) -> DataFrame:
    """Display names with diacritics folded, and with everything but letters and digits stripped."""
    folded = fold_diacritics("display_name")
    return directory_users.select("sam", "display_name", folded.alias("folded"), strip_non_alnum(folded).alias("stripped"))


def leave_date_parse(directory_users: DataFrame, formats: list[str] = LEAVE_DATE_FORMATS) -> DataFrame:
    """Leave dates parsed from free text (first matching format), and whether they equal the last working day."""
    parsed = parse_date_multi("leave_date_text", formats)
    return directory_users.filter(F.col("leave_date_text").isNotNull()).select(
        "sam", "leave_date_text", parsed.alias("parsed"),
        F.coalesce(parsed == F.col("last_working_date"), F.lit(False)).alias("matches_last_day"))


LEAVE_DATE_PARSE_SQL = """
WITH p AS (SELECT sam, leave_date_text, last_working_date,
  coalesce(try_strptime(trim(leave_date_text), '%Y-%m-%d'), try_strptime(trim(leave_date_text), '%d.%m.%Y'),
           try_strptime(trim(leave_date_text), '%m/%d/%Y'))::DATE AS parsed
  FROM directory_users WHERE leave_date_text IS NOT NULL)
SELECT sam, leave_date_text, parsed, coalesce(parsed = last_working_date, false) AS matches_last_day FROM p
"""


def address_list_plan(directory_users: DataFrame) -> DataFrame:
    """Disabled, non-resource users with a mailbox still shown in the address list: hide them."""
    rows = directory_users.filter(
        ~F.coalesce(F.col("enabled"), F.lit(True)) & ~is_resource_account() & ~is_blank("mail")
        & ~F.coalesce(F.col("hidden"), F.lit(False)))
    return rows.select("sam", "mail", F.lit("hide").alias("action"))


ADDRESS_LIST_PLAN_SQL = """
SELECT sam, mail, 'hide' AS action FROM directory_users
WHERE enabled = false AND NOT (coalesce(title = 'Resource', false) OR coalesce(contains(lower(dn), 'ou=resources'), false))
  AND coalesce(trim(mail), '') <> '' AND NOT coalesce(hidden, false)
"""


def mail_domain_migration(directory_users: DataFrame, old: str = "austral.example",
                          new: str = "nordvik.example") -> DataFrame:
    """New primary address in the new domain for users whose mail is in the old one; the
    old address becomes an alias (``SMTP:`` marks the primary, ``smtp:`` an alias)."""
    mail = F.trim("mail")
    rows = directory_users.filter(F.lower(mail).endswith("@" + old.lower()))
    new_mail = F.concat(F.regexp_extract(mail, r"^(.*)@[^@]*$", 1), F.lit("@" + new))
    return rows.select("sam", F.col("mail").alias("old_mail"), new_mail.alias("new_mail"),
                       F.concat(F.lit("SMTP:"), new_mail).alias("new_primary"),
                       F.concat(F.lit("smtp:"), mail).alias("alias"))


MAIL_DOMAIN_MIGRATION_SQL = """
WITH u AS (SELECT sam, mail, trim(mail) AS m FROM directory_users
           WHERE ends_with(lower(trim(mail)), '@austral.example'))
SELECT sam, mail AS old_mail, regexp_extract(m, '^(.*)@[^@]*$', 1) || '@nordvik.example' AS new_mail,
       'SMTP:' || regexp_extract(m, '^(.*)@[^@]*$', 1) || '@nordvik.example' AS new_primary, 'smtp:' || m AS alias
FROM u
"""


def _plan_rows(df: DataFrame, attrs: list[tuple[str, F.Column, F.Column, F.Column]], keys: list[str]) -> DataFrame:
    """Unpivot (attribute, differs, old text, new text) candidates to change rows."""
    cands = F.array(*[F.struct(F.lit(name).alias("attribute"), differs.alias("differs"),
                               old.alias("old_value"), new.alias("new_value")) for name, differs, old, new in attrs])
    rows = df.select(*keys, F.explode(cands).alias("c")).filter(F.col("c.differs"))
    return rows.select(*keys, "c.attribute",
                       F.when(F.col("c.new_value").isNull(), F.lit("clear")).otherwise(F.lit("set")).alias("action"),
                       "c.old_value", "c.new_value")


def hr_expiry_plan(worker_records: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Set or clear directory expiry and leave date so they follow each worker's newest HR record.

    Leave is the earliest of last working day, employment end and contract end; the
    account expires at the start of the following day. Termination date is not used.
    """
    latest = latest_per_key(
        worker_records, ["worker_id"],
        ["effective_date", "last_day_of_work", "end_employment_date", "contract_end_date"],
        ["user_id", "last_day_of_work", "end_employment_date", "contract_end_date"])
    workers = latest.select(
        "worker_id", mail_local_part("user_id").alias("local"),
        F.least("last_day_of_work", "end_employment_date", "contract_end_date").alias("leave"))
    users = directory_users.select("sam", "expires", "leave_date_text", mail_local_part("mail").alias("local"))
    matched = workers.filter(F.col("local").isNotNull()).join(users, "local")
    wanted_expires = F.to_timestamp(F.date_add("leave", 1))
    wanted_text = F.date_format("leave", "yyyy-MM-dd")
    fmt = "yyyy-MM-dd HH:mm:ss"
    return _plan_rows(matched, [
        ("expires", ~F.col("expires").eqNullSafe(wanted_expires),
         F.date_format("expires", fmt), F.date_format(wanted_expires, fmt)),
        ("leave_date_text", ~F.col("leave_date_text").eqNullSafe(wanted_text), F.col("leave_date_text"), wanted_text),
    ], ["sam", "worker_id"])


def offboarding_plan(directory_users: DataFrame, as_of: dt.datetime, soft_days: int = 1,
                     hard_days: int = 35) -> DataFrame:
    """Disable, soft-offboard and hard-offboard actions of one run.

    Accounts disabled in this run may also be soft-offboarded, but hard offboarding
    needs an account that was already disabled before the run.
    """
    terminated = F.coalesce(F.lower(F.trim("employment_status")) == "terminated", F.lit(False))
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    resource = is_resource_account()
    expired = F.coalesce(F.col("expires") <= ts_lit(as_of), F.lit(False))
    disable = enabled & (expired | terminated)
    left_for = lambda days: F.coalesce(
        F.col("last_working_date").cast("timestamp") < ts_lit(as_of - dt.timedelta(days=days)), F.lit(False))
    stage = F.lower(F.trim("offboard_stage"))
    soft = (~enabled | disable) & ~resource & left_for(soft_days) & F.coalesce(stage == "", F.lit(True))
    hard = ~enabled & ~resource & terminated & F.coalesce(stage == "soft", F.lit(False)) & left_for(hard_days)
    actions = F.array(F.when(disable, F.lit("disable")), F.when(soft, F.lit("soft")), F.when(hard, F.lit("hard")))
    return directory_users.select("sam", F.explode(F.array_compact(actions)).alias("action"))


OFFBOARDING_PLAN_SQL = """
WITH u AS (SELECT sam, coalesce(enabled, false) AS en,
                  coalesce(lower(trim(employment_status)) = 'terminated', false) AS term,
                  coalesce(title = 'Resource', false) OR coalesce(contains(lower(dn), 'ou=resources'), false) AS res,
                  coalesce(expires <= TIMESTAMPTZ '2026-04-01 00:00:00+00', false) AS expired,
                  lower(trim(offboard_stage)) AS stage, last_working_date AS lwd FROM directory_users),
f AS (SELECT *, en AND (expired OR term) AS dis FROM u)
SELECT sam, 'disable' AS action FROM f WHERE dis
UNION ALL SELECT sam, 'soft' FROM f
  WHERE (NOT en OR dis) AND NOT res AND coalesce(lwd < DATE '2026-03-31', false) AND coalesce(stage = '', true)
UNION ALL SELECT sam, 'hard' FROM f
  WHERE NOT en AND NOT res AND term AND coalesce(stage = 'soft', false) AND coalesce(lwd < DATE '2026-02-25', false)
"""


def access_removal_plan(directory_users: DataFrame, group_links: DataFrame, as_of: dt.datetime,
                        keep_group: str = "grp-all-staff", leavers_unit: str = "OU=Leavers") -> DataFrame:
    """For users soft- or hard-offboarded in this run: remove their groups (but the default
    one), delegate their mailbox to their manager, and move hard leavers to ``leavers_unit``."""
    stages = offboarding_plan(directory_users, as_of).filter(F.col("action").isin("soft", "hard")).groupBy(
        "sam").agg(F.max(F.col("action") == "hard").alias("hard"))
    leavers = directory_users.join(stages, "sam").withColumn("key", folded_key("sam"))
    edges = group_links.filter(F.lower(F.trim("member_type")) == "user").select(
        folded_key("member_id").alias("key"), folded_key("group_id").alias("target")).filter(
        F.col("target") != keep_group.lower()).distinct()
    removals = leavers.join(edges, "key").select("sam", F.lit("remove_group").alias("action"), "target")
    managers = _manager_lookup(directory_users)
    delegate = leavers.filter(~is_blank("mail")).withColumn("dn_key", folded_key("manager_dn")).join(
        managers, "dn_key", "left").select("sam", F.lit("delegate_mailbox").alias("action"),
                                           F.col("m.sam").alias("target"))
    move = leavers.filter("hard").select("sam", F.lit("move_account").alias("action"),
                                         F.lit(leavers_unit).alias("target"))
    return removals.unionByName(delegate).unionByName(move)


# Mail domain per company code; unknown or missing codes get the default domain.
COMPANY_DOMAINS = {"100": "nordvik.example", "200": "austral.example"}
DEFAULT_MAIL_DOMAIN = "corp.example"
BOARD_DOMAIN = "board.nordvik.example"


def mail_address_plan(directory_users: DataFrame, as_of: dt.datetime, days: int = 30,
                      domains: dict[str, str] = COMPANY_DOMAINS, default_domain: str = DEFAULT_MAIL_DOMAIN,
                      board_domain: str = BOARD_DOMAIN) -> DataFrame:
    """New addresses for users created in the last ``days``: ``first.last@domain`` from the
    cleaned display name, the domain from the company code (board members get their own
    domain). The old primary ``SMTP:`` address becomes an ``smtp:`` alias; users without any
    address also get their principal name as an alias. ``collision`` marks addresses that
    more than one user would get."""
    new_users = directory_users.filter(
        F.coalesce(F.col("enabled"), F.lit(False)) & (F.col("created") > ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("created") <= ts_lit(as_of)))
    name = F.lower(F.trim(F.regexp_replace(fold_diacritics("display_name"), r"[^\p{L}\p{Nd} .-]", "")))
    local = F.regexp_replace(F.regexp_replace(name, r"[\s]+", "."), r"\.+", ".")
    dom_map = F.create_map(*[x for k, v in domains.items() for x in (F.lit(k), F.lit(v))])
    domain = F.when(F.lower(F.trim("title")) == "board member", F.lit(board_domain)).otherwise(
        F.coalesce(F.try_element_at(dom_map, F.trim("company_code")), F.lit(default_domain)))
    address = F.concat(local, F.lit("@"), domain)
    primaries = F.filter(F.coalesce("proxy_addresses", F.array().cast("array<string>")), lambda a: a.startswith("SMTP:"))
    aliases = F.transform(primaries, lambda a: F.concat(F.lit("smtp:"), F.substr(a, F.lit(6))))
    no_address = F.size(F.coalesce("proxy_addresses", F.array().cast("array<string>"))) == 0
    extra = F.when(no_address, F.array(F.concat(F.lit("smtp:"), F.lower(F.trim("upn"))))).otherwise(
        F.array().cast("array<string>"))
    plan = new_users.select(
        "sam", "display_name", "company_code", address.alias("new_mail"),
        F.concat(F.lit("SMTP:"), address).alias("new_primary"),
        F.array_distinct(F.concat(aliases, extra)).alias("aliases"),
        (~F.lower(F.concat(F.lit("SMTP:"), address)).eqNullSafe(F.lower(F.get(primaries, F.lit(0))))).alias("changes"))
    plan = plan.filter(F.col("changes")).drop("changes")
    # Counting by aggregate, not a window: one address wanted by many users stays spread out.
    counts = plan.groupBy(F.lower("new_mail").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return plan.withColumn("_k", F.lower("new_mail")).join(counts, "_k").withColumn(
        "collision", F.col("_n") > 1).drop("_k", "_n")


# --- jobs over a folder of tables -------------------------------------------------------------


def transitive_members_job(spark: SparkSession, folder: str, roots: list[str] = DEFAULT_ROOTS,
                           member_type: str = "user") -> DataFrame:
    return transitive_members(read_table(spark, folder, "group_links"), roots, member_type)


def nested_group_cycles_job(spark: SparkSession, folder: str) -> DataFrame:
    return nested_group_cycles(read_table(spark, folder, "group_links"))


def group_member_attributes_job(spark: SparkSession, folder: str, group: str = "grp-all-staff") -> DataFrame:
    return group_member_attributes(read_table(spark, folder, "group_links"),
                                   read_table(spark, folder, "directory_users"), group)


def user_manager_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_manager_feed(read_table(spark, folder, "directory_users"))


def rule_based_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_based_groups(read_table(spark, folder, "directory_users"))


def clean_display_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_display_names(read_table(spark, folder, "directory_users"))


def leave_date_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return leave_date_parse(read_table(spark, folder, "directory_users"))


def address_list_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_list_plan(read_table(spark, folder, "directory_users"))


def mail_domain_migration_job(spark: SparkSession, folder: str, old: str = "austral.example",
                              new: str = "nordvik.example") -> DataFrame:
    return mail_domain_migration(read_table(spark, folder, "directory_users"), old, new)


def hr_expiry_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return hr_expiry_plan(read_table(spark, folder, "worker_records"), read_table(spark, folder, "directory_users"))


def offboarding_plan_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return offboarding_plan(read_table(spark, folder, "directory_users"), resolve_as_of(spark, as_of))


def access_removal_plan_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return access_removal_plan(read_table(spark, folder, "directory_users"), read_table(spark, folder, "group_links"),
                               resolve_as_of(spark, as_of))


def mail_address_plan_job(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    return mail_address_plan(read_table(spark, folder, "directory_users"), resolve_as_of(spark, as_of), days)


def group_sync_plan(group_links: DataFrame, devices: DataFrame, group_pairs: list[tuple[str, str]],
                    known_users: DataFrame | None = None) -> DataFrame:
    """Members to add to or remove from each user group so that it holds exactly the valid
    primary users of the devices nested under its device group.

    ``devices``: (device_id, primary_user_id); ``group_pairs``: [(device group, user group)].
    A device group with no devices clears its user group; a device group that does not
    exist is skipped. A user is valid if listed in ``known_users`` (user; lower case) or, without
    that list, if the id is a GUID; others are ignored.
    """
    from opsanalytics.operators.graph import reachable_members
    from opsanalytics.operators.relational import split_valid_guids

    spark = group_links.sparkSession
    pairs = spark.createDataFrame([(d.strip().lower(), u.strip().lower()) for d, u in group_pairs],
                                  "root string, user_group string")
    edges = normalized_edges(group_links)
    existing = edges.select(F.col("parent").alias("root")).distinct()
    pairs = pairs.join(existing, "root", "left_semi")
    nested = reachable_members(edges, pairs.select("root"), "device", "group")
    users = devices.select(F.lower(F.trim("device_id")).alias("member_id"), F.col("primary_user_id").alias("user"))
    if known_users is None:
        users, _ = split_valid_guids(users, "user")
    else:
        users = users.withColumn("user", F.lower(F.trim("user"))).join(known_users, "user", "left_semi")
    wanted = nested.join(users, "member_id").join(pairs, "root").select("user_group", "user").distinct()
    current = edges.filter(F.col("child_type") == "user").select(F.col("parent").alias("user_group"),
                                                                  F.col("child").alias("user")).join(
        pairs.select("user_group"), "user_group", "left_semi").distinct()
    w, c = wanted.withColumn("_w", F.lit(True)), current.withColumn("_c", F.lit(True))
    both = w.join(c, ["user_group", "user"], "full_outer")
    return both.filter(F.col("_w").isNull() | F.col("_c").isNull()).select(
        "user_group", "user", F.when(F.col("_c").isNull(), "add").otherwise("remove").alias("action"))


def group_sync_plan_job(spark: SparkSession, folder: str,
                        group_pairs: list[tuple[str, str]] = (("grp-all-devices", "grp-all-staff"),)) -> DataFrame:
    """Make user groups follow the primary users of the devices nested under their device groups."""
    devices = read_table(spark, folder, "devices").select("device_id", F.col("user_id").alias("primary_user_id"))
    users = read_table(spark, folder, "directory_users").select(F.lower(F.trim("sam")).alias("user"))
    return group_sync_plan(read_table(spark, folder, "group_links"), devices, list(group_pairs), users)


def external_account_plan(leavers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Third-party accounts of leavers: deactivate on exactly one match by e-mail
    (case-insensitive), otherwise report none or several. ``leavers``: (sam, mail);
    ``accounts``: (account_id, email, active)."""
    acc = accounts.filter(F.coalesce("active", F.lit(True))).select(
        F.lower(F.trim("email")).alias("k"), "account_id")
    matched = leavers.withColumn("k", F.lower(F.trim("mail"))).join(acc, "k", "left")
    per = matched.groupBy("sam", "mail").agg(F.count("account_id").alias("matches"),
                                             F.min("account_id").alias("account_id"))
    return per.select("sam", "mail", "matches",
                      F.when(F.col("matches") == 1, "deactivate").when(F.col("matches") == 0, "report_none")
                      .otherwise("report_many").alias("action"),
                      F.when(F.col("matches") == 1, F.col("account_id")).alias("account_id"))


def external_account_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mail accounts, as the mail flow shows them, of directory users that are disabled."""
    leavers = read_table(spark, folder, "directory_users").filter("not enabled").select("sam", "mail").filter(~is_blank("mail"))
    accounts = read_table(spark, folder, "mail_flow").filter(~is_blank("recipient")).select(F.col("recipient").alias("account_id")).distinct()
    return external_account_plan(leavers, accounts.select("account_id", F.col("account_id").alias("email"), F.lit(True).alias("active")))


EXTERNAL_ACCOUNT_PLAN_SQL = """
WITH a AS (SELECT DISTINCT recipient AS account_id FROM mail_flow WHERE trim(recipient, ' ') <> ''),
m AS (SELECT sam, mail, count(account_id) AS matches, min(account_id) AS account_id
      FROM directory_users LEFT JOIN a ON lower(trim(account_id, ' ')) = lower(trim(mail, ' ')) WHERE NOT enabled AND trim(mail, ' ') <> '' GROUP BY ALL)
SELECT sam, mail, matches, CASE matches WHEN 1 THEN 'deactivate' WHEN 0 THEN 'report_none' ELSE 'report_many' END AS action,
       CASE WHEN matches = 1 THEN account_id END AS account_id FROM m
"""


def attribute_sync_plan(source_users: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Copy the non-empty e-mail of active ERP users to the directory account with the same
    id where it differs. ``source_users``: (user_id, email, status)."""
    src = source_users.filter((F.lower(F.trim("status")) == "n") & ~is_blank("email")).select(
        F.lower(F.trim("user_id")).alias("k"), F.trim("email").alias("new_value"))
    d = directory_users.select("sam", F.lower(F.trim("sam")).alias("k"), F.col("mail").alias("old_value"))
    out = d.join(src, "k").filter(~F.lower(F.trim("old_value")).eqNullSafe(F.lower("new_value")))
    return out.select("sam", F.lit("mail").alias("attribute"), F.lit("set").alias("action"), "old_value", "new_value")


def group_upsert_plan(wanted: DataFrame, groups: DataFrame, unit: str) -> DataFrame:
    """Update the description of wanted groups that exist (when it differs) and create the rest
    under ``unit``. ``wanted``: (name, description); ``groups``: (name, description, dn)."""
    g = groups.select(F.lower(F.trim("name")).alias("k"), F.col("description").alias("current"), "dn")
    w = wanted.withColumn("k", F.lower(F.trim("name"))).dropDuplicates(["k"])
    out = w.join(g, "k", "left")
    create = out.filter(F.col("dn").isNull()).select(
        "name", F.lit("create").alias("action"), F.lit(None).cast("string").alias("old_value"),
        F.col("description").alias("new_value"), F.concat(F.lit("CN="), F.col("name"), F.lit("," + unit)).alias("dn"))
    update = out.filter(F.col("dn").isNotNull() & ~F.col("current").eqNullSafe(F.col("description"))).select(
        "name", F.lit("update_description").alias("action"), F.col("current").alias("old_value"),
        F.col("description").alias("new_value"), "dn")
    return create.unionByName(update)


def timezone_plan(mailboxes: DataFrame, zones: DataFrame, as_of: dt.datetime, days: int = 1) -> DataFrame:
    """Time zones for user mailboxes created in the last ``days`` that have none, by
    (country, state) where the country is listed by state, else by country; a country
    listed by state has no country-wide fallback. ``mailboxes``: (upn, type, country,
    state, time_zone, created); ``zones``: (country, state or null, time_zone)."""
    new = mailboxes.filter((F.lower("type") == "usermailbox") & is_blank("time_zone")
                           & (F.col("created") > ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS"))
                           & (F.col("created") <= ts_lit(as_of)))
    z = zones.select(F.lower(F.trim("country")).alias("c"), F.lower(F.trim("state")).alias("s"),
                     F.col("time_zone").alias("zone"))
    by_state = z.filter(F.col("s").isNotNull())
    by_country = z.filter(F.col("s").isNull()).join(by_state.select("c").distinct(), "c", "left_anti").select(
        "c", F.col("zone").alias("country_zone"))
    m = new.withColumn("c", F.lower(F.trim("country"))).withColumn("s", F.lower(F.trim("state")))
    out = m.join(by_state, ["c", "s"], "left").join(by_country, "c", "left")
    zone = F.coalesce("zone", "country_zone")
    return out.filter(zone.isNotNull()).select("upn", "country", "state", zone.alias("time_zone"))


ACCESS_REMOVAL_PLAN_SQL = f"""
WITH plan AS ({OFFBOARDING_PLAN_SQL}),
leavers AS (SELECT sam, bool_or(action = 'hard') AS hard FROM plan WHERE action IN ('soft', 'hard') GROUP BY sam),
u AS (SELECT d.*, l.hard FROM directory_users d JOIN leavers l ON l.sam = d.sam),
g AS (SELECT DISTINCT lower(trim(member_id)) AS k, lower(trim(group_id)) AS target FROM group_links
      WHERE lower(trim(member_type)) = 'user' AND member_id IS NOT NULL AND group_id IS NOT NULL
        AND lower(trim(group_id)) <> 'grp-all-staff'),
m AS (SELECT lower(trim(dn)) AS k, min(sam) AS msam FROM directory_users WHERE dn IS NOT NULL GROUP BY 1)
SELECT u.sam, 'remove_group' AS action, g.target FROM u JOIN g ON g.k = lower(trim(u.sam))
UNION ALL
SELECT u.sam, 'delegate_mailbox', m.msam FROM u LEFT JOIN m ON m.k = lower(trim(u.manager_dn))
WHERE coalesce(trim(u.mail), '') <> ''
UNION ALL
SELECT sam, 'move_account', 'OU=Leavers' FROM u WHERE hard
"""

HR_EXPIRY_PLAN_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY effective_date DESC NULLS LAST,
             last_day_of_work DESC NULLS LAST, end_employment_date DESC NULLS LAST,
             contract_end_date DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM worker_records) WHERE rn = 1),
x AS (SELECT worker_id, split_part(lower(trim(user_id)), '@', 1) AS local,
             least(last_day_of_work, end_employment_date, contract_end_date) AS leave FROM w),
m AS (SELECT d.sam, x.worker_id, d.expires, d.leave_date_text,
             timezone('UTC', CAST(x.leave + INTERVAL 1 DAY AS TIMESTAMP)) AS want_expires,
             strftime(x.leave, '%Y-%m-%d') AS want_text
      FROM x JOIN directory_users d ON split_part(lower(trim(d.mail)), '@', 1) = x.local
      WHERE x.local IS NOT NULL)
SELECT sam, worker_id, 'expires' AS attribute, CASE WHEN want_expires IS NULL THEN 'clear' ELSE 'set' END AS action,
       strftime(timezone('UTC', expires), '%Y-%m-%d %H:%M:%S') AS old_value,
       strftime(timezone('UTC', want_expires), '%Y-%m-%d %H:%M:%S') AS new_value
FROM m WHERE expires IS DISTINCT FROM want_expires
UNION ALL
SELECT sam, worker_id, 'leave_date_text', CASE WHEN want_text IS NULL THEN 'clear' ELSE 'set' END,
       leave_date_text, want_text
FROM m WHERE leave_date_text IS DISTINCT FROM want_text
"""
