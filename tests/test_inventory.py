import datetime as dt

from opsanalytics.plans import erp, inventory
from tests.oracle import assert_matches_sql

AS_OF = dt.datetime(2026, 4, 1)


def test_os_inventory(spark, sf):
    assert_matches_sql(inventory.os_inventory_job(spark, sf), inventory.OS_INVENTORY_SQL, sf)


def test_top_reports(spark, sf):
    assert_matches_sql(erp.top_expensive_queries_job(spark, sf), erp.TOP_EXPENSIVE_REPORTS_SQL, sf)


def test_inactive_computers_small(spark):
    comps = spark.createDataFrame(
        [("a", dt.datetime(2025, 1, 1), True), ("b", None, True), ("c", dt.datetime(2026, 3, 30), True),
         ("d", dt.datetime(2025, 1, 1), False), ("skip", None, True)],
        "name string, last_logon timestamp, enabled boolean")
    got = {(r.name, r.reason) for r in inventory.inactive_computers(comps, AS_OF, exclude=["SKIP"]).collect()}
    assert got == {("a", "inactive"), ("b", "never")}
    assert {r.name for r in inventory.inactive_computers(comps, AS_OF, scope="never").collect()} == {"b", "skip"}


def test_inactive_computers_job_runs(spark, sf):
    reasons = {r.reason for r in inventory.inactive_computers_job(spark, sf).select("reason").distinct().collect()}
    assert reasons == {"inactive", "never"}


def test_os_release_and_names(spark):
    df = spark.createDataFrame([("d1", "Windows 10 Professionnel®", "10.0 (17763)", AS_OF),
                                ("d2", "Windows 10 Professionnel", "10.0 (17763)", AS_OF),
                                ("d3", "Windows 10 Pro", "10.0 (99999)", AS_OF)],
                               "name string, os string, os_version string, last_seen timestamp")
    got = {tuple(r) for r in inventory.os_inventory(df, AS_OF).collect()}
    assert got == {("Windows 10 Professionnel", "17763:1809", 2), ("Windows 10 Pro", "10.0 (99999)", 1)}


def test_file_type_counts(spark):
    df = spark.createDataFrame([("/a", "parquet"), ("/a", "parquet"), ("/a", "json"), ("/b", "")],
                               "directory string, extension string")
    got = {r.directory: (r.files, r.extensions) for r in inventory.file_type_counts(df).collect()}
    assert got == {"/a": (3, "parquet: 2, json: 1"), "/b": (1, "(none): 1")}


def test_file_type_counts_job(spark, sf):
    assert_matches_sql(inventory.file_type_counts_job(spark, sf), inventory.FILE_TYPE_COUNTS_SQL, sf)


def test_mfa(spark, sf):
    details = inventory.mfa_user_details_job(spark, sf)
    rows = details.collect()
    assert rows and all(r.mfa_state in ("Enabled", "Disabled") for r in rows)
    summary = {(r.dimension, r.value): (r.users, r.percent) for r in inventory.mfa_summary(details).collect()}
    assert sum(u for (d, _), (u, _) in summary.items() if d == "mfa_state") == len(rows)
    assert abs(sum(p for (d, _), (_, p) in summary.items() if d == "mfa_state") - 100) < 0.05


def test_mfa_small(spark):
    # made-up sign-ins for the test
    signins = spark.createDataFrame(
        [("A@x", '[{"authenticationMethod":"Password","succeeded":true},'
                 '{"authenticationMethod":"Text message","succeeded":true}]', "0"),
         ("a@x", '[{"authenticationMethod":"Text message","succeeded":true}]', "0"),
         ("b@x", '[{"authenticationMethod":"Password","succeeded":true}]', "0"),
         # the step passed, the sign-in did not
         ("b@x", '[{"authenticationMethod":"Text message","succeeded":true}]', "50126")],
        "upn string, auth_details string, result_type string")
    users = spark.createDataFrame([("a@x", "a", "A", "IT", True), ("b@x", "b", "B", None, True),
                                   ("c@x", "c", "C", None, True)],
                                  "upn string, sam string, display_name string, department string, enabled boolean")
    got = {r.sam: (r.methods, r.default_method, r.mfa_state) for r in inventory.mfa_user_details(signins, users).collect()}
    assert got == {"a": (["Password", "Text message"], "Text message", "Enabled"),
                   "b": (["Password"], "Password", "Disabled"), "c": (None, None, "Disabled")}


def test_hardware_inventory(spark):
    # made-up hardware facts for the test
    systems = spark.createDataFrame([("pc1", "20XW", 1), ("pc2", "ZZ99", 3)], "computer string, model string, "
                                                                             "domain_role int")
    memory = spark.createDataFrame([("pc1", 8 << 30), ("pc1", 8 << 30)], "computer string, capacity_bytes long")
    disks = spark.createDataFrame([("pc1", "C:", 3, 256 << 30, 100 << 30), ("pc1", "E:", 5, None, None)],
                                  "computer string, drive string, drive_type int, size_bytes long, free_bytes long")
    adapters = spark.createDataFrame([("pc1", "eth", True, ["10.0.0.5"]), ("pc1", "wifi", False, ["10.0.0.6"])],
                                     "computer string, description string, ip_enabled boolean, "
                                     "ip_addresses array<string>")
    catalog = spark.createDataFrame([(1, "ThinkPad T14 Gen 1 (20S0, 20S1)"), (2, "ThinkPad X1 (20XW, 20XX)"),
                                     (3, "Other (20XW)")], "line_no int, line string")
    rows = {r.computer: r for r in inventory.hardware_inventory(systems, memory, disks, adapters, catalog).collect()}
    a = rows["pc1"]
    assert (a.family, a.role, a.memory_gb, a.disks, a.local_gb, a.ip_adapters, a.ip_addresses) == (
        "ThinkPad X1", "Member workstation", 16.0, 2, 256, 1, "10.0.0.5")
    assert a.drives == "C: Local disk, E: Compact disc"
    b = rows["pc2"]
    assert (b.family, b.role, b.memory_gb) == (None, "Member server", None)


def test_computers_by_unit(spark):
    comps = spark.createDataFrame([("pc1", "CN=pc1,OU=Sales,OU=Oslo,DC=x", "Windows 11"),
                                   ("pc2", "CN=pc2,OU=Sales,OU=Oslo,DC=x", "Windows 11"),
                                   ("pc3", "CN=pc3,OU=Oslo,DC=x", "Windows 11")], "name string, dn string, os string")
    got = {(r.name, r.unit, r.computers) for r in inventory.computers_by_unit(comps).collect()}
    assert got == {("pc1", "OU=Sales,OU=Oslo,DC=x", 2), ("pc2", "OU=Sales,OU=Oslo,DC=x", 2), ("pc3", "OU=Oslo,DC=x", 1)}
