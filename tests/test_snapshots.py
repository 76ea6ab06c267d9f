"""Reports over exported snapshots, checked on small tables the tests build (all values made up)."""

import base64
import datetime as dt

from opsanalytics.functions.timecols import time_spine
from opsanalytics.operators import relational
from opsanalytics.plans import directory, identity, servers
from tests.oracle import assert_matches_sql

AS_OF = dt.datetime(2026, 4, 1)


def test_license_sources(spark):
    users = spark.createDataFrame(
        [("u1", "a@x", [("E3", [])]), ("u2", "b@x", [("E3", ["u2"])]), ("u3", "c@x", [("E3", ["g1"])]),
         ("u4", "d@x", [("E3", ["u4", "g1"])])],
        "object_id string, upn string, licenses array<struct<sku:string, assigners:array<string>>>")
    got = {r.upn: r.source for r in identity.license_assignment_source(users).collect()}
    assert got == {"a@x": "Direct", "b@x": "Direct", "c@x": "Inherited", "d@x": "Both"}


def test_unused_licenses(spark):
    users = spark.createDataFrame([("A@x", True, True), ("b@x", True, False), ("c@x", True, True)],
                                  "upn string, licensed boolean, blocked boolean")
    boxes = spark.createDataFrame([("a@x", AS_OF)], "upn string, last_logon timestamp")
    assert {(r.upn, r.last_logon) for r in identity.unused_licenses(users, boxes).collect()} == {
        ("A@x", AS_OF), ("c@x", None)}


def test_expiring_secrets_each_secret_against_both_bounds(spark):
    apps = spark.createDataFrame(
        [("a1", "old-and-new", [dt.datetime(2026, 3, 1), dt.datetime(2027, 3, 1)]),
         ("a2", "soon", [dt.datetime(2026, 4, 10)])], "id string, name string, secret_ends array<timestamp>")
    owners = spark.createDataFrame([("a1", "u1"), ("a2", "u1"), ("a2", "u2")], "app_id string, user_id string")
    users = spark.createDataFrame([("u1", "one@x"), ("u2", "two@x")], "id string, upn string")
    got = {(r.app, r.upn) for r in identity.expiring_app_secrets(apps, owners, users, AS_OF).collect()}
    assert got == {("soon", "one@x"), ("soon", "two@x")}


def test_permission_grants(spark):
    grants = spark.createDataFrame([("c1", "r1", "u1", "Principal", " Mail.Read  User.Read ")],
                                   "client_id string, resource_id string, principal_id string, consent_type string, "
                                   "scope string")
    assignments = spark.createDataFrame([("c1", "ServicePrincipal", "r1", "role1"), ("u9", "User", "r1", "role1")],
                                        "principal_id string, principal_type string, resource_id string, role_id string")
    principals = spark.createDataFrame([("c1", "Client", []), ("r1", "Graph", [("role1", "Mail.Send")])],
                                       "id string, name string, roles array<struct<id:string, value:string>>")
    users = spark.createDataFrame([("u1", "user@x")], "id string, upn string")
    rows = {(r.kind, r.client, r.resource, r.permission, r.user)
            for r in identity.app_permission_grants(grants, assignments, principals, users).collect()}
    assert rows == {("delegated", "Client", "Graph", "Mail.Read", "user@x"),
                    ("delegated", "Client", "Graph", "User.Read", "user@x"),
                    ("application", "Client", "Graph", "Mail.Send", None)}


def test_tagged_objects(spark):
    objs = spark.createDataFrame(
        [("1", "saml", "app", [identity.SSO_TAGS[0]], None), ("2", "plain", "app", ["x"], None),
         ("3", "dyn", "group", None, "(user.department -eq \"IT\")\n  -or (user.city -eq \"Oslo\")")],
        "id string, name string, kind string, tags array<string>, rule string")
    got = {(r.name, r.rule) for r in identity.tagged_directory_objects(objs).collect()}
    assert got == {("saml", None), ("dyn", '(user.department -eq "IT") -or (user.city -eq "Oslo")')}


def test_stale_devices_filters_apply_together(spark):
    devices = spark.createDataFrame(
        [("d1", "pc1", "u", dt.datetime(2025, 1, 1), "mdm", "compliant", "managed", "x1"),
         ("d2", "pc2", "u", dt.datetime(2026, 3, 30), "mdm", "compliant", "managed", "x2"),
         ("d3", "pc3", "u", dt.datetime(2025, 1, 1), "eas", "compliant", "managed", None)],
        "id string, name string, user_id string, last_sync timestamp, agent string, compliance_state string, "
        "management_state string, directory_device_id string")
    dirdev = spark.createDataFrame([("x1", "PC1", True)], "device_id string, name string, enabled boolean")
    got = {(r.id, r.directory_name) for r in identity.stale_devices(devices, dirdev, AS_OF, 90, agent="MDM").collect()}
    assert got == {("d1", "PC1")}


def test_endpoint_compliance_missing_fact_fails(spark):
    facts = spark.createDataFrame([("pc1", "realtime_protection", "True"), ("pc1", "pin_enrolled", "false")],
                                  "device string, check string, value string")
    got = {r.check: r.result for r in identity.endpoint_compliance(facts).collect()}
    assert got == {"realtime_protection": "pass", "pin_enrolled": "fail", "lsa_protection": "fail"}


def test_mailbox_status_no_carry_over(spark):
    users = spark.createDataFrame([("a@x", False), ("b@x", True), ("c@x", False)], "upn string, enabled boolean")
    boxes = spark.createDataFrame([("a@x", "User", AS_OF, 10, True, True), ("b@x", "User", AS_OF, 20, False, True)],
                                  "upn string, type string, last_logon timestamp, size long, audit_enabled boolean, "
                                  "junk_enabled boolean")
    perms = spark.createDataFrame([("a@x", "m@x", False), ("a@x", "a@x", False), ("a@x", "h@x", True),
                                   ("b@x", "m@x", False)], "upn string, grantee string, inherited boolean")
    got = {r.upn: (r.size, r.delegates, r.type) for r in identity.mailbox_status(users, boxes, perms).collect()}
    assert got == {"a@x": (10, "m@x", "User"), "b@x": (None, None, "User"), "c@x": (None, None, None)}


def test_forwarding_rules_include_redirects(spark):
    users = spark.createDataFrame([("a@x", True), ("g#EXT#@x", True), ("d@x", False)], "upn string, enabled boolean")
    rules = spark.createDataFrame(
        [("a@x", "r1", True, [], [], ["ext@y"]), ("a@x", "r2", True, [], [], []), ("g#EXT#@x", "r3", True, ["z"], [], []),
         ("d@x", "r4", True, ["z"], [], [])],
        "upn string, name string, enabled boolean, forward_to array<string>, forward_as_attachment_to array<string>, "
        "redirect_to array<string>")
    assert [r.name for r in identity.mail_forwarding_rules(users, rules).collect()] == ["r1"]


def test_sender_lists_and_rooms(spark):
    lists = spark.createDataFrame([("a@x", ["boss@nordvik.example", "x@other.example"], ["nordvik.example"])],
                                  "upn string, trusted array<string>, blocked array<string>")
    got = {(r.list, r.entry) for r in identity.sender_list_audit(lists, "nordvik.example").collect()}
    assert got == {("trusted", "boss@nordvik.example"), ("blocked", "nordvik.example")}
    rooms = spark.createDataFrame([("R1", 10), ("R2", 4)], "room string, capacity int")
    cal = spark.createDataFrame([("r1", dt.datetime(2026, 5, 1), True), ("r1", dt.datetime(2027, 1, 1), False)],
                                "room string, start timestamp, cancelled boolean")
    got = {r.room: r.latest_meeting for r in identity.room_activity(rooms, cal, AS_OF).collect()}
    assert got == {"R1": dt.datetime(2026, 5, 1), "R2": None}


def test_compatibility_and_encryption(spark):
    dbs = spark.createDataFrame([("s", "master", 1, 160), ("s", "app", 5, 130), ("s", "same", 6, 160)],
                                "server string, name string, database_id int, compatibility_level int")
    got = {(r.name, r.release, r.steps) for r in servers.compatibility_mismatch(dbs).collect()}
    assert got == {("app", "SQL Server 2016", 3)}
    keys = spark.createDataFrame([("s", 5, 3, "AES_256")], "server string, database_id int, encryption_state int, "
                                                          "key_algorithm string")
    enc = {r.name: (r.encrypted, r.state_text) for r in servers.encryption_status(dbs.drop("compatibility_level"),
                                                                                   keys).collect()}
    assert enc["app"] == (True, "Encrypted") and enc["master"][0] is False


def test_version_status_by_release_and_patch(spark):
    # Made-up releases.
    releases = spark.createDataFrame(
        [("db", "2019", "15", "16", "15.0.4123", None), ("db", "2019 R2", "15.0.4200", "16", None, None),
         ("db", "2012", "11", "12", "11.0.7001", "2022-07-12"), ("os", "2019", "15", None, None, None)],
        "product string, release string, first_version string, next_version string, latest_patch string, support_ends string")
    versions = ["15.0.999.1", "15.0.4123.0", "15.0.4200", "11.0.100", "16.0", "15", "n/a", None, "15.0.999.1"]
    installed = spark.createDataFrame([(i, "DB ", v) for i, v in enumerate(versions)], "host int, product string, version string")
    got = servers.version_support_status(installed, releases.withColumn("support_ends", releases.support_ends.cast("date")), AS_OF)
    assert got.columns == ["host", "product", "version", "release", "support_status", "update_to_install"]
    behind, unknown = ("2019", "update missing", "15.0.4123"), (None, "unknown version", None)
    assert {r.host: tuple(r)[3:] for r in got.collect()} == {
        0: behind, 1: ("2019", "supported", None), 2: ("2019 R2", "supported", None), 3: ("2012", "unsupported", "11.0.7001"),
        4: unknown, 5: behind, 6: unknown, 7: unknown, 8: behind}


def test_restore_chain(spark):
    names = ["db_log_20240101000000.log", "db_full_20240102000000.bak", "db_log_20240103000000.log",
             "db_full_20240104000000.bak", "db_log_20240105000000+01.log", "db_log_20240106000001.log",
             "other_log_20240101000000.log", "notes.txt", "db_full_20249904000000.bak", None]
    listing = spark.createDataFrame([("/b", n) for n in names], "directory string, name string")
    rows = sorted((r.database, r.seq, r.step, r.name, r.gap) for r in servers.backup_restore_chain(listing).collect())
    assert rows == [("db", 1, "restore_full", "db_full_20240104000000.bak", False),
                    ("db", 2, "restore_log", "db_log_20240105000000+01.log", False),
                    ("db", 3, "restore_log", "db_log_20240106000001.log", True), ("db", 4, "recover", None, False),
                    ("other", 0, "no_full_backup", None, False)]


def test_mime_fix_and_mask(spark):
    files = spark.createDataFrame([("f1", "MSG", "text/plain"), ("f2", "pdf", "text/plain")],
                                  "file_guid string, suffix string, mime_type string")
    pages = spark.createDataFrame([("d1", "f1"), ("d2", "f2")], "doc_guid string, file_guid string")
    docs = spark.createDataFrame([("d1", "text/plain"), ("d2", "text/plain")], "doc_guid string, mime_type string")
    new_files, new_docs, audit = servers.fix_msg_mime_types(files, pages, docs, AS_OF)
    assert {r.file_guid: r.mime_type for r in new_files.collect()}["f1"] == "application/vnd.ms-outlook"
    assert {r.doc_guid: r.mime_type for r in new_docs.collect()} == {"d1": "application/vnd.ms-outlook",
                                                                      "d2": "text/plain"}
    assert {(r.table, r.key) for r in audit.collect()} == {("files", "f1"), ("docs", "d1")}
    clients = spark.createDataFrame([("10", "Main")], "client string, client_name string")
    srv = spark.createDataFrame([("prod01", "active"), ("prod01", "old")], "host string, status string")
    users = spark.createDataFrame([("u", "a@b.example")], "user_id string, email string")
    c, s, u = servers.mask_test_copy(clients, srv, users, dt.datetime(2026, 3, 1), {"PROD01": "test01"})
    assert c.collect()[0].client_name == "TEST 2026-03-01 Main"
    assert sorted(r.host for r in s.collect()) == ["prod01", "test01"]
    assert u.collect()[0].email == "a!b.example"


def test_masking_changes_lists_only_changed_values(spark):
    clients = spark.createDataFrame([("10", "Main"), ("20", None)], "client string, client_name string")
    srv = spark.createDataFrame([("PROD01", " Active "), ("prod01", "old"), ("other", "active")],
                                "host string, status string")
    users = spark.createDataFrame([("u1", "a@b.example"), ("u2", None), ("u3", "no-at-sign"), ("u4", "x@y@z")],
                                  "user_id string, email string")
    got = {tuple(r) for r in servers.masking_changes(clients, srv, users, dt.datetime(2026, 3, 1),
                                                       {"prod01": "test01"}).collect()}
    assert got == {("clients", "10", "client_name", "Main", "TEST 2026-03-01 Main"),
                   ("servers", "PROD01", "host", "PROD01", "test01"),
                   ("users", "u1", "email", "a@b.example", "a!b.example"),
                   ("users", "u4", "email", "x@y@z", "x!y!z")}


def test_attachments(spark):
    # made-up attachment content for the test
    enc = base64.b64encode(b"hello").decode()
    msgs = spark.createDataFrame(
        [("m1", dt.datetime(2026, 1, 2), [("ré:port.txt", enc), ("a.txt", enc)]),
         ("m2", dt.datetime(2026, 1, 3), [("rÉ:port.txt", enc)])],
        "id string, created timestamp, attachments array<struct<name:string, content_base64:string>>")
    got = sorted((r.message_id, r.file_name, r.bytes) for r in servers.extract_attachments(
        msgs, dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)).collect())
    assert got == [("m1", "a.txt", 5), ("m1", "re_port.txt", 5), ("m2", "rE_port (m2-0).txt", 5)]


def test_disk_free_and_volumes(spark):
    perf = spark.createDataFrame(
        [(dt.datetime(2026, 3, 31, 10, 5), "pc", "LogicalDisk", "Free Megabytes", "C:", 500.0),
         (dt.datetime(2026, 3, 31, 10, 50), "pc", "LogicalDisk", "Free Megabytes", "C:", 400.0),
         (dt.datetime(2026, 3, 31, 10, 5), "pc", "LogicalDisk", "Free Megabytes", "_Total", 1.0)],
        "ts timestamp, computer string, object_name string, counter_name string, instance_name string, value double")
    assert [(r.instance_name, r.free_mb) for r in servers.disk_free_trend(perf, AS_OF).collect()] == [("C:", 400.0)]
    files = spark.createDataFrame([("s", 1, 1), ("s", 1, 2)], "server string, database_id int, file_id int")
    vols = spark.createDataFrame([("s", 1, 1, "D:", "Data", 3 * 1048576 + 5, 10 * 1048576),
                                  ("s", 1, 2, "D:", "Data", 3 * 1048576 + 5, 10 * 1048576)],
                                 "server string, database_id int, file_id int, mount_point string, name string, "
                                 "available_bytes long, total_bytes long")
    assert [(r.free_mb, r.total_mb) for r in servers.volume_free_space(files, vols).collect()] == [(3, 10)]


def test_group_sync_plan(spark):
    guid = "0f8fad5b-d9cb-469f-a165-70867728950e"
    other = "7c9e6679-7425-40de-944b-e07fc1f90ae7"
    links = spark.createDataFrame(
        [("dev-ring1", "dev-sub", "group"), ("dev-sub", "pc1", "device"), ("usr-ring1", other, "user"),
         ("dev-empty", "nothing", "contact"), ("usr-ring2", guid, "user")],
        "group_id string, member_id string, member_type string")
    devices = spark.createDataFrame([("PC1", guid), ("pc2", "not-a-guid")], "device_id string, primary_user_id string")
    plan = directory.group_sync_plan(links, devices, [("dev-ring1", "usr-ring1"), ("dev-empty", "usr-ring2"),
                                                      ("dev-missing", "usr-ring3")])
    got = {(r.user_group, r.user, r.action) for r in plan.collect()}
    assert got == {("usr-ring1", guid, "add"), ("usr-ring1", other, "remove"), ("usr-ring2", guid, "remove")}


def test_external_and_attribute_and_upsert_and_timezone(spark):
    leavers = spark.createDataFrame([("a", "A@x"), ("b", "b@x"), ("c", "c@x")], "sam string, mail string")
    accounts = spark.createDataFrame([("1", "a@x", True), ("2", "b@x", True), ("3", "b@x", True)],
                                     "account_id string, email string, active boolean")
    got = {r.sam: r.action for r in directory.external_account_plan(leavers, accounts).collect()}
    assert got == {"a": "deactivate", "b": "report_many", "c": "report_none"}
    src = spark.createDataFrame([("A1", "new@x", "N"), ("B1", "same@x", "N"), ("C1", "", "N")],
                                "user_id string, email string, status string")
    d = spark.createDataFrame([("a1", "old@x"), ("b1", "SAME@x"), ("c1", None)], "sam string, mail string")
    assert [(r.sam, r.new_value) for r in directory.attribute_sync_plan(src, d).collect()] == [("a1", "new@x")]
    wanted = spark.createDataFrame([("g1", "desc"), ("g2", "new")], "name string, description string")
    groups = spark.createDataFrame([("G1", "old", "CN=G1,OU=x")], "name string, description string, dn string")
    got = {(r.name, r.action) for r in directory.group_upsert_plan(wanted, groups, "OU=Groups").collect()}
    assert got == {("g1", "update_description"), ("g2", "create")}
    boxes = spark.createDataFrame(
        [("a", "UserMailbox", "US", "CA", None, dt.datetime(2026, 3, 31, 12)),
         ("b", "UserMailbox", "US", "ZZ", "", dt.datetime(2026, 3, 31, 12)),
         ("c", "UserMailbox", "NO", None, None, dt.datetime(2026, 3, 31, 12))],
        "upn string, type string, country string, state string, time_zone string, created timestamp")
    zones = spark.createDataFrame([("US", "CA", "Pacific"), ("US", None, "Eastern"), ("NO", None, "CET")],
                                  "country string, state string, time_zone string")
    got = {r.upn: r.time_zone for r in directory.timezone_plan(boxes, zones, AS_OF).collect()}
    assert got == {"a": "Pacific", "c": "CET"}


def test_relational_helpers(spark):
    assert relational.wildcard_to_like("o'*_x?") == "o'%\\_x_"
    df = spark.createDataFrame([(" 0F8FAD5B-D9CB-469F-A165-70867728950E ",), ("bad",), (None,)], "g string")
    ok, bad = relational.split_valid_guids(df, "g")
    assert [r.g for r in ok.collect()] == ["0f8fad5b-d9cb-469f-a165-70867728950e"] and bad.count() == 2
    left = spark.createDataFrame([("a",), ("b",)], "k string")
    right = spark.createDataFrame([("b",), ("c",)], "k string")
    assert {(r.k, r.side) for r in relational.two_sided_difference(left, right, "k").collect()} == {
        ("a", "left_only"), ("c", "right_only")}
    wanted = spark.createDataFrame([("x@a", "x"), ("nomail", "Y"), ("z@a", "q"), (" ", None), ("two", "y")], "mail string, upn string")
    users = spark.createDataFrame([("X@A", "u1", "sam1"), ("m", "y ", "sam2"), ("two", "a", "sam3"), ("Two", "b", "sam4"),
                                   ("x", "x", "sam5"), ("", None, "sam6")], "mail string, upn string, sam string")
    got = {r.mail: tuple(r)[2:] for r in relational.lookup_with_fallback(
        wanted, users, [("mail", "mail"), ("upn", "upn")], ["sam"]).collect()}
    assert got == {"x@a": ("mail", 1, "sam1"), "nomail": ("upn", 1, "sam2"), "z@a": (None, 0, None), " ": (None, 0, None),
                   "two": ("mail", 2, None)}


def test_time_spine(spark):
    spine = time_spine(spark, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1, 0), 10)
    rows = spine.orderBy("id").collect()
    assert len(rows) == 7 and rows[0].hour_minute == 0 and rows[1].hour_minute == 10 and rows[6].hour_minute == 100
    assert rows[0].weekday == 2
    full = time_spine(spark, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1) + dt.timedelta(days=700), 10)
    assert full.count() == 100801


def test_client_support_status(spark, sf):
    assert_matches_sql(servers.client_support_status_job(spark, sf), servers.CLIENT_SUPPORT_STATUS_SQL, sf)
