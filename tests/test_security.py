from opsanalytics.plans import security
from tests.oracle import assert_matches_sql


def test_failed_logons_per_hour_matches_sql(spark, sf):
    assert_matches_sql(security.failed_logons_per_hour_job(spark, sf), security.FAILED_LOGONS_PER_HOUR_SQL, sf)


def test_kerberos_counts_match_sql(spark, sf):
    assert_matches_sql(security.kerberos_failures_job(spark, sf), security.KERBEROS_FAILURE_COUNTS_SQL, sf)


def test_ntlm_counts_match_sql(spark, sf):
    assert_matches_sql(security.ntlm_failures_job(spark, sf), security.NTLM_FAILURE_COUNTS_SQL, sf)


def test_risky_ports_match_sql(spark, sf):
    assert_matches_sql(security.risky_kerberos_ports_job(spark, sf), security.RISKY_KERBEROS_PORTS_SQL, sf)


def test_dormant_accounts_match_sql(spark, sf):
    assert_matches_sql(security.dormant_accounts_job(spark, sf), security.DORMANT_ACCOUNTS_SQL, sf)


def test_computer_last_user_picks_newest_user_per_computer(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    rows = [
        (t, 4624, "Machine", "PC1$", "10.0.0.1"), (t, 4624, "Machine", "PC1$", "10.0.0.2"),
        (t + dt.timedelta(hours=1), 4624, "User", "CORP\\alice", "10.0.0.1"),
        (t + dt.timedelta(hours=2), 4624, "User", "bob", "::ffff:10.0.0.2"),
        (t, 4624, "User", "carol", "10.0.0.1"), (t + dt.timedelta(hours=3), 4624, "User", "carol", "10.0.0.9"),
        (t, 4624, "Machine", "PC2$", "-"), (t, 4624, "User", "dave", "-"),
    ]
    log = spark.createDataFrame(rows, "ts timestamp, event_id int, account_type string, target_account string, "
                                      "ip_address string")
    got = {r.computer: (r.user, r.ip_address) for r in security.computer_last_user(log).collect()}
    assert got == {"pc1": ("bob", "10.0.0.2")}


def test_account_timeline_reasons(spark):
    import datetime as dt
    rows = [(dt.datetime(2026, 3, 1), 4624, "CORP\\SVC-SYNC", None, "0x0"),
            (dt.datetime(2026, 3, 2), 4771, "svc-sync", None, "0x18"),
            (dt.datetime(2026, 3, 3), 4625, "svc-sync ", "0xC000006A", "0xc000006d"),
            (dt.datetime(2026, 3, 4), 4634, "svc-sync", None, None),
            (dt.datetime(2026, 3, 5), 4625, None, None, None)]
    log = spark.createDataFrame(rows, "ts timestamp, event_id int, target_account string, sub_status string, "
                                      "status string").selectExpr(
        "*", "'c' AS computer", "'w' AS workstation", "'1.2.3.4' AS ip_address")
    got = [(r.code, r.reason) for r in security.account_timeline(log).collect()]
    assert [c for c, _ in got] == [None, "0xc000006a", "0x18", "0x0"]
    assert got[0][1] == "unknown" and got[3][1] == "success"


def test_failed_logon_reasons_sql(spark, sf):
    assert_matches_sql(security.failed_logon_reasons_job(spark, sf), security.FAILED_LOGON_REASONS_SQL, sf)


def test_account_timeline_sql(spark, sf):
    assert_matches_sql(security.account_timeline_job(spark, sf), security.ACCOUNT_TIMELINE_SQL, sf)
