import datetime as dt
from collections import Counter

import pytest

from opsanalytics.plans import erp, identity, security, servers
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (erp.session_concurrency_job, erp.SESSION_CONCURRENCY_SQL),
    (identity.external_account_owners_job, identity.EXTERNAL_ACCOUNT_OWNERS_SQL),
    
    (security.lockout_sources_job, security.LOCKOUT_SOURCES_SQL), (security.failed_logon_trend_job, security.FAILED_LOGON_TREND_SQL), (servers.disk_full_forecast_job, servers.DISK_FULL_FORECAST_SQL)])
def test_reports_match_sql(spark, sf, odd, job, sql):
    for folder in (sf, odd):
        assert_matches_sql(job(spark, folder), sql, folder)


def test_sessions_across_hours_and_days(spark):
    # Clients and users are made up for the test.
    day = dt.datetime(2026, 3, 30)
    def at(hours, minutes=0):
        return day + dt.timedelta(hours=hours, minutes=minutes)
    rows = [(at(22, 30), at(25, 10), "a", "X "), (at(22, 30), at(25, 10), "a", "X "), (at(22, 30), at(25, 10), "a", "X"),
            (at(23), at(24), "b", "X"), (at(24), at(24, 30), "b", "X"), (at(24, 30), at(24, 40), "b", "X"), (at(25, 20), at(25, 30), None, "X"),
            (at(22), at(25), "c", None), (at(23, 5), at(23, 10), "c", None), (at(24, 15), at(24, 20), "c", None),
            (at(1), None, "d", "X"), (at(2), at(2), "d", "X"), (at(47, 30), at(50), "e", "X"), (at(48), at(49), "e", "X")]
    schema = "login_time timestamp, logout_time timestamp, user_id string, client string"
    logins = spark.createDataFrame(rows, schema)
    report = erp.session_concurrency(logins, at(48))
    got = {(r.client, r.hour): (r.sessions, r.users, r.peak) for r in report.collect()}
    assert got == {("X", at(22)): (2, 1, 2), ("X", at(23)): (3, 2, 3), ("X", at(24)): (4, 2, 3), ("X", at(25)): (3, 1, 2), ("X", at(47)): (1, 1, 1),
                   (None, at(22)): (1, 1, 1), (None, at(23)): (2, 1, 2), (None, at(24)): (2, 1, 2)}
    half = {r.hour: (r.sessions, r.users, r.peak) for r in erp.session_concurrency(logins, at(24, 20)).filter("client = 'X'").collect()}
    assert half == {at(22): (2, 1, 2), at(23): (3, 2, 3), at(24): (3, 2, 3)}
    assert erp.session_concurrency(logins.limit(0), at(48)).count() == 0
    plan = erp.session_concurrency(logins, at(48))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 5 and "Join" not in plan  # equal rows (planned twice, run once), days, moments, hours


def test_an_account_that_fails_and_locks_all_the_time(spark):
    # Times and addresses are made up for the test. Every lockout has hundreds of failures before it.
    start, minute = dt.datetime(2026, 1, 5), dt.timedelta(minutes=1)
    sources = ["10.0.0.9", "::FFFF:10.0.0.10", "10.0.0.10", "-", None, " 10.0.0.8 ", "é"]
    failed = [(4625, start + 5 * n * minute, "CORP\\Svc" if n % 2 else "svc", sources[n * n * n % 11 % 7]) for n in range(900)]
    locked = [(4740, start + 35 * n * minute, "svc", None) for n in range(-2, 170)]
    odd = [(4740, start, None, None), (4625, start, None, "10.0.0.9"), (4740, None, "svc", None), (4625, None, "svc", "10.0.0.9")]
    log = spark.createDataFrame(failed + locked + odd + failed[:9], "event_id int, ts timestamp, target_account string, ip_address string")
    expected = {(None, start, 0, 0, None), ("svc", None, 0, 0, None)}
    for _, at, _, _ in locked:
        before = [source for _, ts, _, source in failed if at - 24 * 60 * minute <= ts <= at]
        known = Counter(s.strip().replace("::FFFF:", "") for s in before if s not in (None, "-"))
        expected.add(("svc", at, len(before), len(known), min(known, key=lambda s: (-known[s], s), default=None)))
    got = security.lockout_sources(log)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan  # it would make each pair of a lockout and a failure
