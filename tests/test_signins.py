import datetime as dt


from opsanalytics.plans import signins
from opsanalytics.session import as_of
from opsanalytics.tables import read_table
from tests.oracle import assert_matches_sql


def test_office_users_per_day(spark, sf):
    assert_matches_sql(signins.office_users_per_day_job(spark, sf), signins.OFFICE_USERS_PER_DAY_SQL, sf)


def test_office_users_per_day_approx_within_bound(spark, sf):
    exact = {(r.day, r.trust_type): r.users for r in signins.office_users_per_day_job(spark, sf).collect()}
    approx = {(r.day, r.trust_type): r.users for r in signins.office_users_per_day_approx_job(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n)


def test_users_per_network(spark, sf):
    assert_matches_sql(signins.users_per_network_job(spark, sf), signins.USERS_PER_NETWORK_SQL, sf)


def test_auth_method_trend(spark, sf):
    assert_matches_sql(signins.auth_method_trend_job(spark, sf), signins.AUTH_METHOD_TREND_SQL, sf)


def test_report_only_policy_failures(spark, sf):
    assert_matches_sql(signins.report_only_policy_failures_job(spark, sf),
                       signins.REPORT_ONLY_POLICY_FAILURES_SQL, sf)


def test_legacy_auth_users(spark, sf):
    assert_matches_sql(signins.legacy_auth_users_job(spark, sf), signins.LEGACY_AUTH_USERS_SQL, sf)


def test_legacy_auth_protocols(spark, sf):
    assert_matches_sql(signins.legacy_auth_protocols_job(spark, sf), signins.LEGACY_AUTH_PROTOCOLS_SQL, sf)


def test_flatten(spark, sf):
    df = signins.flatten_signins(read_table(spark, sf, "signin_log"))
    assert_matches_sql(df, signins.SIGNIN_FLATTEN_SQL, sf)


def test_device_inventory(spark, sf):
    assert_matches_sql(signins.device_inventory(read_table(spark, sf, "signin_log")), signins.DEVICE_INVENTORY_SQL, sf)


def test_legacy_details_activesync_is_legacy(spark):
    rows = [
        (dt.datetime(2026, 3, 31, 23, 59, 0), "A", "Exchange ActiveSync", (0,), "0"),
        (dt.datetime(2026, 3, 31, 20, 0, 0), "B", "Browser", (0,), "0"),
        (dt.datetime(2026, 3, 20, 0, 0, 0), "C", "", (50074,), "50074"),
    ]
    df = spark.createDataFrame(
        rows, "ts timestamp, display_name string, client_app string, status struct<errorCode:int>, result_type string")
    df = df.selectExpr("*", "'app' AS app", "named_struct('operatingSystem', 'x', 'browser', 'y') AS device",
                       "named_struct('countryOrRegion', 'NO', 'state', 's', 'city', 'c') AS place")
    out = signins.legacy_auth_details(df, as_of(spark, "2026-04-01 00:00:00"))
    got = {r.display_name: (r.sign_in_status, r.age) for r in out.collect()}
    assert got == {"A": ("Success", "60 seconds ago")}
    assert [r.identity for r in signins.legacy_auth_users(
        df.selectExpr("*", "'id' AS identity")).collect()] == []


def test_legacy_auth_details_sql(spark, sf):
    assert_matches_sql(signins.legacy_auth_details_job(spark, sf), signins.LEGACY_AUTH_DETAILS_SQL, sf)


def test_only_whole_json_arrays_are_accepted(spark):
    from opsanalytics.functions.jsoncols import with_json_arrays
    good = ['[]', ' [{"a":"x"}] ', '"[{\\"a\\":\\"x\\"}]"', '[{"a":null,"b":[1,{}]}]']
    bad = ['[{"a":"x"}],"w":[2]', '[1],[2]', '[1]]', '[1],5],[', '[{"a":"x"}', '{"a":"x"}', 'text', '"text"', '[1]},{"x":[2]']
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, "", "  ", None]], "t string")
    got = with_json_arrays(rows, {"t": "array<struct<a:string>>"}).collect()
    assert [r.bad_t for r in got] == [False] * len(good) + [True] * len(bad) + [False] * 3
    assert [r.t is not None for r in got] == [True] * len(good) + [False] * (len(bad) + 3)
