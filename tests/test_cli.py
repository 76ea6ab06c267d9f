import os
from opsanalytics.plans import security


def test_detail_forms(spark, sf):
    k = security.kerberos_failures_job(spark, sf, summarize=False)
    rows = k.collect()
    assert rows and all(rows[i].ts >= rows[i + 1].ts for i in range(len(rows) - 1))
    summary = {r.code: r.failures for r in security.kerberos_failures_job(spark, sf).collect()}
    assert sum(summary.values()) == len(rows)
    n = security.ntlm_failures_job(spark, sf, summarize=False)
    assert n.filter("code IN ('0x0', '0xc0000000')").count() == 0
