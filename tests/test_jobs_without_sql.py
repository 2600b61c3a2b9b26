"""Jobs whose result no single SQL statement states: approximate estimates are checked
against exact counts within their error bound, learned models on held-out data or
against a brute-force reading of the fitted model, and multi-run jobs against the runs
computed one by one."""

import math

import pytest
from pyspark.sql import functions as F

from givingscope.operators import reports
from givingscope.plans import model_jobs, report_jobs
from givingscope.plans.chain import DonorChain


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_donors_within_error_of_exact(spark, folder):
    est = {r["month"]: r["donors_estimate"] for r in report_jobs.approx_distinct_donors(spark, folder).collect()}
    typed = DonorChain(spark, folder).typed_norm
    exact = {r["month"]: r["donors"] for r in reports.monthly_trend(typed).select("month", "donors").collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= max(1, 0.05 * n), (month, est[month], n)


def _rank_share(values, x):
    return sum(v <= x for v in values) / len(values)


def test_approx_rfm_bins_rank_error_bounded(spark, folder):
    approx = {r["feature"]: r for r in model_jobs.approx_rfm_bins(spark, folder).collect()}
    exact = {r["feature"]: r for r in model_jobs.rfm_bins(spark, folder).collect()}
    assert set(approx) == set(exact) == {"frequency", "monetary"}
    feats = DonorChain(spark, folder).features.where("is_monthly")
    for feature, row in approx.items():
        values = [r[0] for r in feats.select(feature).collect() if r[0] is not None]
        assert row["donors"] == exact[feature]["donors"] == len(values)
        slack = 1.0 / 10_000 + 1.0 / len(values)
        for i, p in enumerate([0.25, 0.5, 0.75]):
            q = row[f"q{i + 1}"]
            # the estimate is a data value whose rank share is within the sketch error
            below = sum(v < q for v in values) / len(values)
            assert below - slack <= p <= _rank_share(values, q) + slack, (feature, p, q)


def test_dq_schema_reports_no_mismatch(spark, folder):
    rows = report_jobs.dq_schema(spark, folder).collect()
    assert rows, "one row per declared column"
    assert all(r["matches"] for r in rows), [r.asDict() for r in rows if not r["matches"]]


def test_segment_migration_matches_runs_joined_one_by_one(spark, folder):
    got = {(r["segment_before"], r["segment_after"]): r["donors"] for r in model_jobs.segment_migration(spark, folder).collect()}
    from givingscope.functions.dates import instant

    at = "2025-01-01T00:00:00Z"
    before = DonorChain(spark, folder, as_of=at, gift_filter=F.col("gift_ts") < instant(at)).segmentation
    after = DonorChain(spark, folder).segmentation
    b = {r["family_name"]: r["segment"] for r in before.collect() if r["family_name"] is not None}
    expected = {}
    for r in after.collect():
        if r["family_name"] is None:
            continue
        key = (b.get(r["family_name"], "new"), r["segment"])
        expected[key] = expected.get(key, 0) + 1
    assert got == expected
    assert not math.isnan(sum(got.values()))
