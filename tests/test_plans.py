"""Physical-plan checks: pruning reaches the scans, and nothing falls back to Python or all pairs."""

import os

import pytest

from stackrank.operators import periodic as per
from stackrank.plans import queries as q
from stackrank.plans.study import Study


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 is missing")
    return path


def test_raw_scans_push_the_partition_window(spark, sample):
    study = Study(spark, sample, q.SAMPLE_WINDOW)
    for df in (study.src.auctions(q.SAMPLE_WINDOW.first, q.SAMPLE_WINDOW.scan_last), study.wins_window(),
               study.hits_window()):
        text = plan_text(df)
        assert "GreaterThanOrEqual(partition_date,2024-08-18)" in text
        assert "<= 2024-10-20)" in text


@pytest.mark.parametrize("name", [
    "build_bidder_day_facts", "build_daily_cohort_traffic", "bidder_stats", "daily_config_assignments",
    "expected_cohort_revenue", "build_consolidated_configs", "weekly_configs", "rank_pair_z_scores",
    "aligned_z_score_curves", "bidder_rank_cdf",
])
def test_no_python_udf_and_no_cartesian_product(spark, sample, name):
    df = getattr(q, name)(spark, sample)
    df.count()
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_top_cohorts_limit_groups_before_the_shuffle(spark, sample):
    study = Study(spark, sample, q.SAMPLE_WINDOW)
    c = study.lookup("continents")
    top = per.top_cohorts(per.period_traffic(study.traffic(), c, "month"),
                          per.supported_cohorts(study.facts(), c, "month"), "month")
    assert "WindowGroupLimit" in top._jdf.queryExecution().sparkPlan().toString()


def test_level_rollup_is_one_expand(spark, sample):
    text = plan_text(q.level_daily_moments(spark, sample))
    assert text.count("Expand") == 1
