"""Named queries over a folder of event tables.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and returns
a DataFrame.  Defaults describe the bundled nine-week sample: the fact window
covers every event date (2024-08-18 to 2024-10-19), and the session thresholds
and bidder count are sized for small extracts of it.  Production runs pass the
production thresholds (``CONFIG_THRESHOLDS`` and ``EVAL_THRESHOLDS`` in
``stackrank.plans.params``) and their own window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.operators import attribution
from stackrank.operators import bidders
from stackrank.operators import comparison as cmp
from stackrank.operators import diagnostics as diag
from stackrank.operators import periodic as per
from stackrank.operators import revenue as rev
from stackrank.operators import sessions as ses
from stackrank.operators import stability
from stackrank.operators.assignment import assign_daily, diff_assignments, mapped_traffic
from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS, level_win_rates
from stackrank.operators.ranking import bidder_stats as rank_bidder_stats
from stackrank.operators.reach import trailing_reach
from stackrank.plans.params import FactWindow, Thresholds
from stackrank.plans.study import Study
from stackrank.sources.tables import EventSources

# The nine-week sample: sessions starting 2024-08-18 .. 2024-10-19.
SAMPLE_WINDOW = FactWindow.between(dt.date(2024, 8, 18), dt.date(2024, 10, 19))
# Thresholds and bidder count sized for small extracts of the sample.
SAMPLE_CONFIG = Thresholds(min_all=50, min_one=5)
SAMPLE_EVAL = Thresholds(min_all=10, min_one=1)
SAMPLE_BIDDER_COUNT = 3
SAMPLE_LAG = 1
PERIODS = ("week", "month", "quarter")


def _study(spark, tables_dir, window=SAMPLE_WINDOW, work_dir=None, join_kind="inner") -> Study:
    return Study(spark, tables_dir, window, work_dir=work_dir, join_kind=join_kind)


def strategy_name(prefix: str, days_smoothing: int, days_match: int, thresholds: Thresholds) -> str:
    return f"{prefix}_{days_smoothing}_{days_match}_{thresholds.min_all}_{thresholds.min_one}"


# -- raw parsing -------------------------------------------------------------------
def auction_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw auction row with its five control tags and the qualifying-prefix count."""
    return ses.auction_tags(EventSources(spark, tables_dir).auctions())


def registered_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page URL with its host and registered domain."""
    src = EventSources(spark, tables_dir)
    return ses.registered_domains(src.auctions(), src.lookup("domain_suffixes"))


def session_devices(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Device class, os and device category per session of the window's page views."""
    return _study(spark, tables_dir, window).devices()


def parsed_auctions(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                    mode: str = "experiment") -> DataFrame:
    """Window auctions carrying the mode's tags, projected to time, place, country, domain and tags."""
    return _study(spark, tables_dir, window).parsed(mode)


def auction_cohorts(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                    mode: str = "experiment") -> DataFrame:
    """Parsed auctions with device and round-trip-time categories."""
    return _study(spark, tables_dir, window).cohorts(mode)


def auction_wins(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                 join_kind: str = "inner") -> DataFrame:
    """Experiment auctions paired with their winning bids."""
    return _study(spark, tables_dir, window, join_kind=join_kind).pairs()


# -- daily tables --------------------------------------------------------------------
def build_experiment_sessions(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                              join_kind: str = "inner", work_dir: str | None = None) -> DataFrame:
    """Daily job: one revenue row per experiment session, winner and cohort (written by date)."""
    return _study(spark, tables_dir, window, work_dir, join_kind).sessions()


def session_bidder_statuses(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                            join_kind: str = "inner", work_dir: str | None = None) -> DataFrame:
    """Each session's mask expanded to one row per bidder position with its decoded status."""
    return _study(spark, tables_dir, window, work_dir, join_kind).statuses()


def build_bidder_day_facts(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           join_kind: str = "inner", work_dir: str | None = None) -> DataFrame:
    """Daily job: additive bidder moments per date, status and cohort (written by date)."""
    return _study(spark, tables_dir, window, work_dir, join_kind).facts()


def build_daily_cohort_traffic(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                               work_dir: str | None = None) -> DataFrame:
    """Daily job: traffic sessions per date and cohort (written by date)."""
    t = _study(spark, tables_dir, window, work_dir).traffic()
    return t.select("country_code", "domain", "rtt_category", "device_category", "date", "session_count")


def approx_daily_distinct_sessions(spark: SparkSession, tables_dir: str,
                                   window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Sketch-based session counts per date and traffic cohort."""
    study = _study(spark, tables_dir, window)
    return ses.approx_daily_cohort_traffic(study.traffic_sessions()).select(
        "country_code", "domain", "rtt_category", "device_category", "date", "approx_session_count"
    )


def approx_cohort_reach(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW, trailing_days: int = 7,
                        first: dt.date | None = None, last: dt.date | None = None, work_dir: str | None = None) -> DataFrame:
    """Approximate number of different sessions per hierarchy cohort in the trailing days up to each date.

    The first call stores one small summary per date and cohort of the window; calls for any other dates
    ``first`` to ``last`` or other ``trailing_days`` read only those.  By default all dates are returned
    whose trailing days lie within the window.
    """
    earliest = window.first + dt.timedelta(days=trailing_days - 1)
    first, last = max(first or earliest, earliest), min(last or window.last, window.last)
    return trailing_reach(_study(spark, tables_dir, window, work_dir).reach_sketches(), first, last, trailing_days)


# -- learning configs ----------------------------------------------------------------
def level_daily_moments(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Eligible bidder moments per level, date, bidder and cohort."""
    return _study(spark, tables_dir, window).moments()


def smoothed_level_moments(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           days_smoothing: int = 7) -> DataFrame:
    """Trailing N-row sums of every level, bidder and cohort series."""
    return _study(spark, tables_dir, window).smoothed(days_smoothing)


def bidder_stats(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                 days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Ranked rps statistics of eligible bidders per level, date and cohort."""
    return _study(spark, tables_dir, window).stats(days_smoothing, thresholds)


def continent_top_bidders(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                          top: int = 3) -> DataFrame:
    """The three bidders earning most per thousand sessions in each continent each day."""
    study = _study(spark, tables_dir, window)
    levels = {1: DAILY_LEVELS[1]}
    earliest = study.facts().agg(F.min("date")).scalar()
    stats = rank_bidder_stats(study.smoothed(1, levels), earliest, window.last, 1, 0, 0)
    return stats.where(F.col("rn") <= top).select(
        "date", "geo_continent", F.col("rn").cast("int").alias("rn"), "bidder", "rps", "session_count"
    )


def bidder_profiles(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                    days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Every ranked bidder of a level, date and cohort, as an rn-ordered list."""
    p = _study(spark, tables_dir, window).profiles(days_smoothing, thresholds)
    return p.select("config_level", "date", *COHORT_DIMS, "bidder_rps")


def build_daily_configs(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                        smoothing=(1, 7), thresholds: Thresholds = SAMPLE_CONFIG,
                        bidder_count: int = SAMPLE_BIDDER_COUNT, work_dir: str | None = None) -> DataFrame:
    """Daily job: stats, profiles, config strings and top-K configs for each N; returns the first N's configs."""
    study = _study(spark, tables_dir, window, work_dir)
    result = None
    for n in smoothing:
        study.stats(n, thresholds)
        study.profiles(n, thresholds)
        study.config_strings(n, thresholds, bidder_count)
        configs = study.configs(n, thresholds, bidder_count)
        result = configs if result is None else result
    return result.select("config_level", "date", *COHORT_DIMS, "bidders")


def config_strings(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                   days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                   bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Top-K bidder sets as comma-joined text in name order."""
    cs = _study(spark, tables_dir, window).config_strings(days_smoothing, thresholds, bidder_count)
    return cs.select("config_level", "date", *COHORT_DIMS, "bidders")


def build_dashboard_stats(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                          days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """All levels' stats stacked, absent dimensions reading ``default``."""
    return _study(spark, tables_dir, window).dashboard(days_smoothing, thresholds)


def build_consolidated_configs(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                               days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                               bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """The eight config levels compacted into one table without continents."""
    return _study(spark, tables_dir, window).consolidated(days_smoothing, thresholds, bidder_count)


def build_continent_consolidated_configs(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                                         days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                                         bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Continent-keyed consolidation of the eight config levels."""
    return _study(spark, tables_dir, window).continent_consolidated(days_smoothing, thresholds, bidder_count)


# -- assignment and scoring ------------------------------------------------------------
def _assignments(spark, tables_dir, strategy, window, days_match, days_smoothing, thresholds, bidder_count):
    return _study(spark, tables_dir, window).assignments(strategy, days_match, days_smoothing, thresholds, bidder_count)


def daily_config_assignments(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                             days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                             thresholds: Thresholds = SAMPLE_CONFIG,
                             bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Each day's traffic with the most specific config learned ``days_match`` days earlier."""
    return _assignments(spark, tables_dir, "daily", window, days_match, days_smoothing, thresholds, bidder_count)


def coarse_config_assignments(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                              days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                              thresholds: Thresholds = SAMPLE_CONFIG,
                              bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Daily baseline assignment from continent and global configs only."""
    return _assignments(spark, tables_dir, "coarse_daily", window, days_match, days_smoothing, thresholds,
                        bidder_count)


def consolidated_config_assignments(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                                    days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                                    thresholds: Thresholds = SAMPLE_CONFIG,
                                    bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Assignment from the consolidated table without continents."""
    return _assignments(spark, tables_dir, "consolidated", window, days_match, days_smoothing, thresholds,
                        bidder_count)


def continent_consolidated_assignments(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                                       days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                                       thresholds: Thresholds = SAMPLE_CONFIG,
                                       bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Assignment from the continent-keyed consolidated table."""
    return _assignments(spark, tables_dir, "continent_consolidated", window, days_match, days_smoothing,
                        thresholds, bidder_count)


def expected_cohort_revenue(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                            strategy: str = "daily", days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                            thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                            eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Expected revenue per date and cohort of one strategy's assignment."""
    s = _study(spark, tables_dir, window).scored(strategy, days_match, days_smoothing, thresholds, bidder_count,
                                                 eval_thresholds)
    return s.select(*rev.REVENUE_COLUMNS)


def daily_strategy_revenue(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           strategy: str = "daily", days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                           thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                           eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Total expected revenue per traffic date of one strategy."""
    s = _study(spark, tables_dir, window).scored(strategy, days_match, days_smoothing, thresholds, bidder_count,
                                                 eval_thresholds)
    return rev.daily_revenue(s)


def _backtest(spark, tables_dir, strategy, prefix, window, days_match, days_smoothing, thresholds, bidder_count,
              eval_thresholds):
    s = _study(spark, tables_dir, window).scored(strategy, days_match, days_smoothing, thresholds, bidder_count,
                                                 eval_thresholds)
    name = prefix if strategy in PERIODS else strategy_name(prefix, days_smoothing, days_match, thresholds)
    return rev.strategy_series(s, name)


def daily_config_revenue_backtest(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                                  days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                                  thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                                  eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Daily revenue series of the eight-level daily-config strategy."""
    return _backtest(spark, tables_dir, "daily", "daily", window, days_match, days_smoothing, thresholds,
                     bidder_count, eval_thresholds)


def consolidated_config_revenue_backtest(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                                         days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                                         thresholds: Thresholds = SAMPLE_CONFIG,
                                         bidder_count: int = SAMPLE_BIDDER_COUNT,
                                         eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Daily revenue series of the consolidated-config strategy."""
    return _backtest(spark, tables_dir, "consolidated", "consolidated", window, days_match, days_smoothing,
                     thresholds, bidder_count, eval_thresholds)


def coarse_daily_revenue_backtest(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                                  days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                                  thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                                  eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Daily revenue series of the continent-and-global baseline."""
    return _backtest(spark, tables_dir, "coarse_daily", "coarse_daily", window, days_match, days_smoothing,
                     thresholds, bidder_count, eval_thresholds)


def _periodic_backtest(period):
    def run(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
            bidder_count: int = SAMPLE_BIDDER_COUNT, eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
        return _backtest(spark, tables_dir, period, period, window, 0, 1, SAMPLE_CONFIG, bidder_count,
                         eval_thresholds)
    run.__doc__ = f"Daily revenue series of the {period}ly baseline: previous {period}'s config, scored daily."
    return run


weekly_baseline_revenue_backtest = _periodic_backtest("week")
monthly_baseline_revenue_backtest = _periodic_backtest("month")
quarterly_baseline_revenue_backtest = _periodic_backtest("quarter")


def assignment_differences(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           days_match: int = SAMPLE_LAG, days_smoothing: int = 7,
                           thresholds: Thresholds = SAMPLE_CONFIG,
                           bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Cohorts whose bidder set differs between the full and the consolidated assignment."""
    study = _study(spark, tables_dir, window)
    full = study.assignments("daily", days_match, days_smoothing, thresholds, bidder_count)
    cons = study.assignments("consolidated", days_match, days_smoothing, thresholds, bidder_count)
    return diff_assignments(full, cons)


def config_churn_revenue_cost(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                              days_match: int = SAMPLE_LAG, days_smoothing: int = 1,
                              thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                              eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Revenue each cohort lost because its assigned config changed from the previous day."""
    study = _study(spark, tables_dir, window)
    args = (days_smoothing, thresholds, bidder_count)
    lags = (days_match, days_match + 1)
    assigned = [study.assignments("daily", lag, *args) for lag in lags]
    return cmp.churn_cost(*assigned, *[study.scored("daily", lag, *args, eval_thresholds) for lag in lags])


def domain_uplift_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                         thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                         eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Which sites gain from daily configs: expected revenue per domain beside the weekly baseline."""
    study = _study(spark, tables_dir, window)
    daily = study.scored("daily", 1, 1, thresholds, bidder_count, eval_thresholds)
    weekly = study.scored("week", 0, 1, thresholds, bidder_count, eval_thresholds)
    return cmp.domain_uplift(mapped_traffic(study.traffic(), study.lookup("continents")), daily, weekly)


def test_group_revenue_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Realised revenue per thousand sessions of each test group against control, per date and overall."""
    src = EventSources(spark, tables_dir)
    scan = (window.first, window.scan_last)
    return cmp.live_group_revenue(src.auctions(*scan), src.wins(*scan), window.first, window.last)


def win_attribution_audit(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Winning bids and their revenue per ingestion date and bidder: counted in the bidder statistics, or lost at which step."""
    study = _study(spark, tables_dir, window)
    raw = study.src.auctions(window.first, window.scan_last)
    return attribution.attribute_wins(
        raw, study.parsed("experiment"), study.wins_window(), study.devices(), study.lookup("rtt_bands"),
        study.lookup("bidder_positions"), study.lookup("mask_statuses"), window.first, window.last,
    )


# -- periodic baselines ----------------------------------------------------------------
def supported_period_cohorts(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                             periods=PERIODS) -> DataFrame:
    """Cohorts of each week, month and quarter with enough experiment sessions."""
    study = _study(spark, tables_dir, window)
    parts = [per.supported_cohorts(study.facts(), study.lookup("continents"), p) for p in periods]
    return _union(parts)


def period_cohort_traffic(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                          periods=PERIODS) -> DataFrame:
    """Traffic sessions per period and cohort at each periodic level."""
    study = _study(spark, tables_dir, window)
    return _union([per.period_traffic(study.traffic(), study.lookup("continents"), p) for p in periods])


def period_bidder_rps(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                      periods=PERIODS) -> DataFrame:
    """Revenue per session of each eligible bidder per period and cohort."""
    study = _study(spark, tables_dir, window)
    return _union([per.period_rps(study.facts(), study.lookup("continents"), p) for p in periods])


def top_period_cohorts(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                       periods=PERIODS) -> DataFrame:
    """The largest supported cohorts of each period and level, up to the level's cap."""
    study = _study(spark, tables_dir, window)
    c = study.lookup("continents")
    return _union([
        per.top_cohorts(per.period_traffic(study.traffic(), c, p), per.supported_cohorts(study.facts(), c, p), p)
        for p in periods
    ])


def _periodic_configs(period):
    def run(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
            bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
        return _study(spark, tables_dir, window).periodic_configs(period, bidder_count)
    run.__doc__ = f"Top-K bidders per {period} for the largest supported cohorts."
    return run


weekly_configs = _periodic_configs("week")
monthly_configs = _periodic_configs("month")
quarterly_configs = _periodic_configs("quarter")


def _periodic_assignments(period):
    def run(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
            bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
        return _study(spark, tables_dir, window).assignments(period, bidder_count=bidder_count)
    run.__doc__ = f"Each day's traffic with the previous {period}'s config in priority order."
    return run


weekly_config_assignments = _periodic_assignments("week")
monthly_config_assignments = _periodic_assignments("month")
quarterly_config_assignments = _periodic_assignments("quarter")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- diagnostics -----------------------------------------------------------------------
def rank_pair_z_scores(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                       days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """z-scores of rps gaps between bidders one to four ranks apart, every level."""
    return diag.rank_pair_z_scores(_study(spark, tables_dir, window).stats(days_smoothing, thresholds))


def z_score_histogram(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                      days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Capped z-scores counted in 100 bins per level, rank gap and rank."""
    return diag.z_score_histogram(rank_pair_z_scores(spark, tables_dir, window, days_smoothing, thresholds))


def z_score_cdf(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Cumulative share of capped z-scores per bin."""
    return diag.z_score_cdf(z_score_histogram(spark, tables_dir, window, days_smoothing, thresholds))


def aligned_z_score_curves(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """z-score curves of all ranks of a gap on a shared x grid, with display order."""
    return diag.aligned_z_score_curves(z_score_cdf(spark, tables_dir, window, days_smoothing, thresholds))


def approx_z_score_quantiles(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                             days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Approximate quantiles of capped z-scores per level, gap and rank."""
    return diag.approx_z_score_quantiles(rank_pair_z_scores(spark, tables_dir, window, days_smoothing, thresholds))


def _all_scopes(stats: DataFrame) -> DataFrame:
    return diag.rank_summary(stats).unionByName(diag.rank_summary(stats, "combined"))


def bidder_rank_summary(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                        days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Per scope (each level, and all combined): count, sessions and mean rps per bidder and rank."""
    return _all_scopes(_study(spark, tables_dir, window).stats(days_smoothing, thresholds))


def bidder_rank_cdf(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                    days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Per scope, metric and bidder: cumulative percentage by rank."""
    return diag.rank_cdf(bidder_rank_summary(spark, tables_dir, window, days_smoothing, thresholds))


def bidder_daily_trend(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                       days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                       country: str | None = "US", device: str | None = "desktop") -> DataFrame:
    """Per level, date and bidder: mean rank, rows, sessions and mean rps (sliced to one country and device)."""
    stats = _study(spark, tables_dir, window).stats(days_smoothing, thresholds)
    return diag.bidder_daily_trend(stats, country, device).select(
        "config_level", "date", "bidder", "rn", "count", "session_count", "rps"
    )


def bidder_continent_trend(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Per level, date, continent and bidder: mean rank, rows, sessions and mean rps."""
    stats = _study(spark, tables_dir, window).stats(days_smoothing, thresholds)
    return diag.bidder_continent_trend(stats).select(
        "config_level", "date", "bidder", "geo_continent", "rn", "count", "session_count", "rps"
    )


def config_churn(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                 days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                 bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Per level, how often a cohort's top-K set changes from one day to the next."""
    strings = _study(spark, tables_dir, window).config_strings(days_smoothing, thresholds, bidder_count)
    return diag.config_churn(strings)


def bidder_win_rates(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Win share and revenue per win of each eligible bidder per level, date and cohort."""
    study = _study(spark, tables_dir, window)
    return level_win_rates(study.facts(), study.lookup("continents"))


def bidder_trend_grid(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                      days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Date-by-bidder grid of mean rank and rps with bidders ordered by their latest value."""
    return diag.bidder_trend_grid(bidder_daily_trend(spark, tables_dir, window, days_smoothing, thresholds))


# -- single bidders ------------------------------------------------------------------
def bidder_removal_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                          days_match: int = SAMPLE_LAG, days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                          bidder_count: int = SAMPLE_BIDDER_COUNT, eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """Expected revenue that the daily strategy would lose if a bidder left and the next-ranked one took its place."""
    study = _study(spark, tables_dir, window)
    assigned = study.assignments("daily", days_match, days_smoothing, thresholds, bidder_count + 1)
    return bidders.bidder_removal(assigned, study.profiles(1, eval_thresholds), bidder_count)


def revenue_forecast_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                            days_match: int = SAMPLE_LAG, eval_thresholds: Thresholds = SAMPLE_EVAL) -> DataFrame:
    """What earlier profiles predict for each bidder, beside the revenue it then earned in experiment sessions."""
    study = _study(spark, tables_dir, window)
    return bidders.revenue_forecast(study.facts(), study.lookup("continents"), study.profiles(1, eval_thresholds), days_match)


def status_override_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           min_ratio: float = 0.5) -> DataFrame:
    """Periods in which a bidder won sessions although masks called it disabled."""
    return bidders.contradicted_masks(_study(spark, tables_dir, window).statuses(), min_ratio)


def fragile_config_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                          thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT) -> DataFrame:
    """Which configs hang on single lucky sessions: top-K bidders with and without every bidder's best session."""
    study = _study(spark, tables_dir, window)
    best = stability.best_sessions(study.statuses(), study.lookup("continents"))
    return stability.fragile_configs(study.stats(1, thresholds), best, bidder_count)


def build_stable_configs(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW, days_smoothing: int = 1,
                         thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                         z_min: float = 2.0) -> DataFrame:
    """Top-K configs that swap a bidder only for one that earns significantly more; stored by parameters and level."""
    return _study(spark, tables_dir, window).stable_configs(days_smoothing, thresholds, bidder_count, z_min)


def config_stability_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                            days_match: int = SAMPLE_LAG, days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                            bidder_count: int = SAMPLE_BIDDER_COUNT, eval_thresholds: Thresholds = SAMPLE_EVAL,
                            z_mins: Sequence[float] = (0.0, 1.0, 2.0)) -> DataFrame:
    """How many config changes are saved, and at what cost, by holding configs until a newcomer is significantly better."""
    if 0 not in z_mins:
        raise ValueError("z_mins must include 0")
    study = _study(spark, tables_dir, window)
    configs = {z: study.stable_configs(days_smoothing, thresholds, bidder_count, z) for z in z_mins}
    profiles, continents = study.profiles(1, eval_thresholds), study.lookup("continents")
    revenues = {z: rev.daily_revenue(rev.expected_revenue(assign_daily(study.traffic(), continents, c, days_match), profiles))
                for z, c in configs.items()}
    return stability.stability_summary(configs, revenues)


def bidder_interaction_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW) -> DataFrame:
    """Whether a bidder earns less when a certain other bidder is called too, which backtests assume it doesn't."""
    study = _study(spark, tables_dir, window)
    return bidders.bidder_interactions(study.statuses(), study.lookup("continents"))
