"""Multi-stage jobs: restartable backfill, the daily increment, backtest grids and reports.

Jobs write their stage tables and reports under a folder passed by the caller
or, by default, under the session's shared checkpoint folder, and return the
result DataFrame read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackrank.operators import comparison as cmp
from stackrank.operators import consolidation as cons
from stackrank.operators import diagnostics as diag
from stackrank.operators import ranking as rk
from stackrank.operators import revenue as rev
from stackrank.operators.hierarchy import COHORT_DIMS, level_moments
from stackrank.plans.params import FactWindow, Thresholds
from stackrank.plans.queries import (
    SAMPLE_BIDDER_COUNT, SAMPLE_CONFIG, SAMPLE_EVAL, SAMPLE_WINDOW, strategy_name,
)
from stackrank.plans.backfill import FACT_COLUMNS, ChunkedSessions, date_chunks
from stackrank.plans.study import StoredFactsStudy, Study
from stackrank.sources.sinks import (
    Workspace, append_table, code_state, export_csv, input_state, side_by_side, tag, try_read,
)
from stackrank.sources.snapshots import DatedTables
from stackrank.sources.tables import TABLE_NAMES

COMMIT_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("chunk_first", T.DateType()),
    T.StructField("chunk_last", T.DateType()),
])


class DailyStore(DatedTables):
    """Stored daily tables (sessions, facts, traffic and derived configs), with a log of a backfill's finished steps."""

    def committed(self, run: str) -> set[tuple[str, dt.date, dt.date]]:
        log = try_read(self.spark, self.path("_commits"), COMMIT_SCHEMA)
        if log is None:
            return set()
        rows = log.where(F.col("run") == run).select("step", "chunk_first", "chunk_last").collect()
        return {(r.step, r.chunk_first, r.chunk_last) for r in rows}

    def commit(self, run: str, step: str, a: dt.date, b: dt.date) -> None:
        row = self.spark.createDataFrame([(run, step, a, b)], COMMIT_SCHEMA)
        append_table(row.coalesce(1), self.path("_commits"))


def _store(spark, tables_dir, store_dir):
    if store_dir:
        return DailyStore(spark, store_dir)
    return DailyStore(spark, Workspace.for_inputs(spark, tables_dir).path("store"))


def backfill_daily_tables(spark: SparkSession, tables_dir: str, last_date: dt.date = SAMPLE_WINDOW.processing_date,
                          days: int = SAMPLE_WINDOW.back_start, chunk_days: int = 5, join_kind: str = "inner",
                          store_dir: str | None = None, chunks_at_once: int = 4) -> DataFrame:
    """Build sessions, facts and traffic for [L - D, L - 1] in restartable chunks.

    Every step below is done and committed chunk by chunk; a restart skips the committed ones.

    1. Parse the auctions that arrived in the chunk.
    2. Build the sessions whose events all arrived in the chunk.  One more step builds those whose
       events arrived in several chunks, so that each session counts once, on its first date, however late its events.
    3. Publish sessions, facts and traffic of the chunk's dates together; also again where another job
       has replaced one of these dates since.
    """
    window = FactWindow(last_date, days, 1)
    store = _store(spark, tables_dir, store_dir)
    run = f"backfill_{window.key}_{chunk_days}_{join_kind}_{input_state(spark, tables_dir, TABLE_NAMES)}_{code_state()}"
    build = ChunkedSessions(spark, tables_dir, window, date_chunks(window.first, window.last, chunk_days),
                            store.path(run), join_kind)
    done = store.committed(run)

    def each_chunk(step: str, work) -> None:
        todo = [(i, a, b) for i, (a, b) in enumerate(build.chunks) if (step, a, b) not in done]
        for (_, a, b), _ in zip(todo, side_by_side([partial(work, i) for i, _, _ in todo], chunks_at_once)):
            store.commit(run, step, a, b)

    def once(step: str, work) -> None:
        if (step, window.first, window.last) not in done:
            work()
            store.commit(run, step, window.first, window.last)

    each_chunk("parse", build.parse)
    if len(build.chunks) > 1:
        once("find across", build.find_across)
        once("build across", build.sessions_across)
    each_chunk("build", build.sessions_within)
    current = store.publications(f"facts_{join_kind}")

    def is_current(a: dt.date, b: dt.date) -> bool:
        numbers = {number for day, (number, _) in current.items() if a <= day <= b}
        return len(numbers) == 1 and (f"publish {numbers.pop()}", a, b) in done

    todo = [(a, b) for a, b in build.chunks if not is_current(a, b)]
    publish = [lambda a=a, b=b: store.publish(build.daily_tables(a, b), a, b) for a, b in todo]
    for (a, b), number in zip(todo, side_by_side(publish, chunks_at_once)):
        store.commit(run, f"publish {number}", a, b)
    return store.read(f"facts_{join_kind}", fact_schema(), window.first, window.last)


def fact_schema() -> T.StructType:
    return T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("bidder", T.StringType()),
        T.StructField("status", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in ("country_code", "domain", "device_category", "rtt_category")],
        T.StructField("session_count", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("revenue_sq", T.DoubleType()),
        T.StructField("wins", T.LongType()),
    ])


def _recent_moments(store: DailyStore, name: str, day: Study, d: dt.date, days_smoothing: int) -> DataFrame:
    """The last N moments of each series up to date d, whose own facts ``day`` has.

    Continues from those stored with the last earlier date that has facts.  Where they are missing, or
    older than the facts of any date up to theirs, they are gathered from all stored facts before d.
    """
    facts = {date: number for date, (number, _) in store.publications("facts_inner").items() if date < d}
    stored = {date: number for date, (number, version) in store.publications(name).items() if date < d and version}
    base = max(stored, default=None)
    if base and max(facts) <= base and max(facts.values()) <= stored[base]:
        schema = rk.recent_moments(day.moments(), days_smoothing).withColumn("date", F.lit(d)).schema
        before = store.read(name, schema, base, base)
    else:
        history = store.read("facts_inner", fact_schema(), last=d - dt.timedelta(days=1))
        before = rk.recent_moments(level_moments(history, day.lookup("continents")), days_smoothing)
    return rk.extend_recent_moments(before, day.moments(), days_smoothing).withColumn("date", F.lit(d))


def daily_increment_update(spark: SparkSession, tables_dir: str,
                           processing_date: dt.date = SAMPLE_WINDOW.processing_date,
                           days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG,
                           bidder_count: int = SAMPLE_BIDDER_COUNT, store_dir: str | None = None) -> DataFrame:
    """Ingest day P - 1 into the stored daily tables, then publish that day's configs.

    Reads raw partitions P - 1 and P only.  Every output of date d = P - 1 --
    sessions, facts, traffic, and the stats, profiles, configs and consolidated
    configs learned from the stored facts with day d replaced -- is written
    beside the stored ones and becomes current with one final write.  A run
    stopped before that changes nothing, and rerunning the same P gives the same
    tables.  Learned tables are kept apart by N, K and thresholds.

    Smoothing over N > 1 rows continues from the last N moments of each series,
    stored with the day before, so a day costs the same however long the history.
    """
    d = processing_date - dt.timedelta(days=1)
    window = FactWindow(processing_date, 1, 1)
    store = _store(spark, tables_dir, store_dir)
    stage = store.path(f"_increment/{window.key}/{uuid.uuid4().hex}")  # never what an earlier call staged
    day = Study(spark, tables_dir, window, work_dir=stage)
    sessions, day_facts, traffic = day.sessions(), day.facts().select(*FACT_COLUMNS), day.traffic()

    published = store.publications("facts_inner")
    earliest = min((date for date, (_, version) in published.items() if version and date != d), default=None)
    earliest = F.least(F.lit(earliest).cast("date"), day_facts.agg(F.min("date")).scalar())
    learn = StoredFactsStudy(spark, tables_dir, window, day_facts, work_dir=f"{stage}/learn")
    parameters = f"N{days_smoothing}_{thresholds.key}_K{bidder_count}"
    key = f"{window.key}_{parameters}"
    recent = {}
    if days_smoothing > 1:
        name = f"recent_moments/N{days_smoothing}_{input_state(spark, tables_dir, ('continents',))}_{code_state()}"
        recent[name] = learn.ws.materialize("recent_moments", key, lambda: _recent_moments(store, name, learn, d, days_smoothing))

    def day_stats():
        smoothed = rk.smoothed_day(recent[name], d) if recent else learn.moments()
        return rk.bidder_stats(smoothed, earliest, d, days_smoothing, thresholds.min_one, thresholds.min_all)

    stats = learn.ws.materialize("stats", key, day_stats, ["config_level"])
    profiles = learn.ws.materialize("profiles", key, lambda: rk.bidder_profiles(stats), ["config_level"])
    configs = learn.ws.materialize("configs", key, lambda: rk.top_k_configs(stats, bidder_count), ["config_level"])
    strings = learn.ws.materialize("config_strings", key, lambda: rk.config_strings(stats, bidder_count),
                                   ["config_level"])
    consolidated = learn.ws.materialize(
        "consolidated", key, lambda: cons.consolidate_configs(strings, learn.lookup("continents")), ["config_level"]
    )

    learned = {"stats": stats, "profiles": profiles, "configs": configs, "consolidated": consolidated}
    store.publish({"sessions_inner": sessions, "facts_inner": day_facts, "traffic": traffic}
                  | {f"{table}/{parameters}": df for table, df in learned.items()} | recent, d, d)
    return store.read(f"consolidated/{parameters}", consolidated.schema, d, d)


# -- backtests ------------------------------------------------------------------------
def _series(study: Study, strategy: str, prefix: str, n: int, lag: int, th: Thresholds, k: int,
            ev: Thresholds) -> DataFrame:
    scored = study.scored(strategy, lag, n, th, k, ev)
    name = prefix if strategy in ("week", "month", "quarter") else strategy_name(prefix, n, lag, th)
    return rev.strategy_series(scored, name)


def _grid_cohorts(study: Study, bidder_count: int, config_pairs: Sequence[Thresholds], smoothing: Sequence[int],
                  lags: Sequence[int], ev: Thresholds, with_coarse: bool) -> tuple[list[str], DataFrame, DataFrame]:
    """Names of all strategies of the grid, and their assigned and scored cohorts with a column ``strategy``.

    Strategies are independent of each other but for the tables they share, so they are built side by side.
    """
    names, assigned, scored = [], [], []
    kinds = ("daily", "consolidated", "coarse_daily") if with_coarse else ("daily", "consolidated")
    week = partial(study.scored, "week", 0, 1, config_pairs[0], bidder_count, ev)
    list(side_by_side([*[partial(study.scored_lags, kind, lags, n, th, bidder_count, ev)
                         for th in config_pairs for n in smoothing for kind in kinds], week]))

    def add(strategy, assignments: DataFrame, revenue: DataFrame) -> None:
        assigned.append(assignments.select(strategy, "date", *COHORT_DIMS, "session_count", "bidders"))
        scored.append(revenue.select(strategy, "date", *COHORT_DIMS, "revenue"))

    for th in config_pairs:
        for n in smoothing:
            for kind in kinds:
                name = F.concat_ws("_", F.lit(kind), F.lit(n), F.col("days_match"), F.lit(th.min_all), F.lit(th.min_one))
                add(name.alias("strategy"), study.assigned_lags(kind, lags, n, th, bidder_count),
                    study.scored_lags(kind, lags, n, th, bidder_count, ev))
                names.extend(strategy_name(kind, n, lag, th) for lag in lags)
    add(F.lit("week").alias("strategy"), study.assignments("week", bidder_count=bidder_count), week())
    return [*names, "week"], reduce(DataFrame.unionByName, assigned), reduce(DataFrame.unionByName, scored)


def strategy_backtest_grid(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           bidder_counts: Sequence[int] = (SAMPLE_BIDDER_COUNT,),
                           config_pairs: Sequence[Thresholds] = (SAMPLE_CONFIG,),
                           smoothing: Sequence[int] = (1, 7), lags: Sequence[int] = (0, 1, 2, 7),
                           eval_pairs: Sequence[Thresholds] | None = None, with_coarse: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Backtest every strategy over the grid; uplift per evaluation pair, bidder count and strategy.

    Configs are built once per (K, thresholds, N) and shared by all lags.
    Writes the aligned revenue table per K and the uplift table (one column
    per K) as CSV.
    """
    study = Study(spark, tables_dir, window)
    out = out_dir or study.ws.path("reports/backtest_grid")
    evals = list(eval_pairs) if eval_pairs is not None else list(config_pairs)
    grid_key = tag(
        study.wkey, "K", *bidder_counts, "th", *[p.key for p in config_pairs], "N", *smoothing, "lag", *lags,
        "ev", *[p.key for p in evals], "coarse" if with_coarse else "",
    )
    results = []
    for ev in evals:
        for k in bidder_counts:
            names, _, scored = _grid_cohorts(study, k, config_pairs, smoothing, lags, ev, with_coarse)
            union = rev.daily_revenue(scored, ["strategy"])
            part = f"eval{ev.key}_K{k}"
            stored = study.ws.materialize("grid_series", f"{grid_key}_{part}", lambda u=union: u, ["strategy"])
            table = rev.revenue_table(stored, names)
            export_csv(rev.revenue_wide(stored, names).orderBy("date"), f"{out}/revenue_{part}")
            base_pair = ev if ev in config_pairs else config_pairs[0]
            baseline = strategy_name("daily", 1, 1, base_pair)
            up = rev.strategy_uplift(table, baseline)
            results.append(up.select(
                F.lit(ev.min_all).cast("bigint").alias("eval_min_all"),
                F.lit(ev.min_one).cast("bigint").alias("eval_min_one"),
                F.lit(k).cast("int").alias("bidder_count"),
                "strategy", "total", "uplift_pct",
            ))
    grid = results[0]
    for r in results[1:]:
        grid = grid.unionByName(r)
    stored = study.ws.materialize("grid_uplift", grid_key, lambda: grid)
    wide = stored.groupBy("eval_min_all", "eval_min_one", "strategy").pivot(
        "bidder_count", list(bidder_counts)).agg(F.first("uplift_pct"))
    export_csv(wide, f"{out}/uplift")
    return stored


def lag_sensitivity_report(spark: SparkSession, tables_dir: str, lags: Sequence[int] = (0, 1, 2, 7), **grid) -> DataFrame:
    """How much revenue the daily strategy gains or loses as its configs get older, relative to lag 0.

    ``grid`` holds further parameters of ``strategy_backtest_grid``.
    """
    if 0 not in lags:
        raise ValueError("the lags must include 0")
    return cmp.lag_sensitivity(strategy_backtest_grid(spark, tables_dir, lags=lags, **grid))


def strategy_coverage_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                             bidder_counts: Sequence[int] = (SAMPLE_BIDDER_COUNT,),
                             config_pairs: Sequence[Thresholds] = (SAMPLE_CONFIG,),
                             smoothing: Sequence[int] = (1, 7), lags: Sequence[int] = (0, 1, 2, 7),
                             eval_pairs: Sequence[Thresholds] | None = None, with_coarse: bool = False) -> DataFrame:
    """How much traffic each strategy of the backtest grid leaves without a config or a revenue estimate, per date."""
    study = Study(spark, tables_dir, window)
    parts = []
    for ev in eval_pairs if eval_pairs is not None else config_pairs:
        for k in bidder_counts:
            names, assigned, scored = _grid_cohorts(study, k, config_pairs, smoothing, lags, ev, with_coarse)
            coverage = cmp.strategy_coverage(study.traffic(), study.lookup("continents"), assigned, scored, names)
            parts.append(coverage.select(
                F.lit(ev.min_all).cast("bigint").alias("eval_min_all"),
                F.lit(ev.min_one).cast("bigint").alias("eval_min_one"),
                F.lit(k).cast("int").alias("bidder_count"), "*",
            ))
    return reduce(DataFrame.unionByName, parts)


def _default_series(study: Study, k: int, th: Thresholds, ev: Thresholds, lag: int = 1):
    specs = [("daily", "daily"), ("consolidated", "consolidated"), ("coarse_daily", "coarse_daily")]
    series, names = [], []
    for strategy, prefix in specs:
        series.append(_series(study, strategy, prefix, 1, lag, th, k, ev))
        names.append(strategy_name(prefix, 1, lag, th))
    for period in ("week", "month", "quarter"):
        series.append(_series(study, period, period, 1, 0, th, k, ev))
        names.append(period)
    union = series[0]
    for s in series[1:]:
        union = union.unionByName(s)
    return union, names


def strategy_revenue_table(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                           bidder_count: int = SAMPLE_BIDDER_COUNT, thresholds: Thresholds = SAMPLE_CONFIG,
                           eval_thresholds: Thresholds = SAMPLE_EVAL, out_dir: str | None = None) -> DataFrame:
    """Daily revenue of the daily, consolidated, coarse and periodic strategies on the union of dates."""
    study = Study(spark, tables_dir, window)
    union, names = _default_series(study, bidder_count, thresholds, eval_thresholds)
    table = rev.revenue_table(union, names)
    out = out_dir or study.ws.path("reports/strategy_revenue")
    export_csv(rev.revenue_wide(union, names).orderBy("date"), out)
    return table


def strategy_uplift(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                    bidder_count: int = SAMPLE_BIDDER_COUNT, thresholds: Thresholds = SAMPLE_CONFIG,
                    eval_thresholds: Thresholds = SAMPLE_EVAL, baseline: str | None = None) -> DataFrame:
    """Totals over commonly covered dates and uplift over the daily N = 1, lag 1 strategy."""
    study = Study(spark, tables_dir, window)
    union, names = _default_series(study, bidder_count, thresholds, eval_thresholds)
    base = baseline or strategy_name("daily", 1, 1, thresholds)
    return rev.strategy_uplift(rev.revenue_table(union, names), base)


# -- diagnostic reports ------------------------------------------------------------------
REPORT_LEVELS = (2, 3, 4, 5, 6, 7)


def z_score_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                   pairs: Sequence[Thresholds] = (SAMPLE_EVAL, SAMPLE_CONFIG), smoothing: Sequence[int] = (1, 7),
                   levels: Sequence[int] = REPORT_LEVELS, out_dir: str | None = None) -> DataFrame:
    """Aligned z-score curves for each threshold pair and smoothing length; also writes the cohort counts."""
    study = Study(spark, tables_dir, window)
    out = out_dir or study.ws.path("reports/z_scores")

    def curves(th: Thresholds, n: int) -> DataFrame:
        stats = study.stats(n, th).where(F.col("config_level").isin(list(levels)))
        aligned = diag.aligned_z_score_curves(diag.z_score_cdf(diag.z_score_histogram(diag.rank_pair_z_scores(stats))))
        tagged = aligned.select(
            F.lit(th.min_all).cast("bigint").alias("min_all"),
            F.lit(th.min_one).cast("bigint").alias("min_one"),
            F.lit(n).cast("int").alias("days_smoothing"),
            "config_level", "rn_1_2", "x", "rn_1", "cdf", "series_rank",
        )
        return study.ws.materialize("z_curves", f"{study.wkey}_N{n}_{th.key}_L{tag(*levels)}", lambda: tagged)

    parts = list(side_by_side([partial(curves, th, n) for th in pairs for n in smoothing]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    cohort_count_report(spark, tables_dir, window, pairs, smoothing, levels, out_dir=f"{out}/cohort_counts")
    return report


def cohort_count_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                        pairs: Sequence[Thresholds] = (SAMPLE_EVAL, SAMPLE_CONFIG), smoothing: Sequence[int] = (1, 7),
                        levels: Sequence[int] = REPORT_LEVELS, bidder_count: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """Mean cohorts per day per level, before and after consolidation; also written as CSV."""
    study = Study(spark, tables_dir, window)
    level_df = spark.createDataFrame([(lv,) for lv in levels], "config_level int")

    def per_day_mean(df: DataFrame, name: str) -> DataFrame:
        daily = df.where(F.col("config_level").isin(list(levels))).groupBy("config_level", "date").agg(
            F.count(F.lit(1)).alias("_n"))
        return daily.groupBy("config_level").agg(F.avg("_n").alias(name))

    list(side_by_side([partial(build, n, th, *k) for th in pairs for n in smoothing
                       for build, k in ((study.profiles, ()), (study.consolidated, (bidder_count,)))]))
    parts = []
    for th in pairs:
        for n in smoothing:
            before = per_day_mean(study.profiles(n, th), "cohort_count")
            after = per_day_mean(study.consolidated(n, th, bidder_count), "cohort_count_consolidated")
            row = level_df.join(before, "config_level", "left").join(after, "config_level", "left")
            parts.append(row.select(
                F.lit(th.min_all).cast("bigint").alias("min_all"),
                F.lit(th.min_one).cast("bigint").alias("min_one"),
                F.lit(n).cast("int").alias("days_smoothing"),
                "config_level", "cohort_count", "cohort_count_consolidated",
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    key = tag(study.wkey, *[p.key for p in pairs], "N", *smoothing, "L", *levels, "K", bidder_count)
    stored = study.ws.materialize("cohort_counts", key, lambda: out)
    export_csv(stored.orderBy("min_all", "min_one", "days_smoothing", "config_level"),
               out_dir or study.ws.path(f"reports/cohort_counts/{key}"))
    return stored


def rank_stability_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW,
                          days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG) -> DataFrame:
    """Rank distribution curves of every level and of all levels combined (read via the dashboard table)."""
    study = Study(spark, tables_dir, window)
    per_level = diag.rank_summary(study.stats(days_smoothing, thresholds))
    combined = diag.rank_summary(study.dashboard(days_smoothing, thresholds), "combined")
    return diag.rank_cdf(per_level.unionByName(combined))
