"""The pipeline over one folder of event tables and one fact window.

``Study`` wires the operators into stages and materialises the stages other
jobs build on (sessions, facts, traffic, stats, profiles, configs) as
parameter-keyed Parquet tables in a workspace.  Later stages read those tables
back, which cuts lineage, lets a lost executor recompute from stored data, and
lets several reports share one build of the same parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.operators import assignment as asg
from stackrank.operators import consolidation as cons
from stackrank.operators import periodic as per
from stackrank.operators import ranking as rk
from stackrank.operators import revenue as rev
from stackrank.operators import sessions as ses
from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS, level_moments
from stackrank.operators.reach import daily_reach_sketches
from stackrank.operators.stability import stable_configs
from stackrank.functions.domains import host_domains
from stackrank.plans.params import CONFIG_THRESHOLDS, DEFAULT_BIDDER_COUNT, EVAL_THRESHOLDS, FactWindow, Thresholds
from stackrank.sources.sinks import Workspace, input_state
from stackrank.sources.tables import TABLE_NAMES, EventSources

_WORKSPACES: dict[str, Workspace] = {}


def _levels_key(levels: Mapping[int, Sequence[str]]) -> str:
    return "L" + "".join(str(k) for k in sorted(levels))


class Study:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        window: FactWindow,
        work_dir: str | None = None,
        join_kind: str = "inner",
    ):
        self.spark = spark
        self.src = EventSources(spark, tables_dir)
        state = input_state(spark, tables_dir, TABLE_NAMES)
        ws = Workspace.for_inputs(spark, tables_dir, work_dir, state)
        self.ws = _WORKSPACES.setdefault(f"{ws.root} {state}", ws)
        self.window = window
        self.join_kind = join_kind

    # -- raw stages -------------------------------------------------------
    @property
    def wkey(self) -> str:
        return f"{self.window.key}_{self.join_kind}"

    def lookup(self, name: str) -> DataFrame:
        return self.src.lookup(name)

    def hits_window(self) -> DataFrame:
        return self.src.page_hits(self.window.first, self.window.scan_last)

    def wins_window(self) -> DataFrame:
        return self.src.wins(self.window.first, self.window.scan_last)

    def host_domains(self) -> DataFrame:
        """Registered domain of every host in the window (small: one row per host)."""
        w = self.window
        return self.ws.materialize(
            "host_domains", w.key,
            lambda: host_domains(ses.auction_hosts(self.src.auctions(w.first, w.scan_last)),
                                 self.lookup("domain_suffixes")),
        )

    def parsed_rows(self) -> DataFrame:
        """Window auctions qualifying for either mode, with their flags (stored once per window)."""
        w = self.window
        return self.ws.materialize(
            "parsed_auctions", w.key,
            lambda: ses.parse_auction_rows(self.src.auctions(w.first, w.scan_last), self.lookup("domain_suffixes"),
                                           self.host_domains()),
        )

    def devices(self) -> DataFrame:
        return ses.session_devices(self.hits_window(), self.lookup("device_rules"))

    def parsed(self, mode: str) -> DataFrame:
        return ses.select_mode(self.parsed_rows(), mode)

    def cohorts(self, mode: str) -> DataFrame:
        return ses.auction_cohorts(self.parsed(mode), self.devices(), self.lookup("rtt_bands"))

    def pairs(self) -> DataFrame:
        return ses.experiment_pairs(self.parsed("experiment"), self.wins_window(), self.devices(),
                                    self.lookup("rtt_bands"), self.join_kind)

    # -- daily tables -----------------------------------------------------
    def sessions(self) -> DataFrame:
        w = self.window
        return self.ws.materialize(
            "sessions", self.wkey,
            lambda: ses.session_revenue(self.parsed("experiment"), self.wins_window(), self.devices(),
                                        self.lookup("rtt_bands"), w.first, w.last, self.join_kind),
            ["date"],
        )

    def statuses(self) -> DataFrame:
        return ses.session_bidder_statuses(
            self.sessions(), self.lookup("bidder_positions"), self.lookup("mask_statuses")
        )

    def facts(self) -> DataFrame:
        return self.ws.materialize("facts", self.wkey, lambda: ses.bidder_day_facts(self.statuses()), ["date"])

    def traffic(self) -> DataFrame:
        w = self.window
        return self.ws.materialize(
            "traffic", self.window.key,
            lambda: ses.count_traffic(self.traffic_sessions()), ["date"],
        )

    def traffic_sessions(self) -> DataFrame:
        w = self.window
        return ses.traffic_sessions_from_parsed(self.parsed("traffic"), self.devices(), self.lookup("rtt_bands"),
                                                w.first, w.last)

    def reach_sketches(self) -> DataFrame:
        """Stored summaries of the session ids of each date and cohort."""
        return self.ws.materialize(
            "reach_sketches", self.window.key,
            lambda: daily_reach_sketches(self.traffic_sessions(), self.lookup("continents")), ["date"],
        )

    # -- config learning ----------------------------------------------------
    def moments(self, levels: Mapping[int, Sequence[str]] = DAILY_LEVELS) -> DataFrame:
        return level_moments(self.facts(), self.lookup("continents"), levels)

    def stored_moments(self, levels: Mapping[int, Sequence[str]] = DAILY_LEVELS) -> DataFrame:
        """The moments, rolled up once for all thresholds and smoothing lengths."""
        return self.ws.materialize("moments", f"{self.wkey}_{_levels_key(levels)}", lambda: self.moments(levels))

    def smoothed(self, days_smoothing: int, levels=DAILY_LEVELS) -> DataFrame:
        return rk.smooth_moments(self.stored_moments(levels), days_smoothing)

    def stats(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS,
              levels: Mapping[int, Sequence[str]] = DAILY_LEVELS) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}_{_levels_key(levels)}"

        def build():
            earliest = self.facts().agg(F.min("date")).scalar()
            return rk.bidder_stats(
                self.smoothed(days_smoothing, levels), earliest, self.window.last,
                days_smoothing, thresholds.min_one, thresholds.min_all,
            )

        return self.ws.materialize("stats", key, build, ["config_level"])

    def profiles(self, days_smoothing: int = 1, thresholds: Thresholds = EVAL_THRESHOLDS) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}"
        return self.ws.materialize(
            "profiles", key, lambda: rk.bidder_profiles(self.stats(days_smoothing, thresholds)), ["config_level"]
        )

    def configs(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS,
                bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}_K{bidder_count}"
        return self.ws.materialize(
            "configs", key,
            lambda: rk.top_k_configs(self.stats(days_smoothing, thresholds), bidder_count), ["config_level"],
        )

    def stable_configs(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS,
                       bidder_count: int = DEFAULT_BIDDER_COUNT, z_min: float = 2.0) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}_K{bidder_count}_z{float(z_min)}"
        return self.ws.materialize(
            "stable_configs", key,
            lambda: stable_configs(self.stats(days_smoothing, thresholds), bidder_count, z_min), ["config_level"],
        )

    def config_strings(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS,
                       bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}_K{bidder_count}"
        return self.ws.materialize(
            "config_strings", key,
            lambda: rk.config_strings(self.stats(days_smoothing, thresholds), bidder_count), ["config_level"],
        )

    def dashboard(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}"
        return self.ws.materialize(
            "dashboard", key, lambda: rk.dashboard_stats(self.stats(days_smoothing, thresholds)), ["config_level"]
        )

    def consolidated(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS,
                     bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}_K{bidder_count}"
        return self.ws.materialize(
            "consolidated", key,
            lambda: cons.consolidate_configs(
                self.config_strings(days_smoothing, thresholds, bidder_count), self.lookup("continents")
            ),
            ["config_level"],
        )

    def continent_consolidated(self, days_smoothing: int = 1, thresholds: Thresholds = CONFIG_THRESHOLDS,
                               bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        key = f"{self.wkey}_N{days_smoothing}_{thresholds.key}_K{bidder_count}"
        return self.ws.materialize(
            "continent_consolidated", key,
            lambda: cons.consolidate_by_continent(self.config_strings(days_smoothing, thresholds, bidder_count)),
            ["config_level"],
        )

    # -- assignment and scoring ----------------------------------------------
    def assignments(self, strategy: str, days_match: int = 1, days_smoothing: int = 1,
                    thresholds: Thresholds = CONFIG_THRESHOLDS, bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        """Assignment table of one strategy: daily, coarse_daily, consolidated, continent_consolidated,
        week, month or quarter."""
        args = (days_smoothing, thresholds, bidder_count)
        if strategy in per.PERIOD_CAPS:
            key = f"{self.wkey}_{strategy}_K{bidder_count}"
        elif strategy in ("daily", "coarse_daily", "consolidated", "continent_consolidated"):
            key = f"{self.wkey}_{strategy}_N{days_smoothing}_{thresholds.key}_K{bidder_count}_lag{days_match}"
        else:
            raise ValueError(f"unknown strategy {strategy!r}")

        def build():
            traffic, continents = self.traffic(), self.lookup("continents")
            if strategy in per.PERIOD_CAPS:
                return asg.assign_periodic(traffic, continents, self.periodic_configs(strategy, bidder_count), strategy)
            if strategy == "daily":
                return asg.assign_daily(traffic, continents, self.configs(*args), days_match)
            if strategy == "coarse_daily":
                return asg.assign_coarse(traffic, continents, self.configs(*args), days_match)
            if strategy == "consolidated":
                return asg.assign_consolidated(traffic, continents, self.consolidated(*args), days_match)
            return asg.assign_consolidated_by_continent(
                traffic, continents, self.continent_consolidated(*args), days_match
            )

        return self.ws.materialize("assignments", key, build)

    def scored(self, strategy: str, days_match: int = 1, days_smoothing: int = 1,
               thresholds: Thresholds = CONFIG_THRESHOLDS, bidder_count: int = DEFAULT_BIDDER_COUNT,
               eval_thresholds: Thresholds = EVAL_THRESHOLDS) -> DataFrame:
        key = (f"{self.wkey}_{strategy}_N{days_smoothing}_{thresholds.key}_K{bidder_count}_lag{days_match}"
               f"_eval{eval_thresholds.key}")
        return self.ws.materialize(
            "cohort_revenue", key,
            lambda: rev.expected_revenue(
                self.assignments(strategy, days_match, days_smoothing, thresholds, bidder_count),
                self.profiles(1, eval_thresholds),
            ),
        )

    def assigned_lags(self, strategy: str, lags: Sequence[int], days_smoothing: int = 1,
                      thresholds: Thresholds = CONFIG_THRESHOLDS, bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        """Whole assignment table of a daily strategy for several lags, with the rows that have no config.

        Stored partitioned by ``days_match``.
        """
        lag_key = "-".join(str(x) for x in lags)
        key = f"{self.wkey}_{strategy}_N{days_smoothing}_{thresholds.key}_K{bidder_count}_lags{lag_key}"

        def build():
            args = (days_smoothing, thresholds, bidder_count)
            rows = asg.with_lags(asg.mapped_traffic(self.traffic(), self.lookup("continents")), lags)
            if strategy == "daily":
                assigned = asg.lookup_daily(rows, self.configs(*args))
            elif strategy == "coarse_daily":
                assigned = asg.lookup_daily(rows, self.configs(*args), order=(1, 0))
            elif strategy == "consolidated":
                assigned = asg.lookup_consolidated(rows, self.consolidated(*args))
            else:
                raise ValueError(f"unknown daily strategy {strategy!r}")
            return assigned.select("days_match", *asg.ASSIGNMENT_COLUMNS)

        return self.ws.materialize("assignments_lags", key, build, ["days_match"])

    def profiled_traffic(self, eval_thresholds: Thresholds = EVAL_THRESHOLDS) -> DataFrame:
        """Traffic cohorts with the profile of their own date, shared by all strategies of an evaluation pair."""

        def build():
            rows = asg.mapped_traffic(self.traffic(), self.lookup("continents")).select("date", *COHORT_DIMS)
            return rev.attach_profiles(rows, self.profiles(1, eval_thresholds)).where(F.col("bidder_rps").isNotNull())

        return self.ws.materialize("profiled_traffic", f"{self.wkey}_{eval_thresholds.key}", build)

    def scored_lags(self, strategy: str, lags: Sequence[int], days_smoothing: int = 1,
                    thresholds: Thresholds = CONFIG_THRESHOLDS, bidder_count: int = DEFAULT_BIDDER_COUNT,
                    eval_thresholds: Thresholds = EVAL_THRESHOLDS) -> DataFrame:
        """Cohort revenue of a daily strategy for several lags, from its stored assignments."""
        lag_key = "-".join(str(x) for x in lags)
        key = (f"{self.wkey}_{strategy}_N{days_smoothing}_{thresholds.key}_K{bidder_count}_lags{lag_key}"
               f"_eval{eval_thresholds.key}")
        carry = ("days_match", "date_config", "config_level", "bidders", "session_count")

        def build():
            assigned = self.assigned_lags(strategy, lags, days_smoothing, thresholds, bidder_count)
            with_config = assigned.where(F.col("bidders").isNotNull())
            return rev.score_rows(rev.with_profiles(with_config, self.profiled_traffic(eval_thresholds)), carry)

        return self.ws.materialize("cohort_revenue_lags", key, build, ["days_match"])

    # -- periodic baselines ----------------------------------------------------
    def periodic_configs(self, period: str, bidder_count: int = DEFAULT_BIDDER_COUNT) -> DataFrame:
        key = f"{self.wkey}_{period}_K{bidder_count}"

        def build():
            continents = self.lookup("continents")
            top = per.top_cohorts(
                per.period_traffic(self.traffic(), continents, period),
                per.supported_cohorts(self.facts(), continents, period),
                period,
            )
            return per.periodic_configs(per.period_rps(self.facts(), continents, period), top, period, bidder_count)

        return self.ws.materialize("periodic_configs", key, build, ["config_level"])


class StoredFactsStudy(Study):
    """A study that learns configs from an already stored fact table."""

    def __init__(self, spark, tables_dir, window, stored_facts: DataFrame, work_dir=None):
        super().__init__(spark, tables_dir, window, work_dir=work_dir)
        self._facts = stored_facts

    def facts(self) -> DataFrame:
        return self._facts
