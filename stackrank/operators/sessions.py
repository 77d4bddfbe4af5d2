"""From raw auctions, wins and page views to sessions, bidder-day facts and traffic.

All steps are declarative DataFrame plans: tag parsing is a projection over
higher-order array functions, device and round-trip-time classes are joins
against size-checked lookups, and each reduction is a ``groupBy`` whose partial
aggregation runs before the shuffle.  The status mask multiplies rows by its
length, so the fact aggregation sits directly on top of the expansion.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackrank.functions.classify import UNKNOWN, classify_devices, classify_rtt, parse_rtt
from stackrank.functions.dates import event_date, event_ts
from stackrank.functions.domains import host_domains, url_host
from stackrank.functions.stats import cpm_revenue
from stackrank.functions.tags import CONTROL_KEYS, MODE_KEYS, has_required_tags, prefix_count, tag_value

COHORT = ("country_code", "domain", "device_category", "rtt_category")
FACT_KEYS = ("date", "bidder", "status", "country_code", "domain", "device_category", "rtt_category")
SESSION_KEYS = (
    "country_code",
    "domain",
    "fs_clientservermask",
    "fs_session_id",
    "winning_bidder",
    "rtt_category",
    "device_category",
)

# Test groups counted as traffic, and the group holding the bidder experiment.
TRAFFIC_GROUPS = ("experiment", "optimised")
EXPERIMENT_GROUP = "experiment"

# Date ranges in which a ``disabled`` bidder is treated as ``client``:
# (first date, last date or None for open-ended, bidders).
STATUS_OVERRIDES = (
    (dt.date(2024, 8, 28), dt.date(2024, 9, 23), ("ix", "rise", "appnexus", "rubicon", "triplelift", "pubmatic")),
    (
        dt.date(2024, 9, 24),
        dt.date(2024, 10, 7),
        (
            "ix", "rise", "appnexus", "rubicon", "triplelift", "pubmatic",
            "yieldmo", "sharethrough", "criteo", "medianet", "openx", "gumgum", "yahoo", "yahoossp",
        ),
    ),
    (
        dt.date(2024, 10, 8),
        None,
        ("pubmatic", "sharethrough", "criteo", "ix", "rise", "openx", "rubicon", "triplelift", "yieldmo"),
    ),
)


def auction_tags(auctions: DataFrame) -> DataFrame:
    """Every raw auction row with its five control-tag values and qualifying-prefix count."""
    return auctions.select(
        "server_time",
        "partition_date",
        *[tag_value("kvps", k).alias(k) for k in CONTROL_KEYS],
        prefix_count("kvps", CONTROL_KEYS).alias("prefix_count"),
    )


def registered_domains(auctions: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Each distinct non-NULL page URL with its host and registered domain."""
    urls = auctions.select("page_url").where(F.col("page_url").isNotNull()).distinct()
    with_host = urls.withColumn("host", url_host("page_url"))
    domains = host_domains(with_host, suffixes)
    return with_host.join(domains, "host", "left").select("page_url", "host", "domain")


def session_devices(page_hits: DataFrame, device_rules: DataFrame) -> DataFrame:
    """Per session: the minimum device class and os (independently) and their device category."""
    per_session = (
        page_hits.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("device_class").alias("device_class"), F.min("os").alias("os"))
    )
    return classify_devices(per_session, device_rules).select("session_id", "device_class", "os", "device_category")


def auction_hosts(auctions: DataFrame) -> DataFrame:
    """The page host of each auction row (one column, ``host``)."""
    return auctions.select(url_host("page_url").alias("host"))


def parse_auction_rows(auctions: DataFrame, suffixes: DataFrame, domains: DataFrame | None = None) -> DataFrame:
    """Auctions qualifying as experiment or traffic rows, with both qualification flags.

    ``domains`` is a (host, domain) map; when omitted it is derived from the
    same rows.  Keeps ``partition_date`` so staged copies can be tracked by
    ingestion date.
    """
    rows = auctions.select(
        event_ts("server_time").alias("ts"),
        event_date("server_time").alias("date"),
        "placement_id",
        F.col("iso").alias("country_code"),
        url_host("page_url").alias("host"),
        *[tag_value("kvps", k).alias(k) for k in CONTROL_KEYS],
        has_required_tags("kvps", MODE_KEYS["experiment"]).alias("is_experiment"),
        has_required_tags("kvps", MODE_KEYS["traffic"]).alias("is_traffic"),
        "partition_date",
    ).where(F.col("is_experiment") | F.col("is_traffic"))
    if domains is None:
        domains = host_domains(rows, suffixes)
    return rows.join(domains, "host", "left").select(
        "ts", "date", "placement_id", "country_code", "domain", *CONTROL_KEYS,
        "is_experiment", "is_traffic", "partition_date",
    )


def select_mode(parsed_rows: DataFrame, mode: str) -> DataFrame:
    """The parsed rows of one mode (``experiment`` or ``traffic``)."""
    flag = {"experiment": "is_experiment", "traffic": "is_traffic"}[mode]
    return parsed_rows.where(F.col(flag)).select(
        "ts", "date", "placement_id", "country_code", "domain", *CONTROL_KEYS
    )


def parsed_auctions(auctions: DataFrame, suffixes: DataFrame, mode: str) -> DataFrame:
    """Auctions carrying the mode's required tags, projected to time, place, country, domain and tags."""
    return select_mode(parse_auction_rows(auctions, suffixes), mode)


def with_device_and_rtt(rows: DataFrame, devices: DataFrame, rtt_bands: DataFrame) -> DataFrame:
    """Adds the session's device category ('unknown' if none) and the round-trip-time category."""
    dev = devices.select(F.col("session_id").alias("fs_session_id"), F.col("device_category"))
    with_dev = rows.join(dev, "fs_session_id", "left").withColumn(
        "device_category", F.coalesce(F.col("device_category"), F.lit(UNKNOWN))
    )
    return classify_rtt(with_dev.withColumn("rtt", parse_rtt("floors_rtt")), rtt_bands)


def auction_cohorts(parsed: DataFrame, devices: DataFrame, rtt_bands: DataFrame) -> DataFrame:
    """Parsed auctions with the session's device category and the round-trip-time category."""
    return with_device_and_rtt(parsed, devices, rtt_bands).select(
        "ts", "date", "placement_id", "country_code", "domain", "fs_auction_id", "fs_clientservermask",
        "fs_testgroup", "fs_session_id", "rtt", "device_category", "rtt_category",
    )


PAIR_COLUMNS = (
    "ts", "date", "placement_id", "country_code", "domain", "fs_auction_id", "fs_clientservermask",
    "fs_session_id", "device_category", "rtt_category", "bidder", "cpm",
)


def join_wins(auctions: DataFrame, wins: DataFrame, how: str = "inner", carry: Sequence[str] = ()) -> DataFrame:
    """Auctions with bidder and price of their winning bids, and the columns ``carry`` of these bids."""
    if how not in ("inner", "left"):
        raise ValueError("join kind must be 'inner' or 'left'")
    w = wins.select(
        F.col("auction_id").alias("_win_auction"),
        F.col("placement_id").alias("_win_placement"),
        "bidder",
        "cpm",
        *carry,
    )
    cond = (F.col("fs_auction_id") == F.col("_win_auction")) & (F.col("placement_id") == F.col("_win_placement"))
    return auctions.join(w, cond, how).drop("_win_auction", "_win_placement")


def auction_wins(experiment_cohorts: DataFrame, wins: DataFrame, how: str = "inner") -> DataFrame:
    """Experiment-group auctions paired with their winning bids on auction id and placement."""
    auctions = experiment_cohorts.where(F.col("fs_testgroup") == EXPERIMENT_GROUP)
    return join_wins(auctions, wins, how).select(*PAIR_COLUMNS)


def experiment_pairs(parsed_experiment: DataFrame, wins: DataFrame, devices: DataFrame, rtt_bands: DataFrame,
                     how: str = "inner") -> DataFrame:
    """The rows of ``auction_wins``, joining wins before devices.

    Joining on the auction id first shrinks the rows before the session-keyed
    device join, and leaves them partitioned by session for the session
    aggregation that follows.
    """
    auctions = parsed_experiment.where(F.col("fs_testgroup") == EXPERIMENT_GROUP)
    paired = join_wins(auctions, wins, how)
    return with_device_and_rtt(paired, devices, rtt_bands).select(*PAIR_COLUMNS)


def session_revenue(parsed_experiment: DataFrame, wins: DataFrame, devices: DataFrame, rtt_bands: DataFrame,
                    first: dt.date, last: dt.date, how: str = "inner") -> DataFrame:
    """The rows of ``experiment_sessions``, aggregated before the session-keyed device join.

    Paired auctions are first summed per session, winner, mask, country,
    domain and raw round-trip text (all constant for a cohort), so the device
    join and the final grouping see a few rows per session instead of one per
    auction -- a session holding a large share of all auctions stays small.
    Revenue is rounded once, on the final sum.
    """
    auctions = parsed_experiment.where(F.col("fs_testgroup") == EXPERIMENT_GROUP)
    return paired_revenue(join_wins(auctions, wins, how), devices, rtt_bands, first, last)


def paired_revenue(paired: DataFrame, devices: DataFrame, rtt_bands: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of ``session_revenue``, from experiment auctions already paired with their winning bids."""
    pre = paired.groupBy("country_code", "domain", "fs_clientservermask", "fs_session_id", "bidder", "floors_rtt").agg(
        F.sum("cpm").alias("_cpm"), F.min("date").alias("date"), F.min("ts").alias("ts")
    )
    with_dev = with_device_and_rtt(pre, devices, rtt_bands).withColumnRenamed("bidder", "winning_bidder")
    grouped = with_dev.groupBy(*SESSION_KEYS).agg(
        cpm_revenue(F.sum("_cpm")).alias("revenue"),
        F.min("date").alias("date"),
        F.min("ts").alias("ts"),
    )
    return grouped.where(F.col("date").between(F.lit(first), F.lit(last))).select(
        *SESSION_KEYS, "revenue", "date", "ts"
    )


def experiment_sessions(pairs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One revenue row per (session, winner, cohort, mask), dated by its first auction in [first, last]."""
    grouped = pairs.withColumnRenamed("bidder", "winning_bidder").groupBy(*SESSION_KEYS).agg(
        cpm_revenue(F.sum("cpm")).alias("revenue"),
        F.min("date").alias("date"),
        F.min("ts").alias("ts"),
    )
    return grouped.where(F.col("date").between(F.lit(first), F.lit(last))).select(
        *SESSION_KEYS, "revenue", "date", "ts"
    )


def override_status(date_col: str = "date", bidder_col: str = "bidder", status_col: str = "raw_status", rules=STATUS_OVERRIDES):
    """``disabled`` becomes ``client`` for listed bidders inside each rule's date range."""
    status = F.col(status_col)
    for first, last, bidders in rules:
        in_range = F.col(date_col) >= F.lit(first)
        if last is not None:
            in_range = in_range & (F.col(date_col) <= F.lit(last))
        hit = in_range & F.col(bidder_col).isin(list(bidders)) & (F.col(status_col) == "disabled")
        status = F.when(hit, F.lit("client")).otherwise(status)
    return status


def session_bidder_statuses(sessions: DataFrame, positions: DataFrame, statuses: DataFrame, rules=STATUS_OVERRIDES) -> DataFrame:
    """One row per mask character of each session, with its bidder and (overridden) status."""
    mask = F.col("fs_clientservermask")
    expanded = sessions.where(mask.isNotNull() & (F.length(mask) > 0)).select(
        "*", F.explode(F.sequence(F.lit(1), F.length(mask))).alias("bidder_position")
    ).withColumn("mask_value", F.substr(mask, F.col("bidder_position"), F.lit(1)))
    pos = positions.select(F.col("position").cast("int").alias("bidder_position"), "bidder")
    st = statuses.select("mask_value", F.col("status").alias("raw_status"))
    decoded = expanded.join(pos, "bidder_position", "left").join(st, "mask_value", "left")
    return decoded.select(
        "date", "country_code", "domain", "device_category", "rtt_category", "fs_session_id",
        "fs_clientservermask", "winning_bidder", "revenue",
        F.col("bidder_position").cast("int").alias("bidder_position"),
        "mask_value", "bidder", "raw_status",
        override_status(rules=rules).alias("status"),
    )


def bidder_day_facts(statuses: DataFrame) -> DataFrame:
    """Additive moments per (date, bidder, status, cohort): rows, and won revenue, its square and wins."""
    won = F.col("bidder") == F.col("winning_bidder")
    return statuses.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum(F.when(won, F.col("revenue")).otherwise(F.lit(0.0))).alias("revenue"),
        F.sum(F.when(won, F.col("revenue") * F.col("revenue")).otherwise(F.lit(0.0))).alias("revenue_sq"),
        F.sum(F.when(won, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("wins"),
    )


def traffic_sessions(traffic_cohorts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct (cohort, session) pairs of the traffic groups, dated by their earliest row."""
    rows = traffic_cohorts.where(F.col("fs_testgroup").isin(list(TRAFFIC_GROUPS)))
    sessions = rows.groupBy("country_code", "domain", "fs_session_id", "rtt_category", "device_category").agg(
        F.min("date").alias("date")
    )
    return sessions.where(F.col("date").between(F.lit(first), F.lit(last)))


def traffic_sessions_from_parsed(parsed_traffic: DataFrame, devices: DataFrame, rtt_bands: DataFrame,
                                 first: dt.date, last: dt.date) -> DataFrame:
    """The rows of ``traffic_sessions``, reduced to one row per session, country, domain and round-trip
    text before the session-keyed device join."""
    rows = parsed_traffic.where(F.col("fs_testgroup").isin(list(TRAFFIC_GROUPS)))
    pre = rows.groupBy("country_code", "domain", "fs_session_id", "floors_rtt").agg(F.min("date").alias("date"))
    with_dev = with_device_and_rtt(pre, devices, rtt_bands)
    sessions = with_dev.groupBy("country_code", "domain", "fs_session_id", "rtt_category", "device_category").agg(
        F.min("date").alias("date")
    )
    return sessions.where(F.col("date").between(F.lit(first), F.lit(last)))


def sessions_across(parsed_rows: DataFrame, wins: DataFrame, page_hits: DataFrame, chunk: Column) -> DataFrame:
    """Ids of sessions whose auctions, winning bids and page views arrived in more than one chunk.

    ``chunk`` numbers the chunk of a row by its ``partition_date``.  Every other session can be built from
    the rows of its one chunk alone.  Only ids and chunk numbers are shuffled.
    """

    def spread(rows: DataFrame, *keys: str) -> DataFrame:
        ends = rows.groupBy(*keys).agg(F.min("chunk").alias("_first"), F.max("chunk").alias("_last"))
        return ends.where(F.col("_first") < F.col("_last")).select(*keys)

    visits = parsed_rows.select("fs_session_id", chunk.alias("chunk")).unionByName(
        page_hits.select(F.col("session_id").alias("fs_session_id"), chunk.alias("chunk")))
    auctions = parsed_rows.where(F.col("is_experiment"))
    bids = auctions.select("fs_auction_id", "placement_id", chunk.alias("chunk")).unionByName(
        wins.select(F.col("auction_id").alias("fs_auction_id"), "placement_id", chunk.alias("chunk")))
    won_apart = auctions.join(spread(bids, "fs_auction_id", "placement_id"), ["fs_auction_id", "placement_id"], "left_semi")
    ids = spread(visits, "fs_session_id").unionByName(won_apart.select("fs_session_id"))
    return ids.where(F.col("fs_session_id").isNotNull()).distinct()


def count_traffic(sessions: DataFrame) -> DataFrame:
    """Traffic sessions per date and cohort."""
    return sessions.groupBy("country_code", "domain", "rtt_category", "device_category", "date").agg(
        F.count(F.lit(1)).alias("session_count")
    )


def daily_cohort_traffic(traffic_cohorts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Traffic sessions per date and cohort."""
    return count_traffic(traffic_sessions(traffic_cohorts, first, last))


def approx_daily_cohort_traffic(sessions: DataFrame, lg_k: int = 12) -> DataFrame:
    """Like ``count_traffic`` over dated traffic sessions, but counts them with mergeable HLL sketches.

    Sessions are dated exactly (the set of rows must be exact); the sketch per
    row can be stored and unioned across dates or cohorts without rescanning
    sessions, and is estimated here.
    """
    key = F.coalesce(F.col("fs_session_id"), F.lit("\u0000null"))
    return (
        sessions.groupBy("country_code", "domain", "rtt_category", "device_category", "date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx_session_count"))
        .withColumn("approx_session_count", F.col("approx_session_count").cast("bigint"))
    )
