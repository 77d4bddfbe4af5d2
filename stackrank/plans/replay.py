"""What the daily job would have published on each past day, when late events had not arrived yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.operators import assignment as asg
from stackrank.operators import revenue as rev
from stackrank.operators import sessions as ses
from stackrank.plans.jobs import FACT_COLUMNS, fact_schema
from stackrank.plans.params import FactWindow, Thresholds
from stackrank.plans.queries import SAMPLE_BIDDER_COUNT, SAMPLE_CONFIG, SAMPLE_EVAL, SAMPLE_LAG, SAMPLE_WINDOW
from stackrank.plans.study import StoredFactsStudy, Study
from stackrank.sources.snapshots import DatedTables


def _reading_days(partition_date: str) -> Column:
    """The days whose jobs read a row: a job reads the partitions of its day and the next."""
    return F.array(F.col(partition_date), F.date_sub(partition_date, 1))


def _as_seen(rows: DataFrame, days: Column, session: str, first: dt.date, last: dt.date) -> DataFrame:
    """Each row once for every one of its days, with the day put before its session id.

    As ids of different days never match, one pass over all rows does the work of all days apart.
    """
    seen = rows.withColumn("_day", F.explode(days)).where(F.col("_day").between(F.lit(first), F.lit(last)))
    return seen.withColumn(session, F.concat(F.col("_day").cast("string"), F.lit("|"), F.col(session))).drop("_day")


def facts_as_published(study: Study, first: dt.date, last: dt.date) -> DataFrame:
    """Bidder-day facts of the dates ``first`` to ``last``, each from the events that its own daily job could read.

    Auctions meet their winning bids once, not once a day; a pair counts on the days whose jobs read both.
    """
    parsed = study.parsed_rows().where("is_experiment").withColumn("fs_session_id", F.coalesce("fs_session_id", F.lit("\0")))
    auctions = parsed.where(F.col("fs_testgroup") == ses.EXPERIMENT_GROUP).drop("fs_testgroup", "is_experiment", "is_traffic")
    wins = study.wins_window().withColumnRenamed("partition_date", "win_partition")
    both = F.array_intersect(_reading_days("partition_date"), _reading_days("win_partition"))
    paired = _as_seen(ses.join_wins(auctions, wins, carry=["win_partition"]), both, "fs_session_id", first, last)
    hits = _as_seen(study.hits_window(), _reading_days("partition_date"), "session_id", first, last)
    devices = ses.session_devices(hits, study.lookup("device_rules"))
    sessions = ses.paired_revenue(paired, devices, study.lookup("rtt_bands"), first, last)
    own = sessions.where(F.substring("fs_session_id", 1, 10) == F.col("date").cast("string"))
    statuses = ses.session_bidder_statuses(own, study.lookup("bidder_positions"), study.lookup("mask_statuses"))
    return ses.bidder_day_facts(statuses).select(*FACT_COLUMNS)


def stored_published_facts(study: Study) -> DataFrame:
    """The facts as published for all dates of the study's window; dates stored by earlier runs are not computed again."""
    window = study.window
    store = DatedTables(study.spark, study.ws.path("published", study.ws.state))
    done = store.dates("facts")
    missing = [day for i in range(window.back_start - window.back_end + 1) if (day := window.first + dt.timedelta(days=i)) not in done]
    if missing:
        store.publish({"facts": facts_as_published(study, missing[0], missing[-1])}, missing[0], missing[-1])
    return store.read("facts", fact_schema(), window.first, window.last)


def late_data_cost_report(spark: SparkSession, tables_dir: str, window: FactWindow = SAMPLE_WINDOW, days_match: int = SAMPLE_LAG,
                          days_smoothing: int = 1, thresholds: Thresholds = SAMPLE_CONFIG, bidder_count: int = SAMPLE_BIDDER_COUNT,
                          eval_thresholds: Thresholds = SAMPLE_EVAL, work_dir: str | None = None) -> DataFrame:
    """Daily revenue of the configs published at the time, beside configs that also learned from late events.

    Traffic and the profiles that score both are complete.  ``cost_pct`` is negative where late events made configs worse.
    """
    study = Study(spark, tables_dir, window, work_dir=work_dir)
    learn = StoredFactsStudy(spark, tables_dir, window, stored_published_facts(study), work_dir=study.ws.path("published_configs"))
    configs = learn.configs(days_smoothing, thresholds, bidder_count)
    assigned = asg.assign_daily(study.traffic(), study.lookup("continents"), configs, days_match)
    published = rev.daily_revenue(rev.expected_revenue(assigned, study.profiles(1, eval_thresholds)))
    full = rev.daily_revenue(study.scored("daily", days_match, days_smoothing, thresholds, bidder_count, eval_thresholds))
    both = published.withColumnRenamed("revenue", "published_revenue").join(full.withColumnRenamed("revenue", "full_revenue"), "date", "full")
    cost = (F.lit(1.0) - F.try_divide("published_revenue", "full_revenue")) * 100
    return both.select("date", "published_revenue", "full_revenue", F.round(cost, 6).alias("cost_pct"))
