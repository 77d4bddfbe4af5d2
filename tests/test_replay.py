"""Replayed days against the daily job run for each of them, and the reuse of stored days."""

import datetime as dt
import os

from stackrank.operators import sessions
from stackrank.plans import replay
from stackrank.plans.jobs import FACT_COLUMNS
from stackrank.plans.params import FactWindow
from stackrank.plans.study import Study
from tests.compare import assert_same_frames

FIRST, LAST = dt.date(2024, 9, 10), dt.date(2024, 9, 12)


def test_replayed_facts_equal_each_daily_job(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    study = Study(spark, tables, FactWindow.between(FIRST, LAST), work_dir=f"{scratch}/all")
    days = [FIRST + dt.timedelta(days=i) for i in range(3)]
    jobs = [Study(spark, tables, FactWindow(day + dt.timedelta(days=1), 1, 1), work_dir=f"{scratch}/{day}").facts().select(*FACT_COLUMNS) for day in days]
    expected = jobs[0].union(jobs[1]).union(jobs[2])
    assert expected.count() > 0
    assert_same_frames(replay.stored_published_facts(study), expected)


def test_report_covers_both_series_and_reuses_days(spark, data_root, scratch, monkeypatch):
    tables, computed = os.path.join(data_root, "sf0.01"), []
    compute = replay.facts_as_published
    monkeypatch.setattr(replay, "facts_as_published", lambda study, first, last: computed.append((first, last)) or compute(study, first, last))
    report = lambda last: replay.late_data_cost_report(spark, tables, FactWindow.between(FIRST, last), work_dir=scratch).collect()
    rows = report(LAST)
    assert rows and all(r.published_revenue is None or r.full_revenue is None or abs(r.cost_pct - (1 - r.published_revenue / r.full_revenue) * 100) < 1e-5 for r in rows)
    assert report(LAST) and computed == [(FIRST, LAST)]
    report(LAST + dt.timedelta(days=1))
    assert computed[1:] == [(LAST + dt.timedelta(days=1),) * 2]


def test_auctions_meet_their_bids_once_for_all_days(spark, data_root, scratch, monkeypatch):
    study, met, join = Study(spark, os.path.join(data_root, "sf0.001"), FactWindow.between(FIRST, LAST), work_dir=scratch), [], sessions.join_wins
    monkeypatch.setattr(sessions, "join_wins", lambda auctions, *more, **named: met.append(auctions.count()) or join(auctions, *more, **named))
    replay.facts_as_published(study, FIRST, LAST)
    assert met == [study.parsed("experiment").where("fs_testgroup = 'experiment'").count()]
