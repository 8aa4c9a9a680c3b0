"""Runs that build on stored results or start from nothing. Patients, stays and readings
written out here are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests.support import bag
from tests.test_edge_cases import event, stays_df
from wardlake.operators.quality import icu_hourly_census
from wardlake.plans import jobs
from wardlake.plans.incremental import SCHEMAS, IncrementalKdigo
from wardlake.sources.lakehouse import Lakehouse
from wardlake.streaming import jobs as streams
from wardlake.streaming.core import folder_stream

T = dt.datetime(2150, 3, 1, 10)
H = dt.timedelta(hours=1)


@pytest.fixture
def stays(spark):
    return stays_df(spark, [("s1", "p1", T, T + 48 * H, 80.0)])


def test_second_report_reads_the_stored_tables(spark, sf001):
    lake = Lakehouse.create(spark)
    first = bag(jobs.aki_episodes_job(spark, sf001, lake=lake).collect())
    versions = lake.versions()
    assert "silver_kdigo_labels" in versions
    assert bag(jobs.aki_episodes_job(spark, sf001, lake=lake).collect()) == first
    jobs.creatinine_daily_stats_job(spark, sf001, lake=lake).collect()
    assert lake.versions() == versions


def test_streams_without_matches_return_no_rows(spark, stays, tmp_path):
    other = event(spark, [("p1", "s1", T, "1", "1")])
    other.write.parquet(str(tmp_path / "in" / "a"))
    read = lambda: folder_stream(spark, str(tmp_path / "in"), other.schema)
    at = lambda name: (str(tmp_path / name), str(tmp_path / f"{name}-progress"))
    assert streams.stream_creatinine_alerts(spark, read(), stays, *at("alerts")).count() == 0
    assert streams.stream_urine_hourly(spark, read().where("code is null"), *at("urine")).count() == 0
    assert streams.stream_latest_vitals(spark, read(), read(), stays, *at("latest")).count() == 0
    assert streams.stream_vitals_sessions(spark, read(), read(), stays, *at("sessions")).count() == 0


def test_first_load_without_urine_or_creatinine(spark, stays, tmp_path):
    labs = event(spark, [("p1", "s1", T, "1.0", "50912"), ("p1", "s1", T + H, "1.4", "50912")])
    urine = event(spark, [("p1", "s1", T + 2 * H, "50", "226559")])
    no_urine = IncrementalKdigo(spark, str(tmp_path / "a"), stays, buckets=4)
    no_urine.initial(labs, urine.limit(0))
    assert [r.is_aki for r in no_urine.labels().orderBy("charttime").collect()] == [False, True]
    no_labs = IncrementalKdigo(spark, str(tmp_path / "b"), stays, buckets=4)
    no_labs.initial(labs.limit(0), urine)
    assert no_labs.labels().count() == 1
    no_urine.merge(labs.limit(0), urine, load_id=1)
    no_labs.merge(labs, urine.limit(0), load_id=1)
    assert bag(no_urine.labels().collect()) == bag(no_labs.labels().collect())


def test_untouched_stays_keep_their_files(spark, tmp_path):
    rows = [(f"s{i}", f"p{i}", T, T + 90 * H, 70.0) for i in range(3)]
    store = IncrementalKdigo(spark, str(tmp_path), stays_df(spark, rows), buckets=1)
    lab = lambda i, hour, value: (f"p{i}", f"s{i}", T + hour * H, value, "50912")
    none = event(spark, [lab(0, 0, "1")]).limit(0)
    store.initial(event(spark, [lab(i, 1, "1.0") for i in range(3)]), none)
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "silver_kdigo_labels").rglob("*.parquet")}
    before, labels = files(), bag(store.labels().where("stay_id <> 's1'").collect())
    assert [r.stay_id for r in store.merge(event(spark, [lab(1, 2, "1.5")]), none, load_id=1).collect()] == ["s1"]
    after = files()
    assert before.items() <= after.items()
    added = spark.read.parquet(*(str(p) for p in after.keys() - before.keys()))
    assert {r.stay_id for r in added.collect()} == {"s1"}
    assert bag(store.labels().where("stay_id <> 's1'").collect()) == labels
    assert [r.is_aki for r in store.labels().where("stay_id = 's1'").orderBy("charttime").collect()] == [False, True]


def test_a_batch_that_stopped_half_way_changes_nothing(spark, stays, tmp_path, monkeypatch):
    labs = [event(spark, [("p1", "s1", T + i * H, value, "50912")]) for i, value in enumerate(("1.0", "1.6"))]
    store = IncrementalKdigo(spark, str(tmp_path), stays, buckets=2)
    store.initial(labs[0], labs[0].limit(0))
    before = {name: bag(store.table(name).collect()) for name in SCHEMAS}
    with monkeypatch.context() as broken:
        broken.setattr(store._versions, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(labs[1], labs[1].limit(0), load_id=1)
    assert {name: bag(store.table(name).collect()) for name in SCHEMAS} == before
    store.merge(labs[1], labs[1].limit(0), load_id=1)
    assert sorted(r.is_aki for r in store.labels().collect()) == [False, True]


def test_hourly_census_counts_every_hour(spark):
    spans = [(T, T + 30 * H), (T + 5 * H, T + 5 * H), (T + 20 * H, T + 800 * H), (dt.datetime(1850, 1, 1), dt.datetime(1850, 1, 1, 3))]
    spans += [(T + H, T), (None, T), (T + 900 * H, T + 901 * H)]
    rows = [(f"s{i}", "p", a, b, None) for i, (a, b) in enumerate(spans)]
    want, admitted = Counter(), Counter(a for a, b in spans if a and b)
    for a, b in spans:
        while a and a <= b:
            want[a] += 1
            a += H
    got = {r.hour: (r.census, r.admissions) for r in icu_hourly_census(stays_df(spark, rows)).collect()}
    assert got == {hour: (n, admitted[hour]) for hour, n in want.items()}
