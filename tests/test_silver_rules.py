"""Interval joins and injury criteria against nested loops over the flattened rows."""

from collections import Counter
from datetime import timedelta

import pytest

from wardlake.plans import jobs


@pytest.fixture(params=["sf01", "odd"])
def creatinine(spark, request):
    """The folder, and the stays' creatinine results worked out one by one."""
    folder = request.getfixturevalue(request.param)
    stays = {}
    for s in jobs.silver_stays_job(spark, folder).where("intime is not null and outtime is not null").collect():
        stays.setdefault(s.patient_id, []).append(s)
    labs = jobs.observations_flatten_job(spark, folder).where("source = 'lab' and code like '%50912%'").collect()
    rows = [
        (s.stay_id, r.charttime, r.valuenum)
        for r in labs if r.valuenum is not None and r.charttime is not None
        for s in stays.get(r.patient_id, []) if s.intime - timedelta(days=7) <= r.charttime <= s.outtime
    ]
    return folder, rows


def test_results_belong_to_covering_stays(spark, creatinine):
    folder, rows = creatinine
    got = jobs.silver_creatinine_job(spark, folder).select("stay_id", "charttime", "valuenum").collect()
    assert rows and Counter(map(tuple, got)) == Counter(rows)


@pytest.mark.parametrize("job,column,hours,test", [
    (jobs.creatinine_spike_job, "is_aki_scr_spike", 48, lambda v, low: v - low >= 0.3),
    (jobs.creatinine_ratio_job, "is_aki_scr_ratio", 168, lambda v, low: v / low >= 1.5 if low else None),
])
def test_rises_over_the_lowest_result_before(spark, creatinine, job, column, hours, test):
    folder, rows = creatinine
    by_stay = {}
    for stay, time, value in rows:
        by_stay.setdefault(stay, []).append((time, value))
    want = Counter(
        (stay, time, value, test(value, min(v for t, v in found if time - timedelta(hours=hours) <= t <= time)))
        for stay, found in by_stay.items() for time, value in found
    )
    got = job(spark, folder)
    flag = next(c for c, kind in got.dtypes if kind == "boolean")
    assert Counter(map(tuple, got.select("stay_id", "charttime", "valuenum", flag).collect())) == want
