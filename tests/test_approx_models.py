"""Approximate and model queries against their stated error bounds or a brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from wardlake.plans import jobs

from .support import duck


def test_distinct_patients_within_ten_percent(spark, sf01):
    got = {(r.table_name, r.item): r.patients_est for r in jobs.approx_distinct_patients_per_item_job(spark, sf01).collect()}
    con = duck(sf01)
    want = {}
    for t in ("chartevents", "labevents"):
        sql = (f"SELECT nullif(regexp_extract(code, '''code'':\\s*''?([a-zA-Z0-9.]+)', 1), '') AS item, "
               f"count(DISTINCT CASE WHEN pid <> '' THEN pid END) FROM (SELECT code, "
               f"regexp_extract(subject, 'Patient/([0-9A-Za-z-]*)', 1) AS pid FROM {t}) GROUP BY 1")
        for item, n in con.execute(sql).fetchall():
            want[(t, item)] = n
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


def test_lab_quantiles_within_rank_bounds(spark, sf01):
    rows = jobs.approx_lab_quantiles_job(spark, sf01).collect()
    values = {}
    labs = jobs.observations_flatten_job(spark, sf01).where("source = 'lab' and valuenum is not null")
    item = F.expr("nullif(regexp_extract(code, \"'code':\\\\s*'?([a-zA-Z0-9.]+)\", 1), '')")
    for item, v in labs.select(item, "valuenum").collect():
        values.setdefault(item, []).append(v)
    assert {r.item for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.item])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got in xs and xs[lo - 1] <= got <= xs[hi - 1], (r.item, q, got)


def test_top_chart_items(spark, sf01):
    got = jobs.approx_top_chart_items_job(spark, sf01).collect()
    con = duck(sf01)
    total = con.execute("SELECT count(*) FROM chartevents").fetchone()[0]
    exact = con.execute(
        "SELECT item, count(*) n FROM (SELECT nullif(regexp_extract(code, '''code'':\\s*''?([a-zA-Z0-9.]+)', 1), '') "
        "AS item FROM chartevents) WHERE item IS NOT NULL GROUP BY 1 ORDER BY 2 DESC"
    ).fetchall()
    assert len(got) == 5
    counts = dict(exact)
    for r in got:
        assert abs(r.rows_est - counts[r.item]) <= 0.01 * total
    if exact[4][1] - exact[5][1] > 0.02 * total:
        assert {r.item for r in got} == {i for i, _ in exact[:5]}


def test_creatinine_median_per_stay(spark, sf01):
    rows = jobs.approx_creatinine_median_per_stay_job(spark, sf01).collect()
    vals = {}
    for sid, v in jobs.silver_creatinine_job(spark, sf01).select("stay_id", "valuenum").collect():
        vals.setdefault(sid, []).append(v)
    assert {r.stay_id for r in rows} == set(vals)
    for r in rows:
        xs = sorted(vals[r.stay_id])
        n = len(xs)
        assert r.n == n
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.median_scr]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_daily_active_stays(spark, sf01):
    got = {r.day: r.stays_est for r in jobs.approx_daily_active_stays_job(spark, sf01).collect()}
    stays = {}
    charted = jobs.observations_flatten_job(spark, sf01).where("source = 'chart' and charttime is not null and stay_id != ''")
    for stay, time in charted.select("stay_id", "charttime").collect():
        stays.setdefault(time.date(), set()).add(stay)
    want = {day: len(found) for day, found in stays.items()}
    assert set(got) == set(want)
    for d, n in want.items():
        assert abs(got[d] - n) <= 0.1 * n


def test_stay_sample_by_unit(spark, sf01):
    df = jobs.stay_sample_by_unit_job(spark, sf01)
    rows = df.collect()
    again = df.collect()
    assert sorted(rows) == sorted(again)
    con = duck(sf01)
    units = dict(con.execute(
        "SELECT id, nullif(regexp_extract(location, '''display'':\\s*''([^'']+)''', 1), '') FROM encounters").fetchall())
    per_unit = {}
    for u in units.values():
        per_unit[u] = per_unit.get(u, 0) + 1
    kept = {}
    for r in rows:
        assert units[r.stay_id] == r.unit
        kept[r.unit] = kept.get(r.unit, 0) + 1
    for u, n in per_unit.items():
        assert abs(kept.get(u, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l]
    neg = [s for l, s in zip(labels, scores) if not l]
    if not pos or not neg:
        return None
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_logistic_beats_baseline_auc(spark, sf01):
    pred = jobs.aki_risk_logistic_job(spark, sf01).collect()
    feats = {r.stay_id: r for r in jobs.stay_feature_table_job(spark, sf01).collect()}
    test_ids = {s for s in feats if s[0] in "cdef"}
    assert {r.stay_id for r in pred} == test_ids
    assert all(0.0 <= r.p_aki <= 1.0 and r.any_aki == feats[r.stay_id].any_aki for r in pred)
    labels = [r.any_aki for r in pred]
    auc = _auc(labels, [r.p_aki for r in pred])
    base = _auc(labels, [feats[r.stay_id].baseline_creatinine if feats[r.stay_id].baseline_creatinine is not None
                         else -1e9 for r in pred])
    if auc is not None:
        assert auc >= 0.5 and auc >= base - 0.02, (auc, base)


def test_kmeans_matches_bruteforce(spark, sf01):
    got = {r.stay_id: r.cluster for r in jobs.stay_phenotype_kmeans_job(spark, sf01).collect()}
    feats = [r for r in jobs.stay_feature_table_job(spark, sf01).collect()
             if r.hr_mean_24h is not None and r.map_mean_24h is not None and r.bun_mean_24h is not None]
    ids = [r.stay_id for r in feats]
    x = np.array([[r.hr_mean_24h, r.map_mean_24h, r.bun_mean_24h] for r in feats])
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    order = sorted(range(len(ids)), key=lambda i: ids[i].encode())
    centres = z[order[:4]].copy()
    assign = None
    for _ in range(100):
        d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(4):
            if (assign == k).any():
                centres[k] = z[assign == k].mean(axis=0)
    assert got == {ids[i]: int(assign[i]) for i in range(len(ids))}


def test_onset_forecast_covers_every_stay_hour(spark, sf01):
    pred = jobs.aki_onset_forecast_job(spark, sf01)
    rows = pred.collect()
    keys = [(r.stay_id, r.hour) for r in rows]
    assert len(keys) == len(set(keys)) and keys
    assert all(0.0 <= r.p_aki_24h <= 1.0 and r.held_out == (r.stay_id[0] in "cdef") for r in rows)
    stays = {r.stay_id: r for r in jobs.silver_stays_job(spark, sf01).collect()}
    expected = 0
    for s in stays.values():
        if s.intime is not None and s.outtime is not None:
            h0 = s.intime.replace(minute=0, second=0, microsecond=0)
            h1 = s.outtime.replace(minute=0, second=0, microsecond=0)
            if h1 >= h0:
                expected += int((h1 - h0).total_seconds() // 3600) + 1
    assert len(rows) == expected
    rows = [r for r in rows if r.held_out]
    auc = _auc([r.aki_next_24h for r in rows], [r.p_aki_24h for r in rows])
    assert auc is None or auc >= 0.5
