"""Hand-built rows for the traps of the KDIGO jobs. Patients, stays and readings here are
made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wardlake.operators import cohort, kidney
from wardlake.operators.flatten import encounters_flatten, events_flatten
from wardlake.operators.features import asof_latest
from wardlake.operators.intervals import interval_join, rolling_range, sessionize

T = dt.datetime(2150, 3, 1, 10, 0, 0)
H = dt.timedelta(hours=1)
D = dt.timedelta(days=1)


def ts(x):
    return x.strftime("%Y-%m-%dT%H:%M:%S") + (f".{x.microsecond:06d}" if x.microsecond else "")


def ref(kind, i):
    return None if i is None else f"{{'reference': '{kind}/{i}'}}"


def event(spark, rows, with_issued=False):
    """rows: (patient, stay, time, value text, code)."""
    data = [(ref("Patient", p), ref("Encounter", s), ts(t) if t else None,
             None if v is None else f"{{'value': {v}, 'unit': 'x'}}",
             f"{{'coding': [{{'code': '{c}', 'system': 'urn:items'}}]}}") for p, s, t, v, c in rows]
    return spark.createDataFrame(data, "subject string, encounter string, effectiveDateTime string, valueQuantity string, code string")


def stays_df(spark, rows):
    """rows: (stay, patient, intime, outtime, weight)."""
    return spark.createDataFrame(rows, "stay_id string, patient_id string, intime timestamp_ntz, outtime timestamp_ntz, admission_weight double")


def creat(spark, rows):
    return spark.createDataFrame([("s1", "p1", t, v) for t, v in rows],
                                 "stay_id string, patient_id string, charttime timestamp_ntz, valuenum double")


def test_period_parsing(spark):
    enc = spark.createDataFrame([
        ("s1", "{'reference': 'Patient/p1'}", "{'start': '2150-03-01T10:00:00-05:00', 'end': '2150-03-02T10:00:00-05:00'}"),
        ("s2", "{'reference': 'Patient/p2', 'display': 'x'}", "{'start': '2150-03-01T10:00:00'}"),
        ("s3", "{'reference': 'Patient/p3'}", "{'start': '2150-03-01T10:00:00-05', 'end': '2150-03-01T10:00:00.5+01'}"),
    ], "id string, subject string, period string")
    rows = {r.stay_id: r for r in encounters_flatten(enc).collect()}
    assert rows["s1"].intime == dt.datetime(2150, 3, 1, 15) and rows["s1"].outtime == dt.datetime(2150, 3, 2, 15)
    assert rows["s3"].intime == dt.datetime(2150, 3, 1, 15) and rows["s3"].outtime == dt.datetime(2150, 3, 1, 9, 0, 0, 500000)
    assert rows["s2"].outtime is None and rows["s2"].patient_id == "p2, display: x"


def test_quantities(spark):
    df = spark.createDataFrame([("{'value': -5, 'unit': 'x'}",), ("{'value': 1e-05, 'unit': 'x'}",),
                                ("{'unit': 'x'}",), ("{'value': 2, 'unit': None}",), ("{'value': None}",)],
                               "valueQuantity string")
    got = [r.valuenum for r in events_flatten(df.withColumn("code", F.lit("c"))).collect()]
    assert got == [-5.0, 0.00001, None, 2.0, None]


def test_substring_code_and_weights(spark):
    ev = event(spark, [("p1", "s1", T, 1, "150912"), ("p1", "s1", T, 1, "51006")])
    assert cohort.observations_by_code(events_flatten(ev)).count() == 1
    chart = event(spark, [("p1", "s1", T, 70, "226512"), ("p1", "s1", T, 90, "226512"), ("p1", "s1", T, None, "226512")])
    assert cohort.admission_weights(chart).first().admission_weight == 80.0


def test_creatinine_window_edges(spark):
    stays = stays_df(spark, [("s1", "p1", T, T + 9 * D, 80.0)])
    labs = event(spark, [("p1", None, T - 7 * D, 1.0, "50912"), ("p1", None, T + 9 * D, 1.1, "50912"),
                         ("p1", None, T - 7 * D - dt.timedelta(seconds=1), 1.2, "50912"),
                         ("p1", None, T + 9 * D + dt.timedelta(seconds=1), 1.3, "50912")])
    got = sorted(r.valuenum for r in cohort.silver_creatinine(labs, stays).collect())
    assert got == [1.0, 1.1]


def test_vitals_repeat_per_covering_stay(spark):
    stays = stays_df(spark, [("s1", "p1", T, T + 9 * D, 80.0), ("s2", "p1", T + 10 * D, T + 19 * D, 80.0)])
    ev = event(spark, [("p1", "s1", T + 5 * D, 80, "220045"), ("p1", None, T + 5 * D, 81, "220045"),
                       ("p1", None, T + 40 * D, 82, "220045"), ("p1", "", T + H, 83, "220045")])
    empty = event(spark, [])
    v = cohort.silver_vitals(cohort.vitals_classify(ev, empty), stays).collect()
    own = [r for r in v if r.valuenum == 80]
    assert len(own) == 2 and {r.stay_id for r in own} == {"s1"}
    fallback = sorted(r.stay_id for r in v if r.valuenum == 81)
    assert fallback == ["s1", "s2"]
    assert not [r for r in v if r.valuenum in (82, 83)]


def test_comorbidity_prefixes(spark):
    rows = [("p1", "x-icd10", c) for c in ("I10", "E119", "A419", "K746")] + \
           [("p2", "x-icd10", "E129"), ("p2", "x-icd9", "995.91"), ("p2", "x-icd9", "N183")]
    df = spark.createDataFrame(rows, "patient_id string, icd_system string, icd_code string")
    got = {r.patient_id: r for r in cohort.silver_comorbidities(df).collect()}
    p1 = got["p1"]
    assert (p1.history_hypertension, p1.history_diabetes, p1.history_sepsis, p1.history_liver_disease) == (1, 1, 1, 1)
    assert all(v == 0 for k, v in got["p2"].asDict().items() if k != "patient_id")


def test_baseline_is_earliest_then_lowest(spark):
    stays = stays_df(spark, [("s1", "p1", T, T + 9 * D, 80.0)])
    assert kidney.silver_aki_baselines(creat(spark, [(T - 2 * D, 1.4), (T + H, 0.8)]), stays).first()[1] == 1.4
    assert kidney.silver_aki_baselines(creat(spark, [(T, 1.1), (T, 0.9)]), stays).first()[1] == 0.9


def test_spike_edges(spark):
    c = creat(spark, [(T, 1.0), (T + 48 * H, 1.3)])
    assert [r.criteria_absolute_spike for r in kidney.creatinine_spike(c).orderBy("charttime").collect()] == [False, True]
    c = creat(spark, [(T, 1.0), (T + 48 * H + dt.timedelta(microseconds=1), 1.3)])
    assert [r.criteria_absolute_spike for r in kidney.creatinine_spike(c).orderBy("charttime").collect()] == [False, False]
    c = creat(spark, [(T, 0.9), (T + H, 1.2)])
    assert kidney.creatinine_spike(c).orderBy("charttime").collect()[1].criteria_absolute_spike is False


def test_ratio_edges(spark):
    def last(rows):
        return kidney.creatinine_ratio(creat(spark, rows)).orderBy("charttime").collect()
    assert last([(T, 1.0), (T + H, 1.5)])[1].criteria_relative_rolling is True
    assert last([(T, 0.8), (T + H, 1.2)])[1].criteria_relative_rolling is False
    assert [r.criteria_relative_rolling for r in last([(T, 0.0), (T + H, 1.0)])] == [None, None]


def test_urine_three_valued(spark):
    def crit(weight, rows):
        stays = stays_df(spark, [("s1", "p1", T, T + 9 * D, weight)])
        urine = spark.createDataFrame([("s1", t, v) for t, v in rows], "stay_id string, charttime timestamp_ntz, urine_volume double")
        return [r.criteria_urine_output for r in kidney.urine_low_output(urine, stays).orderBy("charttime").collect()]
    assert crit(80.0, [(T + 5 * H, 100.0)]) == [False]
    assert crit(80.0, [(T + 6 * H, 100.0)]) == [True]
    assert crit(80.0, [(T + k * H, 35.0) for k in range(7)])[-1] is False
    assert crit(0.0, [(T + 5 * H, 100.0)]) == [False]
    assert crit(None, [(T + 6 * H, 100.0)]) == [None]


def test_labels_full_join_multiplicity(spark):
    stays = stays_df(spark, [("s1", "p1", T, T + 9 * D, 80.0)])
    c = creat(spark, [(T + 7 * H, 1.0), (T + 7 * H, 1.1)])
    urine = spark.createDataFrame([("s1", T + 7 * H, 10.0)] * 3 + [("zz", T, 5.0)],
                                  "stay_id string, charttime timestamp_ntz, urine_volume double")
    base = kidney.silver_aki_baselines(c, stays)
    labels = kidney.silver_kdigo_labels(c, base, urine, stays).collect()
    assert len([r for r in labels if r.stay_id == "s1"]) == 6
    unknown = [r for r in labels if r.stay_id == "zz"][0]
    assert unknown.criteria_urine_output is None and unknown.is_aki is False
    assert all(r.is_aki is not None for r in labels)


def _random_times(seed, n, keys=3, span_h=400):
    rnd = random.Random(seed)
    return [(f"k{rnd.randrange(keys)}", T + dt.timedelta(minutes=rnd.randrange(span_h * 60)) if rnd.random() > 0.05 else None,
             float(rnd.randrange(1, 50))) for _ in range(n)]


def test_chunked_window_equals_plain(spark):
    rows = _random_times(1, 600)
    rows += [(k, T + 48 * H, 3.0) for k, _, _ in rows[:5]]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    aggs = {"m": ("min", "v", 48 * H), "s": ("sum", "v", 6 * H)}
    plain = rolling_range(df, "k", "t", aggs).collect()
    chunked = rolling_range(df, "k", "t", aggs, chunk=72 * H).collect()
    assert sorted(map(tuple, plain), key=repr) == sorted(map(tuple, chunked), key=repr)


def test_interval_join_equals_nested_loop(spark):
    rnd = random.Random(2)
    events = spark.createDataFrame([(f"p{rnd.randrange(4)}", T + dt.timedelta(hours=rnd.randrange(-200, 600)), i)
                                    for i in range(300)], "p string, t timestamp_ntz, i int")
    wins = spark.createDataFrame([(f"p{rnd.randrange(4)}", f"w{j}", T + dt.timedelta(hours=s), T + dt.timedelta(hours=s + rnd.randrange(0, 300)))
                                  for j, s in enumerate(rnd.randrange(-100, 400) for _ in range(12))],
                                 "p string, w string, ws timestamp_ntz, we timestamp_ntz")
    for how in ("inner", "left"):
        got = interval_join(events, wins, "p", "t", "ws", "we", how=how, window_cols=["w"]).collect()
        ev, wn = events.alias("e"), wins.alias("x")
        want = ev.join(wn, (F.col("e.p") == F.col("x.p")) & F.col("e.t").between(F.col("x.ws"), F.col("x.we")), how).select("e.p", "e.t", "e.i", "x.w").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_asof_equals_bruteforce(spark):
    rnd = random.Random(3)
    right = [(f"s{rnd.randrange(3)}", T + dt.timedelta(minutes=30 * rnd.randrange(300)), rnd.choice(["a", "b"]), float(rnd.randrange(100)))
             for _ in range(400)]
    left = [(f"s{rnd.randrange(3)}", T + dt.timedelta(minutes=30 * rnd.randrange(320)) if rnd.random() > 0.05 else None) for _ in range(200)]
    r = spark.createDataFrame(right, "k string, t timestamp_ntz, kind string, v double")
    l = spark.createDataFrame(left, "k string, t timestamp_ntz")
    got = sorted(map(tuple, asof_latest(l, r, "k", "t", "kind", "v", {"a": "last_a", "b": "last_b"}).collect()), key=repr)
    want = []
    for k, t in left:
        out = [k, t]
        for kind in ("a", "b"):
            c = [(rt, rv) for rk, rt, rkind, rv in right if rk == k and rkind == kind and t is not None and rt <= t]
            out.append(max(c)[1] if c else None)
        want.append(tuple(out))
    assert got == sorted(want, key=repr)


def test_sessionize_equals_simple(spark):
    rnd = random.Random(4)
    rows = [(f"s{rnd.randrange(3)}", T + dt.timedelta(minutes=rnd.choice([15, 60, 119, 120, 121, 600]) * rnd.randrange(60)))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = sorted(map(tuple, sessionize(df, "k", "t", 2 * H).collect()))
    want = []
    for k in sorted({k for k, _ in rows}):
        times = sorted(t for kk, t in rows if kk == k)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev >= 2 * H:
                want.append((k, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((k, start, prev, n))
    assert got == sorted(want)


def test_episodes_across_midnight_equal_bruteforce(spark):
    from wardlake.operators.outcomes import aki_episodes

    rnd = random.Random(5)
    rows = [(f"s{rnd.randrange(3)}", T + dt.timedelta(hours=rnd.randrange(24 * 6)), rnd.random() < 0.6)
            for _ in range(400)]
    df = spark.createDataFrame(rows, "stay_id string, charttime timestamp_ntz, is_aki boolean")
    got = sorted(map(tuple, aki_episodes(df).collect()))
    want = []
    for k in sorted({r[0] for r in rows}):
        pos = {}
        for s, t, a in rows:
            if s == k:
                pos[t] = pos.get(t, False) or a
        run = []
        for t in sorted(pos):
            if pos[t]:
                run.append(t)
            elif run:
                want.append((k, run[0], run[-1], len(run)))
                run = []
        if run:
            want.append((k, run[0], run[-1], len(run)))
    assert got == sorted(want)
