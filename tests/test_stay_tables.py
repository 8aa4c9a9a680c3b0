"""Tables per stay, stay hour and exposure against plain loops over the curated rows."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from tests.support import bag
from wardlake.functions import codes as C
from wardlake.operators.features import vitals_hourly_grid_ffill
from wardlake.operators.units import measurements_in_standard_units
from wardlake.plans import jobs
from wardlake.sources.lakehouse import Lakehouse
from wardlake.sources.raw import RawTables

H, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
CRITERIA = ("criteria_absolute_spike", "criteria_relative_rolling", "criteria_urine_output")


class Tables:
    """The curated rows of one folder, and its rows by stay."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.lake = spark, folder, Lakehouse.create(spark)
        self.raw = RawTables(spark, folder)
        built = jobs.silver(spark, folder, lake=self.lake)
        self.stays = built.get("silver_stays").collect()
        self.creatinine, self.urine, self.labels = (
            self.by_stay(built.get(f"silver_{name}")) for name in ("creatinine", "urine_output", "kdigo_labels")
        )

    @staticmethod
    def by_stay(df):
        out = defaultdict(list)
        for r in df.collect():
            out[r.stay_id].append(r)
        return out

    def run(self, job):
        return job(self.spark, self.folder, lake=self.lake)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def hours(stay):
    if stay.intime and stay.outtime:
        hour = stay.intime.replace(minute=0, second=0, microsecond=0)
        while hour <= stay.outtime:
            yield hour
            hour += H


def reference(text):
    """The id in a reference such as {'reference': 'Patient/p1'}."""
    return None if text is None else (re.sub("['}]", "", text).split("/") + [""])[1]


def moment(text, key=None):
    """A time text, or the one behind a key, in UTC and without zone; None if it is no time."""
    found = re.search(rf"'{key}':\s*'([^']+)'", text or "") if key else None
    text = found[1] if found else None if key else text
    try:
        time = dt.datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def history(tables):
    """For each stay, the flags of all diagnoses from admissions that ended by then."""
    ended = {r.id: moment(r.period, "end") for r in tables.raw["admissions"].collect()}
    known = defaultdict(list)
    for r in tables.raw["conditions"].collect():
        system, code = re.search(r"'system':\s*'([^']+)'", r.code or ""), re.search(r"'code':\s*'?([a-zA-Z0-9.]+)", r.code or "")
        end = ended.get(reference(r.encounter))
        if end and system and code:
            known[reference(r.subject)].append((end, system[1], code[1]))
    out = {}
    for s in tables.stays:
        rows = [r for r in known[s.patient_id] if s.intime and s.patient_id is not None and r[0] <= s.intime]
        out[s.stay_id] = tuple(
            int(any(system.endswith("icd9") and code.startswith(nine) or system.endswith("icd10") and code.startswith(ten) for _, system, code in rows))
            for _, nine, ten in C.ICD_RULES
        )
    return out


def test_history_before_each_stay(tables):
    want = history(tables)
    got = {r[0]: tuple(r)[1:] for r in tables.run(jobs.comorbidities_before_stay_job).collect()}
    assert got == want and any(map(any, want.values()))


def test_injury_state_by_hour(tables):
    want = []
    for s in tables.stays:
        state = dict.fromkeys(CRITERIA)
        for hour in hours(s):
            rows = [r for r in tables.labels[s.stay_id] if r.charttime and hour <= r.charttime < hour + H]
            for c in CRITERIA:
                seen = [r[c] for r in rows if r[c] is not None]
                state[c] = any(seen) if seen else state[c]
            want.append((s.stay_id, hour, *state.values(), any(state.values()), len(rows)))
    assert bag(tables.run(jobs.kdigo_labels_by_stay_hour_job).collect()) == bag(want)


def creatinine_stage(rows, row):
    low = lambda width: min(r.valuenum for r in rows if row.charttime - width <= r.charttime <= row.charttime)
    ratio = row.valuenum / low(7 * DAY) if low(7 * DAY) else 0
    flagged = ratio >= 1.5 or row.valuenum - low(2 * DAY) >= 0.3
    return 3 if ratio >= 3 or flagged and row.valuenum >= 4 else 2 if ratio >= 2 else int(flagged)


def urine_stage(rows, row, stay):
    if not row.charttime or not stay.admission_weight or not stay.intime or row.charttime < stay.intime + 6 * H:
        return 0
    total = {n: sum(r.urine_volume for r in rows if r.charttime and row.charttime - n * H <= r.charttime <= row.charttime) for n in (6, 12, 24)}
    rate = {n: total[n] / stay.admission_weight / n for n in total}
    if rate[6] >= 0.5:
        return 0
    if row.charttime >= stay.intime + 24 * H and rate[24] < 0.3 or row.charttime >= stay.intime + 12 * H and total[12] <= 0:
        return 3
    return 2 if row.charttime >= stay.intime + 12 * H and rate[12] < 0.5 else 1


def stages(tables):
    out = {}
    for s in tables.stays:
        scr, urine = tables.creatinine[s.stay_id], tables.urine[s.stay_id]
        a = max((creatinine_stage(scr, r) for r in scr), default=0)
        b = max((urine_stage(urine, r, s) for r in urine), default=0)
        out[s.stay_id] = (a, b, max(a, b))
    return out


def test_severity_stages(tables):
    want = stages(tables)
    assert {r[0]: tuple(r)[1:] for r in tables.run(jobs.aki_severity_stages_job).collect()} == want
    injured = {s.stay_id: any(r.is_aki for r in tables.labels[s.stay_id]) for s in tables.stays}
    assert injured == {stay: stage > 0 for stay, (_, _, stage) in want.items()}


def test_outcomes_by_stage(tables):
    died = {r.id: moment(r.deceasedDateTime) for r in tables.raw["patients"].collect()}
    groups, stage = defaultdict(list), stages(tables)
    for s in tables.stays:
        if s.intime and s.outtime:
            death = died.get(s.patient_id)
            back = any(
                o.patient_id == s.patient_id and o.stay_id != s.stay_id and o.intime and s.outtime < o.intime <= s.outtime + 7 * DAY
                for o in tables.stays if s.patient_id
            )
            groups[stage[s.stay_id][2]].append(((s.outtime - s.intime) / H, bool(death and s.intime <= death <= s.intime + 30 * DAY), back))
    want = []
    for key, rows in groups.items():
        n, deaths, returns = len(rows), sum(r[1] for r in rows), sum(r[2] for r in rows)
        want.append((key, n, sum(r[0] for r in rows) / n, deaths, deaths / n, returns, returns / n))
    assert bag(tables.run(jobs.outcomes_by_aki_stage_job).collect()) == bag(want)
    assert any(r[5] for r in want)


def test_gold_stay_hours(tables):
    got = tables.run(jobs.gold_stay_hours_job)
    flags = history(tables)
    silver = jobs.silver(tables.spark, tables.folder, lake=tables.lake)
    vitals = {(r.stay_id, r.hour): tuple(r)[2:] for r in vitals_hourly_grid_ffill(silver.get("silver_vitals"), silver.get("silver_stays")).collect()}
    want = []
    for s in tables.stays:
        scr = tables.creatinine[s.stay_id]
        urine, aki = ([r for r in rows[s.stay_id] if r.charttime] for rows in (tables.urine, tables.labels))
        for hour in hours(s):
            t = hour + H
            past = [(r.charttime, r.valuenum) for r in scr if r.charttime < t]
            volumes = [r.urine_volume for r in urine if t - DAY <= r.charttime < t]
            want.append((
                s.stay_id, hour, *vitals[s.stay_id, hour], max(past)[1] if past else None,
                min((v for c, v in past if c >= t - 7 * DAY), default=None), sum(volumes) if volumes else None,
                s.age, s.gender, s.admission_weight, *flags[s.stay_id],
                any(r.is_aki and r.charttime < t for r in aki), any(r.is_aki and t <= r.charttime < t + DAY for r in aki),
            ))
    assert bag(got.collect()) == bag(want)
    assert tables.lake.table("gold_stay_hours").count() == len(want)


def test_medication_exposures(tables):
    given = defaultdict(list)
    for r in set(map(tuple, tables.raw["medications"].collect())):
        row = dict(zip(tables.raw["medications"].columns, r))
        drug = re.search(r"'code':\s*'?([a-zA-Z0-9.]+)", row["medicationCodeableConcept"] or "")
        start, end = (moment(row["effectivePeriod"], key) for key in ("start", "end"))
        if reference(row["context"]) and drug and start and end and start <= end:
            given[reference(row["context"]), drug[1]].append((start, end))
    want = []
    for key, periods in given.items():
        runs = []
        for start, end in sorted(periods):
            if runs and start <= runs[-1][1]:
                runs[-1][1:] = [max(runs[-1][1], end), runs[-1][2] + 1]
            else:
                runs.append([start, end, 1])
        want += [(*key, *run) for run in runs]
    assert bag(tables.run(jobs.silver_medications_job).collect()) == bag(want)
    assert any(r[-1] > 1 for r in want)


def test_standard_units(spark):
    """Every unit and every problem; the results are made up for the test."""
    columns = "id string, code string, valueQuantity string"
    labs = [("1", "50912", "{'value': 1.2, 'unit': 'mg/dL'}"), ("2", "226559", "{'value': 1, 'unit': 'mL'}"), ("3", "50912", None)]
    outputs = [("4", "226560", "{'value': 30, 'unit': ' ML '}"), ("5", "50912", "{'value': 1, 'unit': 'mg/dL'}")]
    creatinine = ["µmol/L", "μmol/l", "UMOL/L", "mmol/L", "mL", "U/L"]
    outside = [(f"c{i}", "50912", f"{{'value': 88.4, 'unit': '{unit}'}}") for i, unit in enumerate(creatinine)]
    outside += [("u0", "226559", "{'value': 2, 'unit': 'L'}"), ("u1", "226559", "{'value': 2, 'unit': 'g'}"), ("u2", "226559", "{'value': None, 'unit': 'L'}")]
    outside += [("u3", "226559", "{'value': 2, 'unit': None}"), ("u4", "226559", "{'value': 2}"), ("u5", "226559", "{'value': 2, 'unit': '  '}"), ("x", "1", None)]
    frames = [spark.createDataFrame(rows, columns) for rows in (labs, outputs, outside)]
    got = {r.id: (r.source, r.quantity, r.value_std, r.problem) for r in measurements_in_standard_units(*frames).collect()}
    lab, out, far = "labevents", "outputevents", "outside_results"
    want = {"1": (lab, "creatinine", 1.2, None), "3": (lab, "creatinine", None, "no_value"), "4": (out, "urine", 30.0, None)}
    want |= {f"c{i}": (far, "creatinine", v, None) for i, v in enumerate([1.0, 1.0, 1.0, 88.4 * 1000 / 88.4])}
    want |= {f"c{i}": (far, "creatinine", None, "wrong_unit") for i in (4, 5)}
    want |= {"u0": (far, "urine", 2000.0, None), "u1": (far, "urine", None, "wrong_unit"), "u2": (far, "urine", None, "no_value")}
    want |= {f"u{i}": (far, "urine", None, "no_unit") for i in (3, 4, 5)}
    assert got == want
