"""Data-quality and cohort-structure reports over the raw exports and the stays.

Counts are grouped before any join wherever a key can be heavy: events are first reduced
to (referenced id, row count) pairs with a partial aggregate, so a patient holding a large
share of all rows becomes one small row before the shuffle of an anti-join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import (
    hour_floor,
    interval_lit,
    micros_between,
    parse_time,
    quantity_value,
    quoted_after,
    reference_id,
)
from .cohort import creatinine_labs, stay_windows
from .intervals import interval_join
from .outcomes import hours_between


def orphan_references(
    encounters: DataFrame,
    patients: DataFrame,
    events: dict[str, DataFrame],
) -> DataFrame:
    """Rows whose stay or patient reference names no encounter or patient.

    ``events`` maps a table name (chartevents, labevents, outputevents) to its raw rows.
    """
    stay_ids = encounters.select(F.col("id").cast("string").alias("ref")).distinct()
    patient_ids = patients.select(F.col("id").cast("string").alias("ref")).distinct()

    def count_orphans(table: str, df: DataFrame, column: str, kind: str, known: DataFrame) -> DataFrame:
        refs = (
            df.select(reference_id(column).alias("ref"))
            .where(F.col("ref").isNotNull() & (F.col("ref") != ""))
            .groupBy("ref")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return refs.join(known, "ref", "left_anti").agg(F.sum("n").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.col("rows").cast("bigint")
        )

    parts = []
    for table, df in events.items():
        parts.append(count_orphans(table, df, "encounter", "stay", stay_ids))
        parts.append(count_orphans(table, df, "subject", "patient", patient_ids))
    parts.append(count_orphans("encounters", encounters, "subject", "patient", patient_ids))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: total and distinct rows, repeats, distinct ids and ids with differing rows."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        per_id = per_row.groupBy("id").agg(
            F.count(F.lit(1)).alias("__variants"), F.sum("__n").alias("__rows")
        )
        parts.append(
            per_id.agg(
                F.sum("__rows").alias("total_rows"),
                F.sum("__variants").alias("distinct_rows"),
                F.count(F.col("id")).alias("distinct_ids"),
                F.count_if((F.col("__variants") >= 2) & F.col("id").isNotNull()).alias("conflicting_ids"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                (F.coalesce(F.col("total_rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
                .cast("bigint").alias("repeated_rows"),
                F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
                F.col("conflicting_ids").cast("bigint").alias("conflicting_ids"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_lab_results(labevents: DataFrame) -> DataFrame:
    """Current version of each lab result id: latest issued time, then 'amended', then the
    greatest valueQuantity text (NULL lowest); exact repeats collapse.

    ``max`` over a struct whose leading fields are the ordering keys is a partial
    aggregate, so an id with many versions is reduced before the shuffle.
    """
    cols = labevents.columns
    rest = [c for c in cols]
    key = F.struct(
        parse_time("issued").alias("k_issued"),
        (F.col("status") == "amended").alias("k_amended"),
        F.col("valueQuantity").alias("k_value"),
        F.struct(*[F.col(c) for c in rest]).alias("row"),
    )
    best = labevents.groupBy("id").agg(F.max(key).alias("best"))
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in cols])


def lab_window_coverage(labevents: DataFrame, stays: DataFrame, lookback: timedelta = C.STAY_LOOKBACK) -> DataFrame:
    """How many creatinine results are covered by 0, 1, 2, ... stay windows of their patient.

    Results are first grouped by (patient, time) with their multiplicity, so each distinct
    lab moment is matched once.
    """
    labs = (
        creatinine_labs(labevents)
        .groupBy("patient_id", "charttime")
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    joined = interval_join(
        labs, stay_windows(stays, lookback), key="patient_id", time="charttime",
        start="window_start", end="window_end", how="left", window_cols=["window_stay_id"],
    )
    per_moment = joined.groupBy("patient_id", "charttime", "__m").agg(
        F.count("window_stay_id").cast("int").alias("covering")
    )
    return per_moment.groupBy("covering").agg(F.sum("__m").cast("bigint").alias("labs"))


def overlapping_stay_windows(stays: DataFrame, lookback: timedelta = C.STAY_LOOKBACK) -> DataFrame:
    """Pairs of stays of one patient whose windows ``[intime - 7 d, outtime]`` intersect.

    Each pair is found exactly once, as the later-starting window's start falling inside
    the earlier window: a point-in-interval join on (patient, day bucket), so only
    intersecting pairs are ever produced.
    """
    s = stays.where(
        F.col("patient_id").isNotNull() & F.col("intime").isNotNull() & F.col("outtime").isNotNull()
    ).select(
        "patient_id", "stay_id", "intime",
        (F.col("intime") - interval_lit(lookback)).alias("w_start"),
        F.col("outtime").alias("w_end"),
    )
    later = s.select(
        "patient_id",
        F.col("stay_id").alias("stay_b"),
        F.col("intime").alias("intime_b"),
        F.col("w_start").alias("start_b"),
        F.col("w_end").alias("end_b"),
    )
    earlier = s.select(
        "patient_id",
        F.col("stay_id").alias("stay_a"),
        F.col("intime").alias("intime_a"),
        F.col("w_start").alias("start_a"),
        F.col("w_end").alias("end_a"),
    )
    pairs = interval_join(
        later, earlier, key="patient_id", time="start_b", start="start_a", end="end_a",
        how="inner", window_cols=["stay_a", "intime_a", "start_a", "end_a"],
    )
    ordered = (F.col("intime_a") < F.col("intime_b")) | (
        (F.col("intime_a") == F.col("intime_b")) & (F.col("stay_a") < F.col("stay_b"))
    )
    return pairs.where(ordered & (F.col("start_a") <= F.col("end_b"))).select(
        "patient_id",
        "stay_a",
        "stay_b",
        hours_between(F.col("start_b"), F.least(F.col("end_a"), F.col("end_b"))).alias("overlap_hours"),
    )


def late_arrival_monitor(events: dict[str, DataFrame]) -> DataFrame:
    """Rows per delay band between event time and release time, per event table."""
    hour = 3_600_000_000
    parts = []
    for name, df in events.items():
        delay = micros_between(parse_time("effectiveDateTime"), parse_time("issued"))
        band = (
            F.when(delay.isNull(), "unknown")
            .when(delay < 0, "negative")
            .when(delay < hour, "<1h")
            .when(delay < 24 * hour, "1-24h")
            .when(delay < 7 * 24 * hour, "1-7d")
            .otherwise(">=7d")
        )
        parts.append(
            df.select(band.alias("delay_band"))
            .groupBy("delay_band")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "delay_band", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reference_problem(c: str):
    return F.when(F.col(c).isNull(), "null").when(reference_id(c) == "", "empty_reference")


def _time_problem(text):
    return F.when(text.isNull(), "null").when(parse_time(text).isNull(), "bad_time")


def bronze_parse_audit(encounters: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """Per table, field and problem, how many values the curated tables cannot use.

    Each table is scanned once: every problem count is a conditional count in one global
    aggregate, and the single result row is unpivoted into (field, problem, rows).
    """
    periods = encounters.select(
        "subject",
        quoted_after("period", "start").alias("__start"),
        quoted_after("period", "end").alias("__end"),
    )
    checks = {
        "encounters": (periods, [
            ("subject", _reference_problem("subject")),
            ("period.start", _time_problem(F.col("__start"))),
            ("period.end", _time_problem(F.col("__end"))),
        ]),
    }
    for name, df in events.items():
        checks[name] = (df, [
            ("subject", _reference_problem("subject")),
            ("encounter", _reference_problem("encounter")),
            ("effectiveDateTime", _time_problem(F.col("effectiveDateTime"))),
            ("valueQuantity", F.when(F.col("valueQuantity").isNull(), "null")
             .when(quantity_value("valueQuantity").isNull(), "no_value")),
        ])
    problems = ("null", "empty_reference", "bad_time", "no_value")
    parts = []
    for table, (df, fields) in checks.items():
        # Classify each value once, then count every (field, problem) in one aggregate.
        classified = df.select(*[problem.alias(f"f{i}") for i, (_, problem) in enumerate(fields)])
        aggs, labels = [], []
        for i, (field, _) in enumerate(fields):
            for p in problems:
                alias = f"c{len(aggs)}"
                aggs.append(F.count_if(F.col(f"f{i}") == p).alias(alias))
                labels.append((alias, field, p))
        row = classified.agg(*aggs)
        stack = ", ".join(f"'{f}', '{p}', {a}" for a, f, p in labels)
        parts.append(
            row.selectExpr(f"stack({len(labels)}, {stack}) AS (field, problem, rows)")
            .select(F.lit(table).alias("table_name"), "field", "problem", F.col("rows").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


def icd_code_frequencies(conditions_flat: DataFrame) -> DataFrame:
    """Rows and distinct patients per (coding system, code), compared exactly."""
    return conditions_flat.groupBy("icd_system", "icd_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("patient_id").alias("patients"),
    )


def comorbidity_prevalence(comorbidities: DataFrame) -> DataFrame:
    """Share of patients with diagnoses who carry each history flag."""
    long = comorbidities.unpivot([], list(C.HISTORY_FLAGS), "flag", "value")
    return long.groupBy("flag").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("value") == 1).alias("with_flag"),
    ).select("flag", "patients", "with_flag",
             (F.col("with_flag").cast("double") / F.col("patients")).alias("prevalence"))


def icu_hourly_census(stays: DataFrame) -> DataFrame:
    """Stays in the ICU and admissions for every hour of the record span (census > 0).

    A stay is in the census of hour h when intime < h + 1 h and outtime >= h, i.e. for the
    whole hours from the hour of intime to the hour of outtime. Each stay contributes a +1
    at its first hour and a -1 after its last, aggregated per hour. A running sum within
    each month, on top of the total of earlier months, gives the census at every hour where
    it changes, and it holds until the next change. Only one row per month is ordered in one
    place, and a stray date far from the others adds no hours without patients.
    """
    s = stays.where(F.col("intime").isNotNull() & F.col("outtime").isNotNull())
    first = hour_floor("intime")
    last = hour_floor("outtime")
    s = s.select(first.alias("h0"), last.alias("h1"))
    deltas = (
        s.where(F.col("h1") >= F.col("h0"))
        .select(F.explode(F.array(
            F.struct(F.col("h0").alias("hour"), F.lit(1).alias("d")),
            F.struct((F.col("h1") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.lit(-1).alias("d")),
        )).alias("e"))
        .groupBy(F.col("e.hour").alias("hour"))
        .agg(F.sum("e.d").alias("delta"))
    )
    admissions = s.groupBy(F.col("h0").alias("hour")).agg(F.count(F.lit(1)).alias("admissions"))
    changes = deltas.withColumn("month", F.year("hour") * 12 + F.month("hour"))
    by_month = Window.orderBy("month")
    months = changes.groupBy("month").agg(F.sum("delta").alias("total"), F.min("hour").alias("first")).select(
        "month", (F.sum("total").over(by_month) - F.col("total")).alias("before"),
        F.lead("first").over(by_month).alias("next_month"),
    )
    in_month = Window.partitionBy("month").orderBy("hour")
    spans = changes.join(months, "month").select(
        "hour", (F.col("before") + F.sum("delta").over(in_month)).alias("census"),
        F.coalesce(F.lead("hour").over(in_month), F.col("next_month")).alias("until"),
    )
    one = F.expr("INTERVAL 1 HOUR")
    census = spans.where(F.col("census") > 0).select(
        F.explode(F.sequence("hour", F.col("until") - one, one)).alias("hour"), "census"
    )
    return (
        census.join(admissions, "hour", "left")
        .select("hour", F.col("census").cast("bigint"),
                F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint").alias("admissions"))
    )


def icu_episode_merge(stays: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Merge a patient's stays separated by at most ``gap`` into care episodes."""
    s = stays.where(
        F.col("patient_id").isNotNull() & F.col("intime").isNotNull() & F.col("outtime").isNotNull()
    ).select("patient_id", "stay_id", "intime", "outtime")
    w_prev = Window.partitionBy("patient_id").orderBy("intime", "stay_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    w_run = Window.partitionBy("patient_id").orderBy("intime", "stay_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_end = F.max("outtime").over(w_prev)
    starts = s.withColumn(
        "new_episode",
        F.when(prev_end.isNull() | (F.col("intime") > prev_end + interval_lit(gap)), 1).otherwise(0),
    )
    numbered = starts.withColumn("episode", F.sum("new_episode").over(w_run))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("intime").alias("episode_start"),
        F.max("outtime").alias("episode_end"),
        F.count(F.lit(1)).alias("stays"),
        F.min(F.struct("intime", "stay_id")).getField("stay_id").alias("first_stay_id"),
    ).select("patient_id", "episode_start", "episode_end", "stays", "first_stay_id")
