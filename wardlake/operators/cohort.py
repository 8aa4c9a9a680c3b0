"""Cohort tables: stays, creatinine, urine output, vitals and comorbidities.

All are plain DataFrame plans. Filters on the raw item code run before parsing so they
reach the Parquet scan; grouped aggregates use Spark's partial (map-side) aggregation, so
a heavy stay or patient is pre-aggregated before the shuffle; interval joins go through
:func:`interval_join`, which spreads a heavy patient across day buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import (
    contains_any,
    interval_lit,
    parse_time,
    quantity_value,
    quoted_after,
    reference_id,
    starts_with_any,
)
from .flatten import conditions_flatten, events_flatten
from .intervals import interval_join


def observations_by_code(obs: DataFrame, codes=C.CREATININE_CODES) -> DataFrame:
    """Keep rows whose raw code text contains any listed item code (NULL code dropped)."""
    return obs.where(contains_any("code", codes))


def admission_weights(chartevents: DataFrame, code: str = C.ADMISSION_WEIGHT_CODE) -> DataFrame:
    """Mean admission weight (kg) per stay; NULL weights ignored, zeros and repeats counted."""
    rows = chartevents.where(F.col("code").contains(code)).select(
        reference_id("encounter").alias("stay_id"),
        quantity_value("valueQuantity").alias("weight"),
    )
    return (
        rows.where(F.col("stay_id").isNotNull())
        .groupBy("stay_id")
        .agg(F.avg("weight").alias("admission_weight"))
    )


def silver_stays(encounters_flat: DataFrame, patients_flat: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per encounter with gender, age in calendar years and admission weight.

    Age is year(intime) - year(birth_date), so born 2000-12-31 and admitted 2020-01-01 is 20.
    """
    e = encounters_flat.alias("e")
    p = patients_flat.select("patient_id", "gender", "birth_date").alias("p")
    w = weights.alias("w")
    return (
        e.join(p, F.col("e.patient_id") == F.col("p.patient_id"), "left")
        .join(w, F.col("e.stay_id") == F.col("w.stay_id"), "left")
        .select(
            F.col("e.stay_id").alias("stay_id"),
            F.col("e.patient_id").alias("patient_id"),
            F.col("p.gender").alias("gender"),
            (F.year("e.intime") - F.year("p.birth_date")).cast("bigint").alias("age"),
            F.col("e.intime").alias("intime"),
            F.col("e.outtime").alias("outtime"),
            F.col("w.admission_weight").alias("admission_weight"),
        )
    )


def stay_windows(stays: DataFrame, lookback: timedelta = C.STAY_LOOKBACK) -> DataFrame:
    """Stay windows ``[intime - lookback, outtime]`` keyed by patient_id."""
    return stays.select(
        "patient_id",
        F.col("stay_id").alias("window_stay_id"),
        (F.col("intime") - interval_lit(lookback)).alias("window_start"),
        F.col("outtime").alias("window_end"),
    )


def creatinine_rows(labevents: DataFrame, codes=C.CREATININE_CODES) -> DataFrame:
    """The lab rows, as exported, that hold a creatinine result."""
    return labevents.where(contains_any("code", codes) & F.col("valueQuantity").isNotNull())


def creatinine_labs(labevents: DataFrame, codes=C.CREATININE_CODES) -> DataFrame:
    """Creatinine results with a parsed value: patient_id, stay_id, charttime, valuenum, code."""
    return events_flatten(creatinine_rows(labevents, codes)).where(F.col("valuenum").isNotNull())


def silver_creatinine(
    labevents: DataFrame,
    stays: DataFrame,
    codes=C.CREATININE_CODES,
    lookback: timedelta = C.STAY_LOOKBACK,
) -> DataFrame:
    """Every creatinine result paired with every stay of its patient whose window covers it.

    The lab's own encounter is ignored; unmatched labs are dropped and a lab in two
    windows gives two rows.
    """
    labs = creatinine_labs(labevents, codes).select("patient_id", "charttime", "valuenum")
    joined = interval_join(
        labs,
        stay_windows(stays, lookback),
        key="patient_id",
        time="charttime",
        start="window_start",
        end="window_end",
        how="inner",
        window_cols=["window_stay_id"],
    )
    return joined.select(
        F.col("window_stay_id").alias("stay_id"), "patient_id", "charttime", "valuenum"
    )


def silver_urine_output(outputevents: DataFrame, codes=C.URINE_CODES) -> DataFrame:
    """Urine readings with a non-empty stay id and a parsed volume (mL)."""
    rows = outputevents.where(contains_any("code", codes)).select(
        reference_id("encounter").alias("stay_id"),
        parse_time("effectiveDateTime").alias("charttime"),
        quantity_value("valueQuantity").alias("urine_volume"),
    )
    return rows.where(
        F.col("stay_id").isNotNull() & (F.col("stay_id") != "") & F.col("urine_volume").isNotNull()
    )


def vitals_classify(chartevents: DataFrame, labevents: DataFrame, code_map=C.VITAL_CODES) -> DataFrame:
    """Chart and lab readings labelled heart_rate, map or bun (first match wins)."""
    return labelled_vitals(chartevents, code_map).unionByName(labelled_vitals(labevents, code_map))


def labelled_vitals(events: DataFrame, code_map=C.VITAL_CODES) -> DataFrame:
    """The labelled readings of one table of events."""
    readings = events_flatten(events.where(contains_any("code", [code for code, _ in code_map])))
    vital = None
    for code, name in code_map:
        vital = (F.when(F.col("code").contains(code), F.lit(name)) if vital is None
                 else vital.when(F.col("code").contains(code), F.lit(name)))
    return (
        readings.withColumn("vital_type", vital)
        .where(F.col("vital_type").isNotNull() & F.col("valuenum").isNotNull())
        .select("stay_id", "patient_id", "charttime", "valuenum", "vital_type")
    )


def silver_vitals(classified: DataFrame, stays: DataFrame, lookback: timedelta = C.STAY_LOOKBACK) -> DataFrame:
    """Readings tied to stays: own stay id, else every stay whose window covers the time.

    A reading with its own id still repeats once per covering stay (at least once); an
    own id of '' gets no fallback and is dropped with NULL ids.
    """
    joined = interval_join(
        classified,
        stay_windows(stays, lookback),
        key="patient_id",
        time="charttime",
        start="window_start",
        end="window_end",
        how="left",
        window_cols=["window_stay_id"],
    )
    stay_id = F.coalesce(F.col("stay_id"), F.col("window_stay_id"))
    return (
        joined.select(stay_id.alias("stay_id"), "charttime", "valuenum", "vital_type")
        .where(F.col("stay_id").isNotNull() & (F.col("stay_id") != ""))
    )


def comorbidity_flags(conditions_flat: DataFrame, rules=C.ICD_RULES, *also: str) -> DataFrame:
    """Per-row 0/1 history flags from ICD-9/ICD-10 prefixes (case-sensitive, dots kept), with
    the patient and any other columns named."""
    system = F.col("icd_system")
    code = F.col("icd_code")
    is9 = system.endswith(C.ICD9_SUFFIX)
    is10 = system.endswith(C.ICD10_SUFFIX)
    flags = []
    for flag, p9, p10 in rules:
        hit = (is9 & starts_with_any(code, p9)) | (is10 & starts_with_any(code, p10))
        flags.append(F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias(flag))
    return conditions_flat.select("patient_id", *also, *flags)


def silver_comorbidities(conditions_flat: DataFrame, rules=C.ICD_RULES) -> DataFrame:
    """Six history flags per patient: 1 if any diagnosis of the patient matches the rule."""
    per_row = comorbidity_flags(conditions_flat, rules)
    names = [r[0] for r in rules]
    return per_row.groupBy("patient_id").agg(*[F.max(n).cast("int").alias(n) for n in names])


def comorbidities_before_stay(stays: DataFrame, conditions: DataFrame, admissions: DataFrame, rules=C.ICD_RULES) -> DataFrame:
    """History flags of each stay from hospital admissions that ended before it began.

    A flag holds from the end of the first admission with a matching diagnosis on, so each
    patient needs only that time per flag. Diagnoses without a known end of admission, and
    stays without patient or admission time, give 0.
    """
    names = [r[0] for r in rules]
    coded = conditions_flatten(conditions, reference_id("encounter").alias("admission_id"))
    flags = comorbidity_flags(coded, rules, "admission_id")
    matched = flags.where(F.greatest(*names) == 1).groupBy("patient_id", "admission_id").agg(*(F.max(n).alias(n) for n in names))
    texts = admissions.select(F.col("id").cast("string").alias("admission_id"), quoted_after("period", "end").alias("__end"))
    ends = texts.select("admission_id", parse_time("__end").alias("ended")).where(F.col("ended").isNotNull())
    since = matched.join(ends, "admission_id").groupBy("patient_id").agg(
        *(F.min(F.when(F.col(n) == 1, F.col("ended"))).alias(n) for n in names)
    )
    known = [F.when(F.col(n) <= F.col("intime"), 1).otherwise(0).alias(n) for n in names]
    return stays.select("stay_id", "patient_id", "intime").join(since, "patient_id", "left").select("stay_id", *known)
