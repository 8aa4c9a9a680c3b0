"""How severe kidney injury became in each ICU stay, and what followed it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import interval_lit, micros_between, parse_time
from .intervals import attach_by_chunk, interval_join, rolling_range
from .kidney import CHUNK_FRAMES

_MICROS_PER_HOUR = 3_600_000_000.0


def creatinine_stages(creatinine: DataFrame) -> DataFrame:
    """Each creatinine row's severity stage, 0 to 3: stay_id, charttime, stage.

    The ratio to the lowest value of the last seven days gives stage 2 from 2.0 on and stage 3
    from 3.0 on. A value of 4 mg/dL or more is stage 3 if either injury criterion holds; the
    criteria alone are stage 1.
    """
    rolled = rolling_range(
        creatinine.select("stay_id", "charttime", "valuenum"), "stay_id", "charttime",
        {"__spike": ("min", "valuenum", C.SPIKE_WINDOW), "__ratio": ("min", "valuenum", C.RATIO_WINDOW)},
        chunk=CHUNK_FRAMES * C.RATIO_WINDOW,
    )
    value, ratio = F.col("valuenum"), F.try_divide("valuenum", "__ratio")
    flagged = F.coalesce(ratio >= C.RATIO_FACTOR, F.lit(False)) | F.coalesce(value - F.col("__spike") >= C.SPIKE_RISE, F.lit(False))
    stage = (
        F.when((ratio >= C.STAGE_3_RATIO) | (flagged & (value >= C.STAGE_3_CREATININE)), 3)
        .when(ratio >= C.STAGE_2_RATIO, 2).when(flagged, 1).otherwise(0)
    )
    return rolled.select("stay_id", "charttime", stage.alias("stage"))


def urine_stages(urine: DataFrame, stays: DataFrame) -> DataFrame:
    """Each urine reading's severity stage, 0 to 3: stay_id, charttime, stage.

    Where output is low over six hours, it is stage 2 if it is low over twelve hours as well,
    and stage 3 if it is below 0.3 mL/kg/h over a day, or nothing over twelve hours. A longer
    window counts once the stay has lasted as long. Without a usable weight the stage is 0.
    """
    hours = {n: timedelta(hours=n) for n in (C.URINE_WINDOW_HOURS, 12, 24)}
    summed = rolling_range(
        urine.select("stay_id", "charttime", "urine_volume"), "stay_id", "charttime",
        {f"__sum_{n}": ("sum", "urine_volume", width) for n, width in hours.items()},
        chunk=CHUNK_FRAMES * max(hours.values()), keep_chunk=True,
    )
    weight = F.nullif(F.col("admission_weight"), F.lit(0.0)).alias("__weight")
    rows = attach_by_chunk(summed, stays.select("stay_id", F.col("intime").alias("__intime"), weight), "stay_id")

    def since(n: int):
        return F.col("charttime") >= F.col("__intime") + interval_lit(hours[n])

    def low(n: int, rate: float):
        return since(n) & (F.try_divide(F.try_divide(F.col(f"__sum_{n}"), F.col("__weight")), F.lit(float(n))) < rate)

    nothing = since(12) & (F.col("__sum_12") <= 0)
    stage = (
        F.when(~F.coalesce(low(C.URINE_WINDOW_HOURS, C.URINE_RATE), F.lit(False)), 0)
        .when(low(24, C.STAGE_3_URINE_RATE) | nothing, 3).when(low(12, C.URINE_RATE), 2).otherwise(1)
    )
    return rows.select("stay_id", "charttime", stage.alias("stage"))


def aki_severity_stages(stays: DataFrame, creatinine: DataFrame, urine: DataFrame) -> DataFrame:
    """Highest stage of each stay by creatinine, by urine output and of both; 0 without readings."""
    highest = lambda rows, name: rows.groupBy("stay_id").agg(F.max("stage").alias(name))
    by_creatinine, by_urine = F.coalesce("creatinine_stage", F.lit(0)), F.coalesce("urine_stage", F.lit(0))
    return (
        stays.select("stay_id")
        .join(highest(creatinine_stages(creatinine), "creatinine_stage"), "stay_id", "left")
        .join(highest(urine_stages(urine, stays), "urine_stage"), "stay_id", "left")
        .select(
            "stay_id", by_creatinine.alias("creatinine_stage"), by_urine.alias("urine_stage"),
            F.greatest(by_creatinine, by_urine).alias("aki_stage"),
        )
    )


def returns_to_care(stays: DataFrame, within: timedelta = C.RETURN_WINDOW) -> DataFrame:
    """Ids of stays whose patient begins another one within a week after they end."""
    known = stays.where(F.col("patient_id") != "")
    ends = known.select(
        "patient_id", F.col("stay_id").alias("left_stay"), F.col("outtime").alias("left_at"),
        (F.col("outtime") + interval_lit(within)).alias("until"),
    )
    met = interval_join(
        known.select("patient_id", "stay_id", "intime"), ends, key="patient_id", time="intime", start="left_at", end="until"
    )
    return met.where("intime > left_at and stay_id != left_stay").select(F.col("left_stay").alias("stay_id")).distinct()


def outcomes_by_aki_stage(stays: DataFrame, stages: DataFrame, patients: DataFrame) -> DataFrame:
    """Length of stay, deaths within 30 days of admission and returns within 7 days of leaving,
    for each severity stage. Stays without a known beginning or end are left out."""
    died = patients.where(F.col("deceasedDateTime").isNotNull() & (F.col("id") != "")).select(
        F.col("id").cast("string").alias("patient_id"), parse_time("deceasedDateTime").alias("died")
    )
    ended = stays.where("intime is not null and outtime is not null").select("stay_id", "patient_id", "intime", "outtime")
    back = returns_to_care(stays).withColumn("returned", F.lit(True))
    rows = ended.join(stages.select("stay_id", "aki_stage"), "stay_id").join(died, "patient_id", "left").join(back, "stay_id", "left")
    death = F.col("died").between(F.col("intime"), F.col("intime") + interval_lit(C.DEATH_WINDOW))
    hours = micros_between("intime", "outtime") / F.lit(_MICROS_PER_HOUR)
    counts = rows.groupBy("aki_stage").agg(
        F.count(F.lit(1)).alias("stays"), F.avg(hours).alias("mean_icu_hours"),
        F.count_if(death).alias("deaths_30d"), F.count_if("returned").alias("returns_7d"),
    )
    return counts.select(
        "aki_stage", "stays", "mean_icu_hours", "deaths_30d", (F.col("deaths_30d") / F.col("stays")).alias("death_rate"),
        "returns_7d", (F.col("returns_7d") / F.col("stays")).alias("return_rate"),
    )
