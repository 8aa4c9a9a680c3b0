"""Hour-by-hour tables of ICU stays: the state of kidney injury, and predictors with a target."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import hour_floor
from .intervals import carry, rolling_range
from .kidney import CHUNK_FRAMES

CRITERIA = ("criteria_absolute_spike", "criteria_relative_rolling", "criteria_urine_output")

_HOUR = timedelta(hours=1)


def hour_grid(stays: DataFrame) -> DataFrame:
    """stay_id and hour, from the hour of admission to the hour of discharge."""
    first, last = hour_floor("intime"), hour_floor("outtime")
    hours = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))
    return stays.where(first <= last).select("stay_id", hours.alias("hour"))


def kdigo_labels_by_stay_hour(labels: DataFrame, stays: DataFrame) -> DataFrame:
    """Injury state for every hour of every stay, each criterion carried forward by itself.

    An hour takes a criterion from its own readings, true before false, or else from the hour
    before. Readings outside the stay's hours are ignored. ``label_rows`` counts the readings.
    """
    hourly = labels.groupBy("stay_id", hour_floor("charttime").alias("hour")).agg(
        *(F.max(c).alias(f"own_{c}") for c in CRITERIA), F.count(F.lit(1)).alias("label_rows")
    )
    rows = hour_grid(stays).join(hourly, ["stay_id", "hour"], "left")
    carried = carry(rows, "stay_id", "hour", {c: f"own_{c}" for c in CRITERIA})
    any_true = reduce(lambda a, b: a | b, (F.coalesce(c, F.lit(False)) for c in CRITERIA))
    return carried.select(
        "stay_id", "hour", *CRITERIA, any_true.alias("is_aki"), F.coalesce("label_rows", F.lit(0)).cast("bigint").alias("label_rows")
    )


def gold_stay_hours(
    vitals_grid: DataFrame, stays: DataFrame, creatinine: DataFrame, urine: DataFrame, labels: DataFrame, history: DataFrame
) -> DataFrame:
    """Predictors known at the end of each stay hour, and whether injury follows within a day.

    ``vitals_grid`` has the hours with vitals carried forward, ``history`` the flags per stay.
    The time of prediction is a full hour, so readings can be summed up by hour first: what is
    known by then lies in that hour or earlier ones, and the target in later ones.
    """
    by_hour = ["stay_id", hour_floor("charttime").alias("hour")]
    timed = lambda df: df.where(F.col("charttime").isNotNull())
    latest = F.max(F.struct("charttime", "valuenum")).getField("valuenum")
    parts = [
        vitals_grid.withColumn("asked", F.lit(True)),
        timed(creatinine).groupBy(*by_hour).agg(latest.alias("scr"), F.min("valuenum").alias("low_scr")),
        timed(urine).groupBy(*by_hour).agg(F.sum("urine_volume").alias("urine")),
        timed(labels).where("is_aki").groupBy(*by_hour).agg(F.max(hour_floor("charttime")).alias("aki_hour")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Every part has an hour once, so the only value of a column is its maximum.
    values = [c for c in stacked.columns if c not in ("stay_id", "hour")]
    hours = stacked.groupBy("stay_id", "hour").agg(*(F.max(c).alias(c) for c in values))
    rolled = rolling_range(
        hours, "stay_id", "hour",
        {"min_scr_7d": ("min", "low_scr", C.RATIO_WINDOW - _HOUR), "urine_ml_24h": ("sum", "urine", 23 * _HOUR)},
        chunk=CHUNK_FRAMES * C.RATIO_WINDOW,
    )
    known = carry(rolled, "stay_id", "hour", {"last_scr": "scr", "last_aki": "aki_hour"})
    ahead = carry(known, "stay_id", "hour", {"next_aki": "aki_hour"}, backward=True).where("asked")
    soon = F.coalesce(F.col("next_aki") <= F.col("hour") + F.expr("INTERVAL 24 HOURS"), F.lit(False))
    return (
        ahead.join(stays.select("stay_id", "age", "gender", "admission_weight"), "stay_id").join(history, "stay_id")
        .select(
            "stay_id", "hour", *C.VITAL_TYPES, "last_scr", "min_scr_7d", "urine_ml_24h", "age", "gender", "admission_weight",
            *C.HISTORY_FLAGS, F.col("last_aki").isNotNull().alias("aki_so_far"), soon.alias("aki_next_24h"),
        )
    )
