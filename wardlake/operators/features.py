"""Model-ready features per ICU stay: first-day means, hourly pivots, as-of lookups,
forward-filled hourly grids, daily creatinine statistics and trend slopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import hour_floor, micros_between
from .intervals import interval_join
from .outcomes import day_index, stay_flags

_MICROS_PER_DAY = 86_400_000_000.0


def _type_mean(vital: str):
    return F.avg(F.when(F.col("vital_type") == vital, F.col("valuenum")))


def first_day_vital_means(vitals: DataFrame, stays: DataFrame, hours: int = 24) -> DataFrame:
    """Mean heart rate, MAP and BUN per stay over ``[intime, intime + hours)``."""
    # Interval join keyed by stay: readings meet their stay only in the day buckets of
    # the first-day window, so a long, densely charted stay is not shuffled to one task.
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    windows = stays.select("stay_id", F.col("intime").alias("w_start"), (F.col("intime") + span).alias("w_end"))
    j = interval_join(
        vitals.select("stay_id", "charttime", "valuenum", "vital_type"), windows,
        key="stay_id", time="charttime", start="w_start", end="w_end", how="inner", window_cols=["w_end"],
    ).where(F.col("charttime") < F.col("w_end"))
    return j.groupBy("stay_id").agg(
        _type_mean("heart_rate").alias("hr_mean_24h"),
        _type_mean("map").alias("map_mean_24h"),
        _type_mean("bun").alias("bun_mean_24h"),
    )


def stay_feature_table(
    stays: DataFrame,
    comorbidities: DataFrame,
    baselines: DataFrame,
    vitals: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """One row per stay: demographics, weight, history flags, baseline, first-day vitals, label."""
    base = stay_flags(stays.select("stay_id", "patient_id", "age", "gender", "admission_weight"), comorbidities)
    out = (
        base.join(baselines.select("stay_id", "baseline_creatinine"), "stay_id", "left")
        .join(first_day_vital_means(vitals, stays), "stay_id", "left")
        .join(summary.select("stay_id", "any_aki"), "stay_id", "left")
    )
    return out.select(
        "stay_id", "age", "gender", "admission_weight", *C.HISTORY_FLAGS,
        "baseline_creatinine", "hr_mean_24h", "map_mean_24h", "bun_mean_24h",
        F.coalesce(F.col("any_aki"), F.lit(False)).alias("any_aki"),
    )


def vitals_hourly_pivot(vitals: DataFrame) -> DataFrame:
    """Hourly mean of each vital type per stay, with the number of readings in the hour."""
    v = vitals.where(F.col("charttime").isNotNull()).withColumn("hour", hour_floor("charttime"))
    return v.groupBy("stay_id", "hour").agg(
        _type_mean("heart_rate").alias("heart_rate"),
        _type_mean("map").alias("map"),
        _type_mean("bun").alias("bun"),
        F.count(F.lit(1)).alias("readings"),
    )


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    kind: str,
    value: str,
    kinds: dict[str, str],
) -> DataFrame:
    """For each left row, the latest right value of each kind at or before its time.

    ``kinds`` maps a right ``kind`` value to an output column. Among right rows tied at
    that latest time the largest value wins; a NULL left time gets NULLs. Left rows are
    kept one for one, repeats included.

    The lookup is split by day so a heavy key never lands in a single task: rows are
    matched first within ``(key, day)`` (an ordered pass over one day), and the value
    from earlier days comes from a per-day summary whose ordered pass runs over one row
    per (key, day), a small table.
    """
    day = F.unix_date(F.to_date(F.col(time)))
    names = list(kinds.values())
    r = right.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull())
    r = r.where(F.col(kind).isin(list(kinds)))

    # Same-day pass: right rows (order 0) before left rows (order 1) at equal times,
    # right rows ascending by value so the last one is the largest.
    lcols = left.columns
    l_tagged = left.select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("__k"), F.col(time).alias("__t"), day.alias("__day"),
        F.lit(1).alias("__order"), F.lit(None).cast("string").alias("__kind"),
        F.lit(None).cast("double").alias("__v"),
    )
    r_tagged = r.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
        F.col(key).alias("__k"), F.col(time).alias("__t"), day.alias("__day"),
        F.lit(0).alias("__order"), F.col(kind).cast("string").alias("__kind"),
        F.col(value).cast("double").alias("__v"),
    )
    w_day = (
        Window.partitionBy("__k", "__day")
        .orderBy("__t", "__order", "__v")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    same_day = l_tagged.unionByName(r_tagged).select(
        "*",
        *[F.last(F.when(F.col("__kind") == k, F.col("__v")), ignorenulls=True).over(w_day).alias(f"__sd_{n}")
          for k, n in kinds.items()],
    ).where(F.col("__order") == 1)

    # Earlier-day carry: the last value per (key, day, kind), then the latest of it over
    # strictly earlier days.
    daily = (
        r.groupBy(F.col(key).alias("__k"), day.alias("__day"))
        .agg(*[F.max(F.when(F.col(kind) == k, F.struct(F.col(time).alias("t"), F.col(value).cast("double").alias("v"))))
               .getField("v").alias(f"__d_{n}") for k, n in kinds.items()])
    )
    left_days = left.where(F.col(time).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), day.alias("__day")
    ).distinct()
    grid = daily.unionByName(left_days, allowMissingColumns=True)
    w_prev = Window.partitionBy("__k").orderBy("__day").rangeBetween(Window.unboundedPreceding, -1)
    carry = grid.groupBy("__k", "__day").agg(*[F.max(f"__d_{n}").alias(f"__d_{n}") for n in names]).select(
        "__k", "__day",
        *[F.last(f"__d_{n}", ignorenulls=True).over(w_prev).alias(f"__c_{n}") for n in names],
    )
    out = same_day.join(carry, ["__k", "__day"], "left")
    null_time = F.col("__t").isNull()
    return out.select(
        *[F.col(c) for c in lcols],
        *[F.when(null_time, F.lit(None).cast("double"))
          .otherwise(F.coalesce(F.col(f"__sd_{n}"), F.col(f"__c_{n}"))).alias(n) for n in names],
    )


def labels_with_last_vitals(labels: DataFrame, vitals: DataFrame) -> DataFrame:
    """Each label row with the stay's latest heart rate, MAP and BUN at or before its time."""
    l = labels.select("stay_id", "charttime", "is_aki")
    out = asof_latest(
        l, vitals, key="stay_id", time="charttime", kind="vital_type", value="valuenum",
        kinds={"heart_rate": "last_heart_rate", "map": "last_map", "bun": "last_bun"},
    )
    return out.select("stay_id", "charttime", "is_aki", "last_heart_rate", "last_map", "last_bun")


def urine_hourly_rate(urine: DataFrame, stays: DataFrame) -> DataFrame:
    """Hourly urine output per stay in mL and in mL/kg/h (NULL without a usable weight)."""
    hourly = (
        urine.where(F.col("charttime").isNotNull())
        .groupBy("stay_id", hour_floor("charttime").alias("hour"))
        .agg(F.sum("urine_volume").alias("urine_ml"))
    )
    w = stays.select(F.col("stay_id").alias("s_stay_id"),
                     F.nullif(F.col("admission_weight"), F.lit(0.0)).alias("w"))
    j = hourly.join(w, hourly["stay_id"] == w["s_stay_id"], "left")
    return j.select("stay_id", "hour", "urine_ml", F.try_divide(F.col("urine_ml"), F.col("w")).alias("ml_per_kg_h"))


def _with_intime(creatinine: DataFrame, stays: DataFrame) -> DataFrame:
    s = stays.select(F.col("stay_id").alias("s_stay_id"), "intime")
    return creatinine.join(s, creatinine["stay_id"] == s["s_stay_id"], "inner").drop("s_stay_id")


def creatinine_daily_stats(creatinine: DataFrame, stays: DataFrame) -> DataFrame:
    """Count, min, max and mean creatinine per stay and day since admission."""
    j = _with_intime(creatinine, stays)
    return (
        j.select("stay_id", day_index(F.col("intime"), F.col("charttime")).alias("day"), "valuenum")
        .where(F.col("day").isNotNull())
        .groupBy("stay_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("valuenum").alias("min_scr"),
            F.max("valuenum").alias("max_scr"),
            F.avg("valuenum").alias("mean_scr"),
        )
    )


def creatinine_trend_slope(creatinine: DataFrame, stays: DataFrame) -> DataFrame:
    """Least-squares slope (mg/dL per day) and intercept of creatinine per stay.

    Built from partial sums, so a stay's rows are never gathered in one place; stays
    with fewer than two distinct times get no row.
    """
    j = _with_intime(creatinine, stays)
    x = micros_between(F.col("intime"), F.col("charttime")).cast("double") / F.lit(_MICROS_PER_DAY)
    pts = j.select("stay_id", x.alias("x"), F.col("valuenum").alias("y")).where(F.col("x").isNotNull())
    agg = pts.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    # A constant series has slope exactly 0 and intercept equal to its value; the moment
    # formulas would leave rounding residue of order 1e-15 there.
    flat = F.col("y_min") == F.col("y_max")
    return agg.where(F.col("x_min") < F.col("x_max")).select(
        "stay_id", "n",
        F.when(flat, F.lit(0.0)).otherwise(F.col("slope")).alias("slope"),
        F.when(flat, F.col("y_min")).otherwise(F.col("intercept")).alias("intercept"),
    )


def vitals_hourly_grid_ffill(vitals: DataFrame, stays: DataFrame) -> DataFrame:
    """Hourly grid per stay from the hour of intime to the hour of outtime, each vital's
    hourly mean carried forward from the latest earlier hour that had one."""
    s = stays.where(F.col("intime").isNotNull() & F.col("outtime").isNotNull())
    start = hour_floor("intime")
    stop = hour_floor("outtime")
    grid = s.where(stop >= start).select(
        "stay_id",
        F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    hourly = vitals_hourly_pivot(vitals).drop("readings")
    j = grid.join(hourly, ["stay_id", "hour"], "left")
    w = Window.partitionBy("stay_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        "stay_id", "hour",
        *[F.last(v, ignorenulls=True).over(w).alias(v) for v in C.VITAL_TYPES],
    )
