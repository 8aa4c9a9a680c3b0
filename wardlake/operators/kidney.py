"""KDIGO acute kidney injury criteria and per-reading labels.

* baseline: the earliest creatinine in ``[intime - 7 d, intime + 24 h]`` (ties: lowest).
* absolute spike: ``value - min(last 48 h) >= 0.3``.
* relative rise: ``value / min(last 7 d) >= 1.5`` (NULL when the minimum is 0).
* low urine output: ``(sum(last 6 h) / weight) / 6 < 0.5`` and at least 6 h after
  admission, in SQL three-valued logic.

The rolling frames are closed time ranges that include rows tied with the current time.
They run through :func:`rolling_range` with time chunks, so a very long or very dense
stay is split over several tasks instead of one. All thresholds are compared in doubles
in the written order of operations.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import interval_lit
from .intervals import attach_by_chunk, interval_join, rolling_range

#: Width of a time chunk in frames. Only rows of a chunk's last frame are copied to the next.
CHUNK_FRAMES = 8



def silver_aki_baselines(
    creatinine: DataFrame,
    stays: DataFrame,
    lookback: timedelta = C.STAY_LOOKBACK,
    grace: timedelta = C.BASELINE_GRACE,
) -> DataFrame:
    """Earliest creatinine per stay in the baseline window; among ties the lowest value.

    ``min(struct(charttime, valuenum))`` picks that row with a partial aggregate, so no
    stay is sorted whole in one task.
    """
    windows = stays.select(
        "stay_id",
        (F.col("intime") - interval_lit(lookback)).alias("w_start"),
        (F.col("intime") + interval_lit(grace)).alias("w_end"),
    )
    rows = interval_join(
        creatinine.select("stay_id", "charttime", "valuenum"), windows,
        key="stay_id", time="charttime", start="w_start", end="w_end", how="inner", window_cols=["w_end"],
    )
    first = F.min(F.struct(F.col("charttime"), F.col("valuenum")))
    return rows.groupBy("stay_id").agg(first.getField("valuenum").alias("baseline_creatinine"))


def creatinine_criteria(
    creatinine: DataFrame,
    spike_window: timedelta = C.SPIKE_WINDOW,
    rise: float = C.SPIKE_RISE,
    ratio_window: timedelta = C.RATIO_WINDOW,
    ratio: float = C.RATIO_FACTOR,
    chunk: timedelta | None = None,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Each creatinine row with criteria_absolute_spike and criteria_relative_rolling.

    Both frames share one ordering, so they are computed in one window pass. With
    ``baselines`` the stay's baseline_creatinine is attached on the window's own
    partitioning (NULL when the stay has none).
    """
    chunk = chunk or CHUNK_FRAMES * max(spike_window, ratio_window)
    rolled = rolling_range(
        creatinine,
        partition="stay_id",
        order="charttime",
        aggregates={
            "__min_spike": ("min", "valuenum", spike_window),
            "__min_ratio": ("min", "valuenum", ratio_window),
        },
        chunk=chunk,
        keep_chunk=True,
    )
    extra = []
    if baselines is not None:
        rolled = attach_by_chunk(rolled, baselines.select("stay_id", "baseline_creatinine"), "stay_id")
        extra = ["baseline_creatinine"]
    v = F.col("valuenum")
    return rolled.select(
        *creatinine.columns,
        *extra,
        ((v - F.col("__min_spike")) >= F.lit(float(rise))).alias("criteria_absolute_spike"),
        (F.try_divide(v, F.col("__min_ratio")) >= F.lit(float(ratio))).alias(
            "criteria_relative_rolling"
        ),
    )


def creatinine_spike(creatinine: DataFrame, window: timedelta = C.SPIKE_WINDOW,
                     rise: float = C.SPIKE_RISE) -> DataFrame:
    """stay_id, charttime, valuenum and criteria_absolute_spike per creatinine row."""
    return creatinine_rises(creatinine, window, rise).select(
        "stay_id", "charttime", "valuenum", "criteria_absolute_spike"
    )


def creatinine_rises(creatinine: DataFrame, window: timedelta = C.SPIKE_WINDOW,
                     rise: float = C.SPIKE_RISE) -> DataFrame:
    """Each creatinine row with ``rise`` = value - minimum of the last ``window`` and the
    spike criterion ``rise >= threshold``."""
    rolled = rolling_range(
        creatinine, "stay_id", "charttime", {"__m": ("min", "valuenum", window)}, chunk=CHUNK_FRAMES * window
    )
    r = F.col("valuenum") - F.col("__m")
    return rolled.select(
        "stay_id", "charttime", "valuenum", r.alias("rise"),
        (r >= F.lit(float(rise))).alias("criteria_absolute_spike"),
    )


def creatinine_ratio(creatinine: DataFrame, window: timedelta = C.RATIO_WINDOW,
                     ratio: float = C.RATIO_FACTOR) -> DataFrame:
    """stay_id, charttime, valuenum and criteria_relative_rolling per creatinine row."""
    rolled = rolling_range(
        creatinine, "stay_id", "charttime", {"__m": ("min", "valuenum", window)}, chunk=CHUNK_FRAMES * window
    )
    return rolled.select(
        "stay_id", "charttime", "valuenum",
        (F.try_divide(F.col("valuenum"), F.col("__m")) >= F.lit(float(ratio))).alias(
            "criteria_relative_rolling"
        ),
    )


def urine_low_output(
    urine: DataFrame,
    stays: DataFrame,
    hours: int = C.URINE_WINDOW_HOURS,
    rate: float = C.URINE_RATE,
) -> DataFrame:
    """stay_id, charttime and criteria_urine_output for every urine reading.

    A weight of 0 counts as unknown. Without a usable weight the criterion is false in
    the first ``hours`` after admission and NULL after; for an unknown stay it is NULL.
    """
    window = timedelta(hours=hours)
    summed = rolling_range(
        urine.select("stay_id", "charttime", "urine_volume"),
        "stay_id",
        "charttime",
        {"__sum": ("sum", "urine_volume", window)},
        chunk=CHUNK_FRAMES * window,
        keep_chunk=True,
    )
    s = stays.select(
        "stay_id",
        F.col("intime").alias("s_intime"),
        F.nullif(F.col("admission_weight"), F.lit(0.0)).alias("s_weight"),
    )
    joined = attach_by_chunk(summed, s, "stay_id")
    per_kg_h = F.try_divide(F.try_divide(F.col("__sum"), F.col("s_weight")), F.lit(float(hours)))
    crit = (per_kg_h < F.lit(float(rate))) & (
        F.col("charttime") >= F.col("s_intime") + interval_lit(window)
    )
    return joined.select("stay_id", "charttime", crit.alias("criteria_urine_output"))


def silver_kdigo_labels(
    creatinine: DataFrame,
    baselines: DataFrame,
    urine: DataFrame,
    stays: DataFrame,
    **params,
) -> DataFrame:
    """Per-reading labels: creatinine criteria full-outer-joined with the urine criterion.

    The join is on equal (stay_id, charttime): m creatinine and n urine rows at one time
    give m x n rows, NULL times never match, and ``is_aki`` treats NULL criteria as false.
    """
    crit_params = {k: params[k] for k in ("spike_window", "rise", "ratio_window", "ratio") if k in params}
    scr = creatinine_criteria(
        creatinine.select("stay_id", "charttime", "valuenum"), baselines=baselines, **crit_params
    ).select(
        F.col("stay_id").alias("c_stay_id"),
        F.col("charttime").alias("c_charttime"),
        F.col("valuenum").alias("current_scr"),
        "baseline_creatinine",
        "criteria_absolute_spike",
        "criteria_relative_rolling",
    )
    uo_params = {k: params[k] for k in ("hours", "rate") if k in params}
    uo = urine_low_output(urine, stays, **uo_params).select(
        F.col("stay_id").alias("u_stay_id"),
        F.col("charttime").alias("u_charttime"),
        "criteria_urine_output",
    )
    joined = scr.join(
        uo,
        (scr["c_stay_id"] == uo["u_stay_id"]) & (scr["c_charttime"] == uo["u_charttime"]),
        "full",
    )
    is_aki = (
        F.coalesce(F.col("criteria_absolute_spike"), F.lit(False))
        | F.coalesce(F.col("criteria_relative_rolling"), F.lit(False))
        | F.coalesce(F.col("criteria_urine_output"), F.lit(False))
    )
    return joined.select(
        F.coalesce("c_stay_id", "u_stay_id").alias("stay_id"),
        F.coalesce("c_charttime", "u_charttime").alias("charttime"),
        "current_scr",
        "baseline_creatinine",
        "criteria_absolute_spike",
        "criteria_relative_rolling",
        "criteria_urine_output",
        is_aki.alias("is_aki"),
    )
