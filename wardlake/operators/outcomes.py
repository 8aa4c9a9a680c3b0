"""Outcome tables built on the KDIGO labels: per-stay summary, incidence, episodes,
day-to-day transitions and the Kaplan-Meier curve of time to first injury."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import micros_between

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def hours_between(start, end):
    """(end - start) in hours as a double, exact to the microsecond."""
    return micros_between(start, end).cast("double") / F.lit(_MICROS_PER_HOUR)


def day_index(start, end):
    """floor((end - start) / 24 hours) as an int; negative before ``start``."""
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def stay_aki_summary(stays: DataFrame, labels: DataFrame) -> DataFrame:
    """Per stay: any_aki, first_aki_time, hours_to_aki and how often each criterion fired."""
    per_stay = labels.groupBy("stay_id").agg(
        F.max(F.col("is_aki")).alias("any_aki_"),
        F.min(F.when(F.col("is_aki"), F.col("charttime"))).alias("first_aki_time"),
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("criteria_absolute_spike")).alias("spike_rows"),
        F.count_if(F.col("criteria_relative_rolling")).alias("rolling_rows"),
        F.count_if(F.col("criteria_urine_output")).alias("urine_rows"),
    )
    s = stays.select("stay_id", "intime")
    j = s.join(per_stay, "stay_id", "left")
    return j.select(
        "stay_id",
        F.coalesce(F.col("any_aki_"), F.lit(False)).alias("any_aki"),
        "first_aki_time",
        hours_between(F.col("intime"), F.col("first_aki_time")).alias("hours_to_aki"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("label_rows", "spike_rows", "rolling_rows", "urine_rows")],
    )


def _rate(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("any_aki")).alias("aki_stays"),
    ).select(*keys, "stays", "aki_stays",
             (F.col("aki_stays").cast("double") / F.col("stays")).alias("aki_rate"))


def aki_incidence_by_month(stays: DataFrame, summary: DataFrame) -> DataFrame:
    """Share of stays with injury per calendar month of admission (NULL month grouped)."""
    j = stays.select("stay_id", "intime").join(summary.select("stay_id", "any_aki"), "stay_id", "left")
    j = j.select(F.trunc(F.to_date("intime"), "month").alias("month"),
                 F.coalesce("any_aki", F.lit(False)).alias("any_aki"))
    return _rate(j, ["month"])


def stay_flags(stays: DataFrame, comorbidities: DataFrame) -> DataFrame:
    """Stays with their patient's six history flags (0 when the patient has no row)."""
    flags = comorbidities.where(F.col("patient_id").isNotNull())
    j = stays.join(flags, "patient_id", "left")
    return j.select(
        *stays.columns,
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in C.HISTORY_FLAGS],
    )


def aki_incidence_by_comorbidity(stays: DataFrame, comorbidities: DataFrame, summary: DataFrame) -> DataFrame:
    """Injury rate among stays with and without each history flag."""
    j = stay_flags(stays.select("stay_id", "patient_id"), comorbidities).join(
        summary.select("stay_id", "any_aki"), "stay_id", "left"
    )
    j = j.withColumn("any_aki", F.coalesce("any_aki", F.lit(False)))
    long = j.unpivot(["stay_id", "any_aki"], list(C.HISTORY_FLAGS), "flag", "value")
    return _rate(long.select("flag", F.col("value").cast("int").alias("value"), "any_aki"), ["flag", "value"])


def age_band(age):
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a.isNull(), "unknown")
        .when(a < 30, "<30")
        .when(a < 40, "30-39")
        .when(a < 50, "40-49")
        .when(a < 60, "50-59")
        .when(a < 70, "60-69")
        .when(a < 80, "70-79")
        .when(a < 90, "80-89")
        .otherwise("90+")
    )


def aki_incidence_by_age_gender(stays: DataFrame, summary: DataFrame) -> DataFrame:
    """Injury rate by age band and gender (NULL gender shown as 'unknown')."""
    j = stays.select("stay_id", "age", "gender").join(summary.select("stay_id", "any_aki"), "stay_id", "left")
    j = j.select(
        age_band("age").alias("age_band"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.coalesce("any_aki", F.lit(False)).alias("any_aki"),
    )
    return _rate(j, ["age_band", "gender"])


def aki_episodes(labels: DataFrame) -> DataFrame:
    """Runs of consecutive injury-positive label times per stay.

    Each distinct time of a stay is positive if any label row then has is_aki; an episode
    is a maximal run of positive times with no negative time between them.

    Runs are cut within each (stay, day), so no stay is ordered whole in one task. A run
    between two negative times of one day is an episode by itself. Only a day's leading
    run, its trailing run (or the whole day when it has no negative time) and a break
    marker for days with negatives go to a second ordered pass per stay, which has at
    most three rows per day and joins runs across midnight.
    """
    times = (
        labels.where(F.col("charttime").isNotNull())
        .groupBy("stay_id", "charttime")
        .agg(F.max("is_aki").alias("pos"))
        .withColumn("day", F.unix_date(F.to_date("charttime")))
    )
    neg = F.when(F.col("pos"), 0).otherwise(1)
    w_day = Window.partitionBy("stay_id", "day")
    marked = times.select(
        "*",
        F.sum(neg).over(w_day.orderBy("charttime").rowsBetween(Window.unboundedPreceding, 0)).alias("negs_before"),
        F.sum(neg).over(w_day).alias("day_negs"),
    )
    pieces = (
        marked.where(F.col("pos"))
        .groupBy("stay_id", "day", "negs_before", "day_negs")
        .agg(F.min("charttime").alias("s"), F.max("charttime").alias("e"), F.count(F.lit(1)).alias("n"))
    )
    interior = (F.col("negs_before") > 0) & (F.col("negs_before") < F.col("day_negs"))
    inner_episodes = pieces.where(interior).select(
        "stay_id", F.col("s").alias("episode_start"), F.col("e").alias("episode_end"),
        F.col("n").alias("positive_times"),
    )
    edge = pieces.where(~interior).select(
        "stay_id", "day",
        F.when(F.col("negs_before") == 0, 0).otherwise(2).alias("slot"),
        "s", "e", "n", F.lit(0).alias("brk"),
    )
    breaks = (
        marked.where(F.col("day_negs") > 0).select("stay_id", "day").distinct()
        .select("stay_id", "day", F.lit(1).alias("slot"), F.lit(None).cast("timestamp_ntz").alias("s"),
                F.lit(None).cast("timestamp_ntz").alias("e"), F.lit(0).cast("bigint").alias("n"),
                F.lit(1).alias("brk"))
    )
    w_stay = Window.partitionBy("stay_id").orderBy("day", "slot").rowsBetween(Window.unboundedPreceding, 0)
    items = edge.unionByName(breaks).withColumn("run", F.sum("brk").over(w_stay))
    joined = (
        items.where(F.col("brk") == 0)
        .groupBy("stay_id", "run")
        .agg(F.min("s").alias("episode_start"), F.max("e").alias("episode_end"),
             F.sum("n").alias("positive_times"))
        .select("stay_id", "episode_start", "episode_end", "positive_times")
    )
    return inner_episodes.unionByName(joined).select(
        "stay_id", "episode_start", "episode_end", F.col("positive_times").cast("bigint")
    )


def aki_daily_state_transitions(labels: DataFrame, stays: DataFrame) -> DataFrame:
    """Counts and probabilities of day-to-day moves between 'aki' and 'no_aki' states."""
    s = stays.select(F.col("stay_id").alias("s_stay_id"), "intime")
    # One row per (stay, time) before the join: repeated label rows collapse map-side.
    l = (
        labels.where(F.col("charttime").isNotNull())
        .groupBy("stay_id", "charttime")
        .agg(F.max("is_aki").alias("is_aki"))
    )
    j = l.join(s, l["stay_id"] == s["s_stay_id"], "inner")
    days = (
        j.select("stay_id", day_index(F.col("intime"), F.col("charttime")).alias("day"), "is_aki")
        .where(F.col("day") >= 0)
        .groupBy("stay_id", "day")
        .agg(F.max("is_aki").alias("aki"))
    )
    w = Window.partitionBy("stay_id").orderBy("day")
    state = F.when(F.col("aki"), "aki").otherwise("no_aki")
    nxt = days.select(
        state.alias("from_state"),
        F.lead("day").over(w).alias("next_day"),
        F.lead(state).over(w).alias("to_state"),
        "day",
    ).where(F.col("next_day") == F.col("day") + 1)
    counts = nxt.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return counts.select(
        "from_state", "to_state", "transitions",
        (F.col("transitions").cast("double") / total).alias("probability"),
    )


def kaplan_meier_aki_onset(stays: DataFrame, summary: DataFrame, block_hours: float = 24.0) -> DataFrame:
    """Kaplan-Meier survival of time (hours) from admission to first injury label.

    A stay has an event at max(0, hours_to_aki) if its first injury label is not after
    discharge, else it is censored at its length of stay. Times are first reduced to
    counts per distinct time. The running sums and products are then computed in two
    levels: within blocks of ``block_hours`` of time (partitioned by block), plus the
    totals of all earlier blocks from a one-row-per-block table. No ordered pass sees more
    than one block or the (small) block table, however many stays there are.
    """
    s = stays.where(F.col("intime").isNotNull() & F.col("outtime").isNotNull()).select(
        "stay_id", "intime", "outtime"
    )
    j = s.join(summary.select("stay_id", "any_aki", "first_aki_time", "hours_to_aki"), "stay_id", "left")
    event = F.coalesce(F.col("any_aki"), F.lit(False)) & (F.col("first_aki_time") <= F.col("outtime"))
    time = F.when(event, F.greatest(F.lit(0.0), F.col("hours_to_aki"))).otherwise(
        hours_between(F.col("intime"), F.col("outtime"))
    )
    per_time = (
        j.select(time.alias("t"), event.alias("event"))
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("events"))
        .withColumn("block", F.floor(F.col("t") / F.lit(float(block_hours))))
    )
    # at_risk(t) = stays whose time >= t = all stays minus those with a smaller time.
    blocks = per_time.groupBy("block").agg(F.sum("n").alias("block_n"))
    w_blocks = Window.orderBy("block")
    blocks = blocks.select(
        "block",
        F.sum("block_n").over(Window.partitionBy(F.lit(1))).alias("total"),
        F.coalesce(F.sum("block_n").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_block"),
    )
    w_in = Window.partitionBy("block").orderBy("t")
    before_in = F.coalesce(F.sum("n").over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    risk = (
        per_time.select("t", "block", "n", "events", before_in.alias("before_in"))
        .join(blocks, "block")
        .select("t", "block", "events",
                (F.col("total") - F.col("before_block") - F.col("before_in")).alias("at_risk"))
        .where(F.col("events") > 0)
        .withColumn("factor", F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk"))
    )
    cum_in = F.product("factor").over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    block_prod = risk.groupBy("block").agg(F.product("factor").alias("bp")).select(
        "block",
        F.coalesce(
            F.product("bp").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)
        ).alias("prior"),
    )
    return (
        risk.select("t", "block", "at_risk", "events", cum_in.alias("cum_in"))
        .join(block_prod, "block")
        .select(
            F.col("t").alias("t_hours"),
            F.col("at_risk").cast("bigint").alias("at_risk"),
            F.col("events").cast("bigint").alias("events"),
            (F.col("prior") * F.col("cum_in")).alias("survival"),
        )
    )
