"""Approximate summaries: sketch-based distinct counts and quantiles, top items and a
reproducible stratified sample. All run as partial aggregates; no group is gathered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fhir import coding_code, reference_id
from ..functions.fhir import display_text, parse_time

# Relative standard deviation of the HyperLogLog++ sketches (2%: well inside a 10% bound).
DISTINCT_RSD = 0.02
# Rank accuracy of percentile sketches: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_per_item(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per (table, first item code); NULL item is one group."""
    parts = []
    for name, df in tables.items():
        pid = reference_id("subject")
        valid = F.when(pid.isNotNull() & (pid != ""), pid)
        parts.append(
            df.select(coding_code("code").alias("item"), valid.alias("pid"))
            .groupBy("item")
            .agg(F.approx_count_distinct("pid", rsd).cast("double").alias("patients_est"))
            .select(F.lit(name).alias("table_name"), "item", "patients_est")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_lab_quantiles(lab_flat: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate 5th, 50th and 95th percentile per lab item."""
    rows = lab_flat.where(F.col("valuenum").isNotNull()).select(
        coding_code("code").alias("item"), "valuenum"
    )
    q = F.percentile_approx("valuenum", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("item").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "item", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def top_chart_items(chartevents: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent chart items with their counts (ties broken by item).

    Counts are exact: a grouped count is a partial aggregate whose shuffle carries one row
    per item and task, as cheap as a sketch. The top-k is a distributed ordered take.
    """
    counts = (
        chartevents.select(coding_code("code").alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).cast("double").alias("rows_est"))
    )
    return counts.orderBy(F.col("rows_est").desc(), F.col("item")).limit(k)


def approx_creatinine_median_per_stay(creatinine: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median creatinine per stay."""
    return creatinine.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valuenum", 0.5, accuracy).alias("median_scr"),
    )


def approx_daily_active_stays(chartevents: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stays with charting per calendar day."""
    sid = reference_id("encounter")
    rows = chartevents.select(
        F.to_date(parse_time("effectiveDateTime")).alias("day"),
        F.when(sid.isNotNull() & (sid != ""), sid).alias("stay_id"),
    ).where(F.col("day").isNotNull() & F.col("stay_id").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("stay_id", rsd).cast("double").alias("stays_est"))


def stay_sample_by_unit(encounters: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Reproducible Bernoulli sample of stays, the same fraction within every care unit.

    Each stay is kept when a hash of (seed, stay id) falls below ``fraction``: the choice
    depends only on the stay and the seed, not on partitioning or row order, so reruns
    and retried tasks keep exactly the same stays.
    """
    u = F.xxhash64(F.lit(int(seed)), F.col("id").cast("string"))
    # Map the 64-bit hash to [0, 1).
    uniform = (F.pmod(u, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return encounters.where(uniform < F.lit(float(fraction))).select(
        F.col("id").cast("string").alias("stay_id"),
        display_text("location").alias("unit"),
    )
