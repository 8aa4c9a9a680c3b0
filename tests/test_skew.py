"""A patient or stay holding a third of all rows is spread over many tasks. The patients,
stays and readings here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlake.operators.intervals import interval_join, rolling_range

T = dt.datetime(2150, 1, 1)


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _events(spark, n=60000):
    # Every third row belongs to the heavy patient p0, spread over 90 days.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("p0")).otherwise(F.concat(F.lit("p"), (F.col("id") % 500 + 1).cast("string"))).alias("patient_id"),
        (F.lit(T).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") * 7919 % (90 * 24 * 60)).cast("int"))).alias("t"),
        F.col("id").cast("double").alias("v"),
    )


def _largest_share(df) -> float:
    # Aggregate every column too, so no operator is pruned away before the measurement.
    sizes = df.groupBy(F.spark_partition_id().alias("p")).agg(
        F.count(F.lit(1)).alias("count"), F.max(F.struct(*df.columns)).alias("any")
    ).collect()
    total = sum(r["count"] for r in sizes)
    return max(r["count"] for r in sizes) / total


def test_interval_join_spreads_heavy_patient(spark, no_broadcast):
    events = _events(spark)
    stays = spark.createDataFrame(
        [("p0", "s0", T - dt.timedelta(days=7), T + dt.timedelta(days=95))]
        + [(f"p{i}", f"s{i}", T - dt.timedelta(days=7), T + dt.timedelta(days=95)) for i in range(1, 501)],
        "patient_id string, stay_id string, ws timestamp_ntz, we timestamp_ntz",
    )
    joined = interval_join(events, stays, "patient_id", "t", "ws", "we", window_cols=["stay_id"])
    assert joined.count() == events.count()
    plain = events.join(stays, "patient_id").where(F.col("t").between(F.col("ws"), F.col("we")))
    assert _largest_share(plain) >= 0.33
    assert _largest_share(joined) < 0.05


def test_rolling_window_spreads_heavy_stay(spark, no_broadcast):
    rows = _events(spark).withColumnRenamed("patient_id", "stay_id")
    out = rolling_range(rows, "stay_id", "t", {"m": ("min", "v", dt.timedelta(hours=48))}, chunk=dt.timedelta(hours=48))
    plain = rolling_range(rows, "stay_id", "t", {"m": ("min", "v", dt.timedelta(hours=48))})
    assert _largest_share(plain) >= 0.33
    assert _largest_share(out) < 0.05
