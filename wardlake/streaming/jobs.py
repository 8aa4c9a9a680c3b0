"""Streaming jobs over chart, lab and output event exports arriving as files.

Each job reads folder streams (see :mod:`wardlake.streaming.core`), runs until the input
available now is processed, keeps its progress in a checkpoint folder, and can be started
again later to pick up new files from where it stopped. Static tables (stays) are joined
inside each micro-batch. Results are read back from what the job stored.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codes as C
from ..functions.fhir import hour_floor, interval_lit
from ..operators import cohort, kidney
from ..operators.intervals import sessionize
from ..plans.incremental import IncrementalKdigo, stay_bucket, stay_bucket_of_ref, touched_stays
from ..sources.lakehouse import row_counts
from .core import MERGE_AFTER, BatchLog, folder_stream, run_available

SOURCE = "__source"


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of several sources, each row tagged with its source name."""
    out = None
    for name, s in streams.items():
        s = s.withColumn(SOURCE, F.lit(name))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def _part(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return df.where(F.col(SOURCE) == name).select(*columns)


# ---------------------------------------------------------------------------
# Bronze append and de-duplication: file sinks, exactly once through the checkpoint.
# ---------------------------------------------------------------------------


def stream_bronze_ingest(
    spark: SparkSession,
    sources: dict[str, tuple[str, object]],
    root: str,
    checkpoint_root: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every new file of each folder to its bronze table exactly once.

    ``sources`` maps a bronze table name to (folder, declared schema). Each table is a
    file-sink dataset under ``root``; the sink's commit log and the checkpoint make a
    restarted query neither lose nor repeat files. Returns table_name and row_count.
    """
    for table, (folder, schema) in sources.items():
        stream = folder_stream(spark, folder, schema, fmt, max_files_per_trigger)
        writer = stream.writeStream.format("parquet").option("path", f"{root}/{table}").outputMode("append")
        run_available(writer, f"{checkpoint_root}/{table}")
    return row_counts(spark, {t: spark.read.parquet(f"{root}/{t}") for t in sources})


def stream_dedup(
    spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str, key: str = "id"
) -> DataFrame:
    """Pass each ``key`` on once, with its first arriving row; later repeats are dropped.

    Seen keys are kept in the streaming state store; for very large key sets use the
    RocksDB state store provider so state lives on local disk rather than the heap.
    """
    writer = stream.dropDuplicates([key]).writeStream.format("parquet").option("path", out_path)
    run_available(writer.outputMode("append"), checkpoint)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------------------
# Running aggregates: per-batch partials in a batch log, merged when read. The log joins
# old batches by the same aggregates once ``merge_after`` of them have gathered.
# ---------------------------------------------------------------------------


def stream_urine_hourly(
    spark: SparkSession, outputs: DataFrame, log_path: str, checkpoint: str, merge_after: int = MERGE_AFTER
) -> DataFrame:
    """Hourly urine totals per stay in tumbling one-hour event-time windows.

    Every micro-batch adds its own totals per (stay, hour) to the log, so a reading that
    arrives weeks after its hour is still counted; totals are summed when read.
    """
    schema = "stay_id string, window_start timestamp_ntz, urine_ml double, readings bigint"
    log = BatchLog(spark, log_path, schema, urine_hourly_totals, merge_after=merge_after)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        urine = cohort.silver_urine_output(df).where(F.col("charttime").isNotNull())
        part = urine.groupBy("stay_id", hour_floor("charttime").alias("window_start")).agg(
            F.sum("urine_volume").alias("urine_ml"), F.count(F.lit(1)).alias("readings")
        )
        log.write(part, batch_id)

    run_available(outputs.writeStream.foreachBatch(per_batch), checkpoint)
    return urine_hourly_totals(log.read())


def urine_hourly_totals(log_rows: DataFrame) -> DataFrame:
    return log_rows.groupBy("stay_id", "window_start").agg(
        F.sum("urine_ml").alias("urine_ml"), F.sum("readings").cast("bigint").alias("readings")
    )


def _vitals(df: DataFrame, stays: DataFrame) -> DataFrame:
    # Both sources are labelled alike, so one pass over the batch does for both.
    return cohort.silver_vitals(cohort.labelled_vitals(df), stays)


def stream_latest_vitals(
    spark: SparkSession, chart: DataFrame, lab: DataFrame, stays: DataFrame, log_path: str, checkpoint: str,
    merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Latest reading of each vital type per stay; older late arrivals never replace it.

    The per-batch partial is (latest (time, value), count) per (stay, type). ``max`` over
    (time, value) is order-independent, so merging the partials gives the latest reading
    with ties on time taking the larger value.
    """
    schema = "stay_id string, vital_type string, last_time timestamp_ntz, last_value double, readings bigint"
    log = BatchLog(spark, log_path, schema, latest_vitals_merge, merge_after=merge_after)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        v = _vitals(df, stays).where(F.col("charttime").isNotNull())
        readings = v.select(
            "stay_id", "vital_type", F.col("charttime").alias("last_time"), F.col("valuenum").alias("last_value"),
            F.lit(1).alias("readings"),
        )
        log.write(latest_vitals_merge(readings), batch_id)

    run_available(tagged_union({"chart": chart, "lab": lab}).writeStream.foreachBatch(per_batch), checkpoint)
    return latest_vitals_merge(log.read())


def latest_vitals_merge(log_rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("last_time", "last_value"))
    return log_rows.groupBy("stay_id", "vital_type").agg(
        best.alias("last"), F.sum("readings").cast("bigint").alias("readings")
    ).select(
        "stay_id", "vital_type", "last.last_time", "last.last_value", "readings"
    )


def stream_vitals_sessions(
    spark: SparkSession,
    chart: DataFrame,
    lab: DataFrame,
    stays: DataFrame,
    log_path: str,
    checkpoint: str,
    gap: timedelta = timedelta(hours=2),
    merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Charting sessions per stay: readings less than ``gap`` apart form one session.

    Each batch logs its readings compacted to (stay, time, count). A late reading can join
    or bridge sessions, so sessions are cut from the merged log when read.
    """
    schema = "stay_id string, charttime timestamp_ntz, readings bigint"
    log = BatchLog(spark, log_path, schema, readings_per_time, merge_after=merge_after)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        v = _vitals(df, stays).where(F.col("charttime").isNotNull())
        log.write(readings_per_time(v.withColumn("readings", F.lit(1))), batch_id)

    run_available(tagged_union({"chart": chart, "lab": lab}).writeStream.foreachBatch(per_batch), checkpoint)
    return vitals_sessions(log.read(), gap)


def readings_per_time(log_rows: DataFrame) -> DataFrame:
    return log_rows.groupBy("stay_id", "charttime").agg(F.sum("readings").cast("bigint").alias("readings"))


def vitals_sessions(readings: DataFrame, gap: timedelta = timedelta(hours=2)) -> DataFrame:
    s = sessionize(readings, "stay_id", "charttime", gap, weight="readings")
    return s.select(
        "stay_id", "session_start",
        (F.col("session_last") + interval_lit(gap)).alias("session_end"),
        F.col("readings").cast("bigint").alias("readings"),
    )


# ---------------------------------------------------------------------------
# Jobs whose state is the lab history: recompute the stays a batch touches.
# ---------------------------------------------------------------------------


def stream_creatinine_alerts(
    spark: SparkSession, labs: DataFrame, stays: DataFrame, root: str, checkpoint: str,
    buckets: int = C.KDIGO_BUCKETS, merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Alerts (stay, time) where creatinine rose >= 0.3 mg/dL within 48 hours.

    Each batch's creatinine results are added to a history; the stays it touches are re-evaluated over
    their whole history, since a late lower result can turn later results into alerts.
    Adding rows only lowers window minima, so alerts are never withdrawn and the merged
    alert log keeps the largest rise per (stay, time).
    """
    kept = T.StructType([*labs.schema.fields, T.StructField("bucket", T.IntegerType())])
    history = BatchLog(spark, f"{root}/lab_history", kept, partition_by=("bucket",), merge_after=merge_after)
    schema = "stay_id string, charttime timestamp_ntz, max_rise double"
    alerts = BatchLog(spark, f"{root}/alerts", schema, creatinine_alerts_merge, merge_after=merge_after)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # The history is partitioned by patient bucket, so re-evaluating the touched stays
        # reads only the buckets of their patients.
        history.write(cohort.creatinine_rows(df).withColumn("bucket", stay_bucket_of_ref("subject", buckets)), batch_id)
        affected = touched_stays(history.read(batch_id), stays)
        wanted = [r["b"] for r in affected.select(stay_bucket("patient_id", buckets).alias("b")).distinct().collect()]
        if not wanted:
            return
        past = history.read().where(F.col("bucket").isin(wanted)).drop("bucket")
        creat = cohort.silver_creatinine(past, affected)
        rises = kidney.creatinine_rises(creat)
        found = rises.where(F.col("criteria_absolute_spike")).groupBy("stay_id", "charttime").agg(
            F.max("rise").alias("max_rise")
        )
        alerts.write(found, batch_id)

    run_available(labs.writeStream.foreachBatch(per_batch), checkpoint)
    return creatinine_alerts_merge(alerts.read())


def creatinine_alerts_merge(log_rows: DataFrame) -> DataFrame:
    return log_rows.groupBy("stay_id", "charttime").agg(F.max("max_rise").alias("max_rise"))


def stream_kdigo_labels(
    spark: SparkSession,
    labs: DataFrame,
    outputs: DataFrame,
    stays: DataFrame,
    root: str,
    checkpoint: str,
    buckets: int | None = None,
) -> DataFrame:
    """Keep the KDIGO labels current as lab and output rows stream in, late rows included.

    Each micro-batch is merged into stored tables that keep a version of every stay (see
    :class:`wardlake.plans.incremental.IncrementalKdigo`): only the stays it touches are
    computed and stored anew. The batch id is the load id, so a replayed batch replaces its
    own rows.
    """
    kwargs = {"buckets": buckets} if buckets else {}
    store = IncrementalKdigo(spark, root, stays, **kwargs)
    lab_cols, out_cols = labs.columns, outputs.columns

    def per_batch(df: DataFrame, batch_id: int) -> None:
        store.merge(_part(df, "lab", lab_cols), _part(df, "output", out_cols), load_id=batch_id)

    stream = tagged_union({"lab": labs, "output": outputs})
    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return store.labels()
