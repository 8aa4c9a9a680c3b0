"""Incremental maintenance of the KDIGO tables as lab and output rows arrive in batches.

A batch is added to the raw history, the stays that it can change are found (stays whose window
covers a new creatinine result, and the stays of new urine readings), and the rows of these
stays alone are computed again and stored as their new version. Readers take the newest version
of every stay. All other stays keep the rows and files that they have. After each batch the
stored tables equal a full rebuild on all rows received so far.

What a batch stores counts once the last of its writes, the list of versions, is complete. So a
run that is stopped half-way changes nothing, and a batch that is replayed replaces its own rows.
Replaced versions are dropped when the logs merge old batches (see :class:`BatchLog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codes as C
from ..functions.fhir import reference_id
from ..operators import cohort, kidney
from ..operators.intervals import interval_join
from ..streaming.core import MERGE_AFTER, BatchLog

BUCKET = "stay_bucket"
LOAD = "load_id"

SCHEMAS = {
    "silver_creatinine": "stay_id string, patient_id string, charttime timestamp_ntz, valuenum double",
    "silver_urine_output": "stay_id string, charttime timestamp_ntz, urine_volume double",
    "silver_aki_baselines": "stay_id string, baseline_creatinine double",
    "silver_kdigo_labels": (
        "stay_id string, charttime timestamp_ntz, current_scr double, baseline_creatinine double, "
        "criteria_absolute_spike boolean, criteria_relative_rolling boolean, criteria_urine_output boolean, is_aki boolean"
    ),
}


def stay_bucket(col, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def stay_bucket_of_ref(ref_col: str, buckets: int):
    """The bucket of the patient or stay named by a reference column."""
    return F.pmod(F.xxhash64(reference_id(ref_col)), F.lit(buckets)).cast("int")


def touched_stays(labs: DataFrame, stays: DataFrame) -> DataFrame:
    """Stays whose window covers at least one creatinine result of ``labs``."""
    hits = interval_join(
        cohort.creatinine_labs(labs).select("patient_id", "charttime"),
        cohort.stay_windows(stays),
        key="patient_id", time="charttime", start="window_start", end="window_end",
        how="inner", window_cols=["window_stay_id"],
    ).select(F.col("window_stay_id").alias("stay_id"))
    return having(stays, hits, "stay_id")


def having(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """The rows whose values in these columns, null included, occur in ``wanted``."""
    keys = wanted.select(*(F.col(c).alias(f"__{c}") for c in columns)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return rows.join(keys, same, "left_semi")


def newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("stay_id").agg(F.max(LOAD).alias(LOAD))


class IncrementalKdigo:
    """Stored KDIGO tables kept current under appended lab and output batches.

    The history of raw rows is partitioned by a hash of the patient (labs, which may fall in the
    window of any of the patient's stays) or of the stay (outputs), so a batch reads only the
    partitions of what it touches.
    """

    def __init__(
        self, spark: SparkSession, root: str, stays: DataFrame, buckets: int = C.KDIGO_BUCKETS, merge_after: int = MERGE_AFTER
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.stays = stays
        self.merge_after = merge_after
        self._touched = self._log("touched_stays", f"stay_id string, {LOAD} bigint", newest)
        self._versions = self._log("stay_versions", f"stay_id string, {LOAD} bigint", newest)
        self._tables = {name: self._log(name, f"{schema}, {LOAD} bigint", self._current) for name, schema in SCHEMAS.items()}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self, name: str, schema: str | T.StructType, combine=None, partition_by: tuple[str, ...] = ()) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema, combine, partition_by, self.merge_after)

    def _current(self, rows: DataFrame) -> DataFrame:
        """The rows that belong to the newest version of their stay."""
        return having(rows, newest(self._versions.read()), "stay_id", LOAD)

    def table(self, name: str) -> DataFrame:
        """A stored table as it is after the last complete batch."""
        return self._current(self._tables[name].read()).drop(LOAD)

    def labels(self) -> DataFrame:
        return self.table("silver_kdigo_labels")

    def _history(self, name: str, rows: DataFrame, reference: str, ids: DataFrame, load_id: int) -> DataFrame:
        """Add a batch's raw rows, and return all rows in the buckets of these ids (at most
        ``buckets`` numbers)."""
        schema = T.StructType([*rows.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        log = self._log(name, schema, partition_by=(BUCKET,))
        log.write(rows.withColumn(BUCKET, stay_bucket_of_ref(reference, self.buckets)), load_id)
        wanted = [r[0] for r in ids.select(stay_bucket(ids.columns[0], self.buckets)).distinct().collect()]
        return log.read().where(F.col(BUCKET).isin(wanted)).drop(BUCKET)

    def _store(self, name: str, rows: DataFrame, load_id: int) -> DataFrame:
        """Write the rows of a batch's stays and read them back."""
        columns = T.StructType.fromDDL(SCHEMAS[name]).names
        self._tables[name].write(rows.select(*columns, F.lit(load_id).cast("bigint").alias(LOAD)), load_id)
        return self._tables[name].read(load_id).drop(LOAD)

    def initial(self, labevents: DataFrame, outputevents: DataFrame, load_id: int = 0) -> None:
        """Build the tables from the initial load."""
        self.merge(labevents, outputevents, load_id)

    def merge(self, labevents: DataFrame, outputevents: DataFrame, load_id: int) -> DataFrame:
        """Add one batch and store the stays that it touches anew; returns their ids.

        ``load_id`` rises from batch to batch; only the last batch may be given again.
        """
        changed = touched_stays(labevents, self.stays).select("stay_id")
        changed = changed.unionByName(cohort.silver_urine_output(outputevents).select("stay_id")).distinct()
        self._touched.write(changed.withColumn(LOAD, F.lit(load_id).cast("bigint")), load_id)
        touched = self._touched.read(load_id)
        stays = having(self.stays, touched, "stay_id")

        labs = self._history("bronze_labevents", labevents, "subject", stays.select("patient_id"), load_id)
        outputs = self._history("bronze_outputevents", outputevents, "encounter", touched.select("stay_id"), load_id)
        creatinine = self._store("silver_creatinine", cohort.silver_creatinine(labs, stays), load_id)
        urine = self._store("silver_urine_output", having(cohort.silver_urine_output(outputs), touched, "stay_id"), load_id)
        baselines = self._store("silver_aki_baselines", kidney.silver_aki_baselines(creatinine, stays), load_id)
        self._store("silver_kdigo_labels", kidney.silver_kdigo_labels(creatinine, baselines, urine, stays), load_id)
        self._versions.write(touched, load_id)
        return touched.select("stay_id")


def labels_after_batches(
    spark: SparkSession,
    root: str,
    stays: DataFrame,
    initial: tuple[DataFrame, DataFrame],
    batches: list[tuple[DataFrame, DataFrame]],
    buckets: int = C.KDIGO_BUCKETS,
) -> DataFrame:
    """Initial build, then merge each (labs, outputs) batch in order; the final labels."""
    store = IncrementalKdigo(spark, root, stays, buckets)
    store.initial(*initial, load_id=0)
    for i, (labs, outputs) in enumerate(batches, start=1):
        store.merge(labs, outputs, load_id=i)
    return store.labels()
