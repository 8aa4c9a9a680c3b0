"""Flatten the nested text of raw exports into typed columns, one source at a time.

Each raw table is parsed once here and every later job reads the flat columns. The
selections keep the raw ``code`` column untouched, so a later filter on it is pushed
down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fhir import (
    coding_code,
    coding_system,
    parse_time,
    quantity_value,
    quoted_after,
    reference_id,
)


def _maybe(df: DataFrame, name: str):
    """The column if the table has it, else a NULL text column."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def patients_flatten(patients: DataFrame) -> DataFrame:
    """patient_id, gender (as written) and birth_date at midnight; bad dates give NULL."""
    return patients.select(
        F.col("id").cast("string").alias("patient_id"),
        F.col("gender").cast("string").alias("gender"),
        # A year or month alone is no date, though a cast would take it.
        F.when(F.length("birthDate") >= 8, F.col("birthDate").cast("string").try_cast("date")).cast("timestamp_ntz").alias("birth_date"),
    )


def encounters_flatten(encounters: DataFrame) -> DataFrame:
    """stay_id, patient_id, intime and outtime; an open stay keeps a NULL outtime."""
    # Extract the bound texts first and parse the columns, so the parse is not nested
    # inside the extraction (which would push the projection out of generated code).
    texts = encounters.select(
        F.col("id").cast("string").alias("stay_id"),
        reference_id("subject").alias("patient_id"),
        quoted_after("period", "start").alias("__start"),
        quoted_after("period", "end").alias("__end"),
    )
    return texts.select(
        "stay_id",
        "patient_id",
        parse_time("__start").alias("intime"),
        parse_time("__end").alias("outtime"),
    )


def events_flatten(events: DataFrame) -> DataFrame:
    """One chart, lab or output table: patient_id, stay_id, charttime, valuenum, code."""
    return events.select(
        reference_id(_maybe(events, "subject")).alias("patient_id"),
        reference_id(_maybe(events, "encounter")).alias("stay_id"),
        parse_time(_maybe(events, "effectiveDateTime")).alias("charttime"),
        quantity_value(_maybe(events, "valueQuantity")).alias("valuenum"),
        F.col("code").cast("string").alias("code"),
    )


def observations_flatten(
    chartevents: DataFrame, labevents: DataFrame, outputevents: DataFrame
) -> DataFrame:
    """Stack chart, lab and output events (repeats kept) with a ``source`` column."""
    parts = [
        events_flatten(df).select(F.lit(src).alias("source"), "*")
        for src, df in (("chart", chartevents), ("lab", labevents), ("output", outputevents))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def conditions_flatten(conditions: DataFrame, *also: Column) -> DataFrame:
    """patient_id plus the first coding's system and code, as written, and any other columns."""
    return conditions.select(
        reference_id("subject").alias("patient_id"),
        coding_system("code").alias("icd_system"),
        coding_code("code").alias("icd_code"),
        *also,
    )
