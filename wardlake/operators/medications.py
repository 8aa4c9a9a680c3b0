"""Drug exposures of ICU stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fhir import coding_code, parse_time, quoted_after, reference_id
from .intervals import merge_intervals


def silver_medications(medications: DataFrame) -> DataFrame:
    """Periods in which a stay was given a drug, with the administrations in each.

    Administrations of one drug that overlap or touch form one exposure. Exact repeats of a row
    count once. Rows without stay, drug, start or end are dropped, as are those that end before
    they start.
    """
    texts = medications.select(
        reference_id("context").alias("stay_id"), coding_code("medicationCodeableConcept").alias("drug_code"),
        quoted_after("effectivePeriod", "start").alias("__start"), quoted_after("effectivePeriod", "end").alias("__end"),
        # Stands for the whole row, so that long notes need not be compared.
        F.md5(F.to_json(F.struct(*medications.columns)).cast("binary")).alias("__row"),
    )
    given = texts.select(
        "stay_id", "drug_code", parse_time("__start").alias("exposure_start"), parse_time("__end").alias("exposure_end"), "__row"
    )
    usable = given.where((F.col("stay_id") != "") & F.col("drug_code").isNotNull() & (F.col("exposure_start") <= F.col("exposure_end")))
    merged = merge_intervals(usable.distinct(), ["stay_id", "drug_code"], "exposure_start", "exposure_end")
    return merged.withColumnRenamed("merged", "administrations")
