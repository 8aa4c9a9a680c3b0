"""Measurements from different laboratories in one unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions.fhir import contains_any, quantity_value, quoted_after


def _converted(value: Column, unit: Column, quantity: Column) -> Column:
    """The value in the quantity's standard unit; NULL if the unit cannot measure it."""
    out = F.lit(None).cast("double")
    for name, units in C.STANDARD_UNITS.items():
        for written, (factor, divisor) in units.items():
            out = F.when((quantity == name) & (unit == written), value * factor / divisor).otherwise(out)
    return out


def measurements_in_standard_units(labevents: DataFrame, outputevents: DataFrame, outside_results: DataFrame) -> DataFrame:
    """Creatinine in mg/dL and urine in mL: source, id, quantity, value_std and problem.

    A value that cannot be used is kept with its problem: ``no_value``, ``no_unit`` or
    ``wrong_unit``. Case and outer spaces of units are ignored, and micro may be written with
    either of its two characters or as u.
    """
    is_creatinine, is_urine = contains_any("code", C.CREATININE_CODES), contains_any("code", C.URINE_CODES)
    kind = F.when(is_creatinine, "creatinine").when(is_urine, "urine")
    sources = [
        ("labevents", labevents.where(is_creatinine), F.lit("creatinine")),
        ("outputevents", outputevents.where(is_urine), F.lit("urine")),
        ("outside_results", outside_results.where(is_creatinine | is_urine), kind),
    ]
    rows = None
    for source, df, quantity in sources:
        part = df.select(
            F.lit(source).alias("source"), "id", quantity.alias("quantity"),
            quantity_value("valueQuantity").alias("value"), quoted_after("valueQuantity", "unit").alias("unit"),
        )
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("unit", F.nullif(F.translate(F.lower(F.trim("unit")), "µμ", "uu"), F.lit("")))
    value = _converted(F.col("value"), F.col("unit"), F.col("quantity"))
    problem = (
        F.when(F.col("value").isNull(), "no_value").when(F.col("unit").isNull(), "no_unit").when(value.isNull(), "wrong_unit")
    )
    return rows.select("source", "id", "quantity", value.alias("value_std"), problem.alias("problem"))
