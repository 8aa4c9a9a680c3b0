"""Runnable jobs: each takes a SparkSession and the folder of raw exports.

A job reads the raw tables it needs, runs the operators and returns the result as a
DataFrame (lazily, nothing is collected). Jobs whose result is a curated table store it
in a lakehouse first, replacing any older version, and return the stored table. Reports take
an existing lakehouse as ``lake`` and then read the silver tables stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, cohort, features, kidney, models, outcomes, quality, severity, stay_hours
from ..operators.flatten import (
    conditions_flatten,
    encounters_flatten,
    events_flatten,
    observations_flatten,
    patients_flatten,
)
from ..operators.medications import silver_medications
from ..operators.units import measurements_in_standard_units
from ..sources.lakehouse import Lakehouse
from ..sources.raw import RawTables
from . import bronze, refresh
from .silver import SilverBuilder, bronze_from_raw, silver_build


def silver(spark: SparkSession, source_dir: str, store: bool = True, lake: Lakehouse | None = None) -> SilverBuilder:
    """A silver builder over the raw folder.

    Given a lakehouse, it reads the silver tables stored there and adds only missing ones.
    Otherwise it stores the tables in a new lakehouse, or nowhere if ``store`` is false.
    """
    raw = RawTables(spark, source_dir)
    reuse = lake is not None
    if store and not reuse:
        lake = Lakehouse.create(spark)
    return SilverBuilder(bronze_from_raw(raw), lake, reuse=reuse)


def stored_silver_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one silver table with its dependencies, store them, return the stored table."""
    return silver(spark, source_dir).build([name])[name]


def patients_flatten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients_flatten(RawTables(spark, source_dir)["patients"])


def encounters_flatten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounters_flatten(RawTables(spark, source_dir)["encounters"])


def observations_flatten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return observations_flatten(raw["chartevents"], raw["labevents"], raw["outputevents"])


def conditions_flatten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conditions_flatten(RawTables(spark, source_dir)["conditions"])


def observations_by_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    labs = RawTables(spark, source_dir)["labevents"]
    return cohort.observations_by_code(events_flatten(labs))


def admission_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.admission_weights(RawTables(spark, source_dir)["chartevents"])


def silver_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver_table(spark, source_dir, "silver_stays")


def silver_creatinine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver_table(spark, source_dir, "silver_creatinine")


def silver_urine_output_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.silver_urine_output(RawTables(spark, source_dir)["outputevents"])


def silver_aki_baselines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver_table(spark, source_dir, "silver_aki_baselines")


def creatinine_spike_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, store=False, lake=lake)
    return kidney.creatinine_spike(b.get("silver_creatinine"))


def creatinine_ratio_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, store=False, lake=lake)
    return kidney.creatinine_ratio(b.get("silver_creatinine"))


def urine_low_output_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, store=False, lake=lake)
    return kidney.urine_low_output(b.get("silver_urine_output"), b.get("silver_stays"))


def silver_kdigo_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver_table(spark, source_dir, "silver_kdigo_labels")


def vitals_classify_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return cohort.vitals_classify(raw["chartevents"], raw["labevents"])


def silver_vitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver_table(spark, source_dir, "silver_vitals")


def silver_comorbidities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_silver_table(spark, source_dir, "silver_comorbidities")


# ---------------------------------------------------------------------------
# Outcomes and features built on the stored silver tables.
# ---------------------------------------------------------------------------

def _summary(b: SilverBuilder) -> DataFrame:
    return outcomes.stay_aki_summary(b.get("silver_stays"), b.get("silver_kdigo_labels"))


def stay_aki_summary_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return _summary(silver(spark, source_dir, lake=lake))


def aki_incidence_by_month_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return outcomes.aki_incidence_by_month(b.get("silver_stays"), _summary(b))


def aki_incidence_by_comorbidity_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return outcomes.aki_incidence_by_comorbidity(
        b.get("silver_stays"), b.get("silver_comorbidities"), _summary(b)
    )


def aki_incidence_by_age_gender_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return outcomes.aki_incidence_by_age_gender(b.get("silver_stays"), _summary(b))


def feature_table(b: SilverBuilder) -> DataFrame:
    return features.stay_feature_table(
        b.get("silver_stays"), b.get("silver_comorbidities"), b.get("silver_aki_baselines"),
        b.get("silver_vitals"), _summary(b),
    )


def stay_feature_table_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return feature_table(silver(spark, source_dir, lake=lake))


def vitals_hourly_pivot_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return features.vitals_hourly_pivot(silver(spark, source_dir, lake=lake).get("silver_vitals"))


def labels_with_last_vitals_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return features.labels_with_last_vitals(b.get("silver_kdigo_labels"), b.get("silver_vitals"))


def urine_hourly_rate_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, store=False, lake=lake)
    return features.urine_hourly_rate(b.get("silver_urine_output"), b.get("silver_stays"))


def creatinine_daily_stats_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return features.creatinine_daily_stats(b.get("silver_creatinine"), b.get("silver_stays"))


def aki_episodes_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return outcomes.aki_episodes(silver(spark, source_dir, lake=lake).get("silver_kdigo_labels"))


def creatinine_trend_slope_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return features.creatinine_trend_slope(b.get("silver_creatinine"), b.get("silver_stays"))


def vitals_hourly_grid_ffill_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return features.vitals_hourly_grid_ffill(b.get("silver_vitals"), b.get("silver_stays"))


def icu_episode_merge_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return quality.icu_episode_merge(silver(spark, source_dir, store=False, lake=lake).get("silver_stays"))


def aki_daily_state_transitions_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return outcomes.aki_daily_state_transitions(b.get("silver_kdigo_labels"), b.get("silver_stays"))


def kaplan_meier_aki_onset_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return outcomes.kaplan_meier_aki_onset(b.get("silver_stays"), _summary(b))


def icu_hourly_census_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return quality.icu_hourly_census(silver(spark, source_dir, store=False, lake=lake).get("silver_stays"))


def overlapping_stay_windows_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return quality.overlapping_stay_windows(silver(spark, source_dir, store=False, lake=lake).get("silver_stays"))


def lab_window_coverage_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    raw = RawTables(spark, source_dir)
    stays = silver(spark, source_dir, store=False, lake=lake).get("silver_stays")
    return quality.lab_window_coverage(raw["labevents"], stays)


def comorbidity_prevalence_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return quality.comorbidity_prevalence(silver(spark, source_dir, store=False, lake=lake).get("silver_comorbidities"))


def icd_code_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.icd_code_frequencies(conditions_flatten(RawTables(spark, source_dir)["conditions"]))


def _events(raw: RawTables) -> dict[str, DataFrame]:
    return {t: raw[t] for t in ("chartevents", "labevents", "outputevents")}


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.orphan_references(raw["encounters"], raw["patients"], _events(raw))


def duplicate_row_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.duplicate_row_report(
        {t: raw[t] for t in ("conditions", "chartevents", "labevents", "outputevents", "medications")}
    )


def latest_lab_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.latest_lab_results(RawTables(spark, source_dir)["labevents"])


def late_arrival_monitor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrival_monitor(_events(RawTables(spark, source_dir)))


def bronze_parse_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.bronze_parse_audit(raw["encounters"], _events(raw))


def approx_distinct_patients_per_item_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return approx.approx_distinct_patients_per_item({t: raw[t] for t in ("chartevents", "labevents")})


def approx_lab_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_lab_quantiles(events_flatten(RawTables(spark, source_dir)["labevents"]))


def approx_top_chart_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.top_chart_items(RawTables(spark, source_dir)["chartevents"])


def approx_creatinine_median_per_stay_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return approx.approx_creatinine_median_per_stay(silver(spark, source_dir, lake=lake).get("silver_creatinine"))


def approx_daily_active_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_active_stays(RawTables(spark, source_dir)["chartevents"])


def stay_sample_by_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stay_sample_by_unit(RawTables(spark, source_dir)["encounters"])


def aki_risk_logistic_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    lake = b.lake
    feats = lake.replace("stay_feature_table", feature_table(b))
    return models.aki_risk_logistic(feats)


def stay_phenotype_kmeans_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    feats = b.lake.replace("stay_feature_table", feature_table(b))
    return models.stay_phenotype_kmeans(feats)


# ---------------------------------------------------------------------------
# Bronze ingest, review export and end-to-end refresh.
# ---------------------------------------------------------------------------


def bronze_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark)
    return bronze.bronze_ingest(spark, bronze.source_manifest(source_dir), lake)


def bronze_row_counts_job(spark: SparkSession, source_dir: str, prefix: str = "bronze_") -> DataFrame:
    lake = Lakehouse.create(spark)
    bronze.bronze_ingest(spark, bronze.source_manifest(source_dir), lake)
    return lake.row_counts(prefix)


def bronze_review_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark)
    bronze.bronze_ingest(spark, bronze.source_manifest(source_dir), lake)
    return bronze.bronze_review_export(lake, lake.path("review_export"))


def silver_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark)
    bronze.bronze_ingest(spark, bronze.source_manifest(source_dir), lake)
    return silver_build(lake)


def full_refresh_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark)
    result = refresh.full_refresh(spark, bronze.source_manifest(source_dir), lake)
    return result.counts


def kdigo_labels_partitioned_export_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    labels = b.get("silver_kdigo_labels")
    return refresh.kdigo_labels_partitioned_export(labels, b.lake.path("exports", "kdigo_labels_by_month"))


def aki_onset_forecast_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return models.aki_onset_forecast(
        b.get("silver_stays"), b.get("silver_comorbidities"), b.get("silver_vitals"),
        b.get("silver_creatinine"), b.get("silver_urine_output"), b.get("silver_kdigo_labels"),
    )


# ---------------------------------------------------------------------------
# Severity, history and hourly state of stays; medications and units.
# ---------------------------------------------------------------------------


def _history(b: SilverBuilder, raw: RawTables) -> DataFrame:
    return cohort.comorbidities_before_stay(b.get("silver_stays"), raw["conditions"], raw["admissions"])


def comorbidities_before_stay_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return _history(silver(spark, source_dir, store=False, lake=lake), RawTables(spark, source_dir))


def kdigo_labels_by_stay_hour_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return stay_hours.kdigo_labels_by_stay_hour(b.get("silver_kdigo_labels"), b.get("silver_stays"))


def _stages(b: SilverBuilder) -> DataFrame:
    return severity.aki_severity_stages(b.get("silver_stays"), b.get("silver_creatinine"), b.get("silver_urine_output"))


def aki_severity_stages_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    return _stages(silver(spark, source_dir, lake=lake))


def outcomes_by_aki_stage_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    return severity.outcomes_by_aki_stage(b.get("silver_stays"), _stages(b), RawTables(spark, source_dir)["patients"])


def gold_stay_hours_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    b = silver(spark, source_dir, lake=lake)
    grid = features.vitals_hourly_grid_ffill(b.get("silver_vitals"), b.get("silver_stays"))
    gold = stay_hours.gold_stay_hours(
        grid, b.get("silver_stays"), b.get("silver_creatinine"), b.get("silver_urine_output"),
        b.get("silver_kdigo_labels"), _history(b, RawTables(spark, source_dir)),
    )
    return b.lake.replace("gold_stay_hours", gold)


def silver_medications_job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse.create(spark)
    return lake.replace("silver_medications", silver_medications(RawTables(spark, source_dir)["medications"]))


def measurements_in_standard_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return measurements_in_standard_units(raw["labevents"], raw["outputevents"], raw["outside_results"])
