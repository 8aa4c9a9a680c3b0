"""Item codes, ICD prefix rules and the source manifest, kept as data.

Every threshold or code used by the jobs is an argument whose default comes from here.
"""

from __future__ import annotations

from datetime import timedelta

# Chart item for the admission weight in kilograms.
ADMISSION_WEIGHT_CODE = "226512"

# Lab item for serum creatinine (mg/dL). Matched as a substring, so 150912 also matches.
CREATININE_CODES = ("50912",)

# Output items for urine volume in millilitres: Foley catheter and other urine output.
URINE_CODES = ("226559", "226560")

# Vital and lab items classified into vital types, first match wins:
# heart rate, mean arterial pressure and blood urea nitrogen.
VITAL_CODES = (
    ("220045", "heart_rate"),
    ("220052", "map"),
    ("51006", "bun"),
)

VITAL_TYPES = ("heart_rate", "map", "bun")

# Comorbidity flags as (flag, ICD-9 prefixes, ICD-10 prefixes). Prefix match, case kept.
ICD_RULES = (
    ("history_ckd", ("585",), ("N18",)),
    ("history_diabetes", ("250",), ("E08", "E09", "E10", "E11", "E13")),
    ("history_chf", ("428",), ("I50",)),
    ("history_hypertension", ("401", "402", "403", "404", "405"),
     ("I10", "I11", "I12", "I13", "I14", "I15")),
    ("history_sepsis", ("038", "99591", "99592"), ("A40", "A41", "R652")),
    ("history_liver_disease", ("571",), ("K70", "K71", "K72", "K73", "K74", "K75", "K76")),
)

HISTORY_FLAGS = tuple(rule[0] for rule in ICD_RULES)

# Coding-system suffixes that mark ICD-9 and ICD-10 diagnoses (case-sensitive).
ICD9_SUFFIX = "icd9"
ICD10_SUFFIX = "icd10"

# KDIGO windows and thresholds.
STAY_LOOKBACK = timedelta(days=7)
BASELINE_GRACE = timedelta(hours=24)
SPIKE_WINDOW = timedelta(hours=48)
SPIKE_RISE = 0.3
RATIO_WINDOW = timedelta(days=7)
RATIO_FACTOR = 1.5
URINE_WINDOW_HOURS = 6
URINE_RATE = 0.5

# Bronze table name -> raw export stem. Raw exports are CSV files named <stem>.csv or,
# for already-columnar sources, Parquet datasets named <stem>.parquet.
BRONZE_MANIFEST = {
    "bronze_patients": "patients",
    "bronze_encounters": "encounters",
    "bronze_conditions": "conditions",
    "bronze_chartevents": "chartevents",
    "bronze_labevents": "labevents",
    "bronze_outputevents": "outputevents",
    "bronze_medications": "medications",
}

# Bronze tables the silver build cannot do without; medications is optional.
REQUIRED_BRONZE = (
    "bronze_patients",
    "bronze_encounters",
    "bronze_conditions",
    "bronze_chartevents",
    "bronze_labevents",
    "bronze_outputevents",
)

SILVER_TABLES = (
    "silver_stays",
    "silver_creatinine",
    "silver_urine_output",
    "silver_aki_baselines",
    "silver_kdigo_labels",
    "silver_vitals",
    "silver_comorbidities",
)

# Hash buckets of stay ids for incrementally maintained tables: a batch rewrites only the
# buckets of the stays it touches. Size it so one bucket holds a few hundred MB.
KDIGO_BUCKETS = 64

# Severity stages of kidney injury: ratios to the lowest creatinine of a week, a creatinine
# in mg/dL, and a urine output in mL per kg and hour.
STAGE_2_RATIO = 2.0
STAGE_3_RATIO = 3.0
STAGE_3_CREATININE = 4.0
STAGE_3_URINE_RATE = 0.3

# Outcomes count deaths since admission and returns since discharge.
DEATH_WINDOW = timedelta(days=30)
RETURN_WINDOW = timedelta(days=7)

# How units are written, in lower case and with u for micro, and what turns a value into mg/dL
# of creatinine or mL of urine: first a factor, then a divisor. One mg/dL is 88.4 umol/L.
STANDARD_UNITS = {
    "creatinine": {"mg/dl": (1.0, 1.0), "umol/l": (1.0, 88.4), "mmol/l": (1000.0, 88.4)},
    "urine": {"ml": (1.0, 1.0), "l": (1000.0, 1.0)},
}
