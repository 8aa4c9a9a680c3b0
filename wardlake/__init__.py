"""wardlake: Spark jobs that turn raw intensive-care record exports into curated tables.

The package reads raw ICU exports (patients, ICU encounters, diagnoses and chart, lab
and output events whose nested fields are stored as Python-repr text), flattens them,
ties events to ICU stays with interval joins, labels acute kidney injury with the KDIGO
creatinine and urine-output criteria, and derives comorbidity flags and analysis tables.

Layout:
    functions  column expressions: reference ids, times, quantities, code sets
    sources    raw table readers, CSV ingest, the stored-table lakehouse, exports
    operators  DataFrame -> DataFrame jobs (flattening, cohort, kidney criteria, analytics)
    plans      end-to-end jobs that read a source folder and store/return tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
