"""Bronze ingest: CSV fidelity, skip-and-warn on missing sources, reruns that replace."""

import logging
import os
import tempfile

import pytest
from wardlake.sources.raw import csv_ingest


def test_csv_keeps_fields_intact(spark):
    folder = tempfile.mkdtemp(prefix="wardlake-csv-")
    path = os.path.join(folder, "labs.csv")
    # Made-up rows for the test: a quoted comma, doubled quotes, a leading zero, a NULL.
    with open(path, "w") as f:
        f.write('id,valueQuantity,code,note\n')
        f.write('"007","{\'value\': 1.2, \'unit\': \'mg/dL\'}","a, b","say ""hi"""\n')
        f.write('008,,x,\n')
        f.write('009,"",y,"line one\nline two"\n')
    rows = csv_ingest(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        ("007", "{'value': 1.2, 'unit': 'mg/dL'}", "a, b", 'say "hi"'),
        ("008", None, "x", None),
        ("009", "", "y", "line one\nline two"),
    ]


def _copy_tables(spark, src, names):
    folder = tempfile.mkdtemp(prefix="wardlake-src-")
    for n in names:
        spark.read.parquet(os.path.join(src, f"{n}.parquet")).write.parquet(os.path.join(folder, f"{n}.parquet"))
    return folder


def test_csv_files_are_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    plain = [(str(i), f"a, \"b\" {i}", None if i % 3 else "") for i in range(3000)]
    broken = [*plain, ("x", "two\nlines", "y"), ("y", "bare\rreturn", None)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for name, rows, tasks in (("plain", plain, range(3, 99)), ("broken", broken, [1])):
            text = "".join(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n" for row in [("a", "b", "c"), *rows])
            (tmp_path / f"{name}.csv").write_text(text, newline="")
            read = csv_ingest(spark, str(tmp_path / f"{name}.csv"))
            assert read.rdd.getNumPartitions() in tasks
            assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
