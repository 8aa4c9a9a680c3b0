"""The log of a stream holds every batch once while old batches are merged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardlake.streaming import core
from wardlake.streaming.core import BatchLog

SCHEMA = "k string, n bigint, bucket int"


def total(rows):
    return rows.groupBy("k", "bucket").agg(F.sum("n").alias("n")).select("k", "n", "bucket")


def test_merges_keep_the_rows_and_bound_the_files(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA, total, ("bucket",), merge_after=3)
    want, most = Counter(), 0
    for batch in range(40):
        rows = [] if batch % 7 == 3 else [(k, batch + 1, b) for k in ("a", None) for b in (0, None)]
        for _ in range(1 + (batch % 5 == 0)):  # every fifth batch is delivered twice
            log.write(spark.createDataFrame(rows, SCHEMA), batch)
        want.update({(k, b): n for k, n, b in rows})
        if batch % 6 == 5:
            assert {(r.k, r.bucket): r.n for r in total(log.read()).collect()} == want
        live, _ = log._folders()
        most = max(most, len(list((tmp_path / "log").rglob("*.parquet"))))
        assert len(live) <= 2 * 3 + 2
    # Folders that count and those that the last merge replaced, each with a file per bucket and task.
    assert most <= 2 * (2 * 3 + 2) * 2 * 8
    with pytest.raises(ValueError, match="already merged"):
        log.write(spark.createDataFrame([], SCHEMA), 0)


def test_a_merge_that_stopped_or_was_made_elsewhere_loses_nothing(spark, tmp_path, monkeypatch):
    at = str(tmp_path / "log")
    write = lambda batch: BatchLog(spark, at, "n bigint", merge_after=2).write(spark.createDataFrame([(batch,)], "n bigint"), batch)
    write(0), write(1)
    (tmp_path / "log" / f"{core.SPAN}=000000000000-000000000001-1").mkdir()  # a merge without its mark
    monkeypatch.setattr(core, "_written", set())  # what a new process knows
    kept = set((tmp_path / "log").iterdir())
    for batch in range(2, 9):
        write(batch)
    assert sorted(r.n for r in BatchLog(spark, at, "n bigint").read().collect()) == list(range(9))
    assert kept <= set((tmp_path / "log").iterdir())
