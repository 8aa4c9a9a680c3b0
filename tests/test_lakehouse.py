"""Stored tables survive a stop and a new catalog; exports keep every character."""

import pytest
from wardlake.sources.lakehouse import Lakehouse


def test_reopened_lakehouse_has_the_last_complete_version(spark):
    lake = Lakehouse.create(spark)
    lake.replace("bronze_a", spark.range(3))
    lake.replace("bronze_a", spark.range(5))
    # A write that was stopped leaves a folder without the mark of success.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.path("bronze_a", "v99999999999999999999"))
    lake.drop("bronze_a")  # the catalog forgets the table, as in a new process
    again = Lakehouse(spark, lake.database, lake.root)
    assert again.table("bronze_a").count() == 5
    assert again.replace("bronze_a", spark.range(2)).count() == 2
