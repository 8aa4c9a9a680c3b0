"""Stored tables opened by a later process, after one that ended and one that was killed."""

import subprocess
import sys
from wardlake.__main__ import main
from wardlake.sources.lakehouse import Lakehouse

# Refreshes from one folder, and is killed once so many silver tables are stored.
PROCESS = """
import os, signal, sys
from pyspark.sql import SparkSession
from wardlake.plans.bronze import source_manifest
from wardlake.plans.refresh import full_refresh
from wardlake.sources.lakehouse import Lakehouse
folder, root, kill_after = sys.argv[1], sys.argv[2], int(sys.argv[3])
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
stored = []
def count(name):
    stored.append(name)
    if len(stored) == kill_after:
        os.kill(os.getpid(), signal.SIGKILL)
full_refresh(spark, source_manifest(folder), Lakehouse.create(spark, root=root), on_stored=count)
"""


def process(*args, cwd):
    return subprocess.run([sys.executable, "-c", PROCESS, *map(str, args)], cwd=cwd, timeout=300, capture_output=True, check=False).returncode


def test_tables_switch_together(spark):
    lake = Lakehouse.create(spark)
    lake.replace("bronze_a", spark.range(1))
    opened = lambda: {t: again.table(t).count() for again in [Lakehouse.create(spark, root=lake.root)] for t in again.tables()}
    with lake.together():
        lake.replace("bronze_a", spark.range(2))
        lake.replace("bronze_b", spark.range(3))
        assert lake.table("bronze_a").count() == 2 and opened() == {"bronze_a": 1}
    assert opened() == {"bronze_a": 2, "bronze_b": 3}
    try:
        with lake.together():
            lake.replace("bronze_a", spark.range(4))
            lake.replace("bronze_c", spark.range(4))
            raise KeyError
    except KeyError:
        pass
    assert opened() == {"bronze_a": 2, "bronze_b": 3} == {t: lake.table(t).count() for t in lake.tables()}


def test_replaced_versions_can_be_removed(spark):
    lake = Lakehouse.create(spark)
    for n in (1, 2, 3):
        lake.replace("bronze_a", spark.range(n))
    other = Lakehouse.create(spark, root=lake.root)
    assert other.remove_replaced() == []
    assert len(lake.remove_replaced()) == 2 and lake.remove_replaced() == []
    assert lake.table("bronze_a").count() == other.table("bronze_a").count() == 3
    # A manifest that a stop has cut short is passed over.
    with open(f"{lake.root.removeprefix('file:')}/_manifests/99999999999999999999.json", "w") as cut:
        cut.write('{"bronze_a": {"ver')
    assert Lakehouse.create(spark, root=lake.root).table("bronze_a").count() == 3


def test_command_line_opens_stored_tables(spark, tmp_path, capsys):
    Lakehouse.create(spark, database="command_line").replace("bronze_a", spark.range(3))
    main(["tables", "--database", "command_line"])
    main(["export", "--database", "command_line", "--out", str(tmp_path)])
    assert capsys.readouterr().out.split("\n") == ["bronze_a\t3", "bronze_a\t3", ""]
