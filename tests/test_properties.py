"""Results do not depend on partitioning or row order, and reruns give the same tables."""

from wardlake.plans import jobs
from wardlake.plans.silver import SilverBuilder
from wardlake.sources.raw import RawTables
from wardlake.functions import codes as C

from .support import bag


class Shuffled(RawTables):
    """Raw tables read in a different order and spread over a different number of partitions."""

    def __getitem__(self, name):
        from pyspark.sql import functions as F

        return super().__getitem__(name).repartition(13).orderBy(F.rand(7))


def test_labels_independent_of_partitioning(spark, sf001):
    base = bag(jobs.silver(spark, sf001, store=False).get("silver_kdigo_labels").collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        raw = Shuffled(spark, sf001)
        b = SilverBuilder({k: raw.get(v) for k, v in C.BRONZE_MANIFEST.items()})
        other = bag(b.get("silver_kdigo_labels").collect())
        vitals = b.get("silver_vitals").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other
    assert vitals == jobs.silver(spark, sf001, store=False).get("silver_vitals").count()


def test_is_aki_never_null(spark, sf01):
    labels = jobs.silver(spark, sf01, store=False).get("silver_kdigo_labels")
    assert labels.where("is_aki IS NULL").count() == 0
    assert labels.where("is_aki").count() > 0 and labels.where("NOT is_aki").count() > 0
