"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight, but no more than
a fixed number of epochs over its own words. What a capped source cannot use is shared
again among the others by weight, until no source is above its cap.

Whole repetitions take every document of a source. The last, partial one takes documents in
a seeded random order until the target is met: documents fall at random into slices of a
few hundred, all slices before the cut are taken whole, and only the slice at the cut is
looked at document by document. Each document decides from one row about its source, so no
source is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import documents, stored

WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
EPOCHS = 2
SEED = 17
#: Expected documents in a slice.
SLICE = 500

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _water_level(sources: DataFrame, budget: float) -> float:
    """Words per unit of weight at which the capped targets add up to the budget.

    ``sources`` has weight and cap. Each round fixes the sources at their cap and shares the
    rest of the budget among the others; the level only rises, so it ends after as many
    rounds as there are sources at most, and mostly after two or three.
    """
    level = 0.0
    while True:
        capped = F.col("cap") <= level * F.col("weight")
        fixed, weight = sources.agg(
            F.coalesce(F.sum(F.when(capped, F.col("cap"))), F.lit(0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not weight:
            return level
        if (budget - fixed) / weight <= level:
            return level
        level = (budget - fixed) / weight


def _slice(doc_id: str, slices: str) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit(SEED)), F.col(slices))


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row per source with what a document needs to know how often it is taken.

    ``docs`` needs doc_id, source and size. Columns: _source, source_size, target, whole
    (repetitions of every document), slices, cut (slices below it get one more repetition)
    and chosen (documents of the slice at the cut that get one more).
    """
    sizes = stored(docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    # One row per source is ordered here, not the documents.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = stored(
        sizes.withColumn("weight", F.get(weights, rank % len(WEIGHTS))).withColumn("cap", EPOCHS * F.col("source_size"))
    )
    budget = (sources.agg(F.sum("cap")).first()[0] or 0) / EPOCHS * BUDGET_PERCENT / 100
    level = _water_level(sources, budget)
    shares = stored(
        sources.select(
            F.col("source").alias("_source"), "source_size",
            F.least(F.col("cap").cast("double"), F.lit(float(level)) * F.col("weight")).alias("target"),
            F.ceil(F.col("n") / SLICE).alias("slices"),
        )
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("need", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = docs.join(shares, same).withColumn("slice", _slice("doc_id", "slices"))
    slices = stored(placed.groupBy("_source", "slice").agg(F.sum("size").alias("size")))
    before = F.sum("size").over(Window.partitionBy("_source").orderBy("slice")) - F.col("size")
    ends = slices.withColumn("before", before).join(
        shares.select(F.col("_source").alias("source"), "need"), same
    ).where("before <= need and need < before + size")
    cuts = stored(ends.select(F.col("source").alias("_cut_source"), F.col("slice").alias("cut"), (F.col("need") - F.col("before")).alias("room")))
    at_cut = placed.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")) & (F.col("slice") == F.col("cut")))
    by_id = at_cut.groupBy("_cut_source", "cut", "room", "doc_id").agg(F.sum("size").alias("size"))
    order = F.array_sort(F.collect_list(F.struct(F.xxhash64("doc_id", F.lit(SEED + 1)).alias("order"), "doc_id", "size")))
    chosen = stored(
        by_id.groupBy("_cut_source", "cut", "room").agg(order.alias("rows"))
        .select("_cut_source", "cut", _fill(F.col("rows"), F.col("room")).alias("chosen"))
    )
    return stored(
        shares.join(chosen, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
        .select("_source", "source_size", "target", "whole", "slices", F.coalesce("cut", F.lit(0)).alias("cut"), "chosen")
    )


def _fill(rows: Column, room: Column) -> Column:
    """Ids of the rows taken in order, passing over those that no longer fit the room."""
    start = F.struct(room.alias("room"), F.array().cast("array<bigint>").alias("ids"))

    def step(state: Column, row: Column) -> Column:
        taken = F.struct((state["room"] - row["size"]).alias("room"), F.array_append(state["ids"], row["doc_id"]).alias("ids"))
        return F.when(row["size"] <= state["room"], taken).otherwise(state)

    return F.aggregate(rows, start, step, lambda state: state["ids"])


def _with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with its source's plan in columns named _mix_..., and ``_copies``."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mix(stored(sized))
    plan = plan.select(*(F.col(name).alias(f"_mix_{name.lstrip('_')}") for name in plan.columns))
    place, cut = _slice("doc_id", "_mix_slices"), F.col("_mix_cut")
    chosen = F.coalesce(F.array_contains("_mix_chosen", F.col("doc_id")), F.lit(False))
    once_more = (place < cut) | ((place == cut) & chosen)
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("_mix_source")))
    return joined.withColumn("_copies", F.col("_mix_whole") + once_more.cast("long"))


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken.

    ``docs`` needs doc_id, text and source; other columns are ignored. A null text has no
    words; a null source is a source of its own. Reruns take the same documents. Rows that
    repeat a doc_id are taken alike.
    """
    mixed = _with_copies(docs.select("doc_id", "text", "source"))
    size = word_count(F.col("text"))
    return mixed.select(
        "doc_id", size.alias("size"), F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
        (size * F.col("_copies")).alias("taken"), F.col("_copies").alias("copies"),
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    mixed = _with_copies(docs).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixing_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return mix_report(documents(spark, source_dir))
