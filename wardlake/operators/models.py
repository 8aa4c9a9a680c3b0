"""Models over the stay feature table: a logistic injury-risk model and k-means phenotypes.

Both train with distributed passes over the stays. Only model parameters (a coefficient
vector, k centres) ever reach the driver, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes as C

NUMERIC_FEATURES = (
    "age", "admission_weight", *C.HISTORY_FLAGS,
    "baseline_creatinine", "hr_mean_24h", "map_mean_24h", "bun_mean_24h",
)

TEST_PREFIXES = ("c", "d", "e", "f")


def is_test_stay(col="stay_id"):
    c = F.col(col)
    cond = F.lit(False)
    for p in TEST_PREFIXES:
        cond = cond | c.startswith(p)
    return cond


def fit_logistic(
    df: DataFrame,
    numeric: list[str],
    label: str,
    keys: list[str],
    categorical: str | None = None,
    reg: float = 0.05,
    max_iter: int = 200,
) -> DataFrame:
    """Fit a logistic regression on the rows that are not test rows and score all rows.

    ``df`` carries ``is_test``. A NULL numeric feature is replaced by its training mean and
    flagged by an indicator; ``categorical`` is one-hot encoded with NULL as its own level.
    Returns ``keys``, ``is_test``, the label as a boolean and ``p`` = the predicted probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cols = [
        *keys,
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric],
        "is_test",
    ]
    if categorical:
        cols.append(F.coalesce(F.col(categorical).cast("string"), F.lit("<null>")).alias("cat_level"))
    data = df.select(*cols)
    imputed = [f"{c}_imp" for c in numeric]
    stages = [Imputer(inputCols=list(numeric), outputCols=imputed, strategy="mean")]
    inputs = [*imputed, *[f"{c}_missing" for c in numeric]]
    if categorical:
        stages += [
            StringIndexer(inputCol="cat_level", outputCol="cat_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["cat_idx"], outputCols=["cat_vec"], handleInvalid="keep"),
        ]
        inputs.append("cat_vec")
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=max_iter),
    ]
    model = Pipeline(stages=stages).fit(data.where(~F.col("is_test")))
    scored = model.transform(data)
    return scored.select(*keys, "is_test", (F.col("label") > 0.5).alias(label),
                         vector_to_array("probability")[1].alias("p"))


def aki_risk_logistic(features: DataFrame, reg: float = 0.05, max_iter: int = 200) -> DataFrame:
    """Fit a logistic regression of any_aki on admission-day features; score test stays.

    Stays whose id starts with c, d, e or f are held out; the model is fitted on the rest.
    A NULL numeric feature is replaced by its training mean and flagged by an indicator;
    gender is one-hot encoded with NULL as a level of its own.
    """
    df = features.withColumn("is_test", is_test_stay())
    out = fit_logistic(df, list(NUMERIC_FEATURES), "any_aki", ["stay_id"], "gender", reg, max_iter)
    return out.where("is_test").select("stay_id", "any_aki", F.col("p").alias("p_aki"))


def stay_phenotype_kmeans(features: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Cluster stays by standardised first-day heart rate, MAP and BUN (Lloyd's k-means).

    Initial centres are the points of the k smallest stay ids (binary order). Each round
    assigns points to the nearest centre (ties to the lower index) and moves centres to
    their points' mean (an empty cluster keeps its centre), until no assignment changes
    or ``max_rounds``. Every round is one grouped pass that returns k x k counts and sums:
    the assignment changes and the next centres.
    """
    cols = ["hr_mean_24h", "map_mean_24h", "bun_mean_24h"]
    pts = features.where(
        F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull()
    ).select("stay_id", *cols)
    stats = pts.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    if stats is None or stats["m0"] is None:
        return features.sparkSession.createDataFrame([], "stay_id string, cluster int")
    z = pts.select(
        "stay_id",
        *[F.try_divide(F.col(c) - F.lit(stats[f"m{i}"]), F.lit(stats[f"s{i}"] or 0.0)).alias(f"z{i}")
          for i, c in enumerate(cols)],
    ).select("stay_id", *[F.coalesce(F.col(f"z{i}"), F.lit(0.0)).alias(f"z{i}") for i in range(3)])
    z = z.checkpoint(eager=True) if features.sparkSession.sparkContext.getCheckpointDir() else z.cache()

    init = z.orderBy(F.col("stay_id").cast("binary")).limit(k).collect()
    centres = [tuple(r[f"z{i}"] for i in range(3)) for r in init]
    while len(centres) < k:
        centres.append(centres[-1] if centres else (0.0, 0.0, 0.0))

    def assign(cs):
        d = [
            sum((F.col(f"z{i}") - F.lit(float(c[i]))) * (F.col(f"z{i}") - F.lit(float(c[i]))) for i in range(3))
            for c in cs
        ]
        best = F.lit(0)
        best_d = d[0]
        for j in range(1, len(cs)):
            best = F.when(d[j] < best_d, F.lit(j)).otherwise(best)
            best_d = F.least(best_d, d[j])
        return best

    prev = centres
    cur = centres
    for _ in range(max_rounds):
        rows = (
            z.select(assign(prev).alias("a_prev"), assign(cur).alias("a_cur"), "z0", "z1", "z2")
            .groupBy("a_prev", "a_cur")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"z{i}").alias(f"s{i}") for i in range(3)])
            .collect()
        )
        changed = sum(r["n"] for r in rows if r["a_prev"] != r["a_cur"]) if cur is not prev else None
        if changed == 0:
            break
        sums = {j: [0, 0.0, 0.0, 0.0] for j in range(k)}
        for r in rows:
            acc = sums[r["a_cur"]]
            acc[0] += r["n"]
            for i in range(3):
                acc[i + 1] += r[f"s{i}"]
        nxt = [
            tuple(sums[j][i + 1] / sums[j][0] for i in range(3)) if sums[j][0] else cur[j]
            for j in range(k)
        ]
        prev, cur = cur, nxt
    # ``cur`` holds the centres after the last round; its assignment was by ``prev``.
    return z.select("stay_id", assign(prev).cast("int").alias("cluster"))


ONSET_FEATURES = (
    "hours_since_admission", "age", "admission_weight", *C.HISTORY_FLAGS,
    "heart_rate", "map", "bun", "last_scr", "urine_6h_ml_kg_h",
)


def aki_onset_forecast(
    stays: DataFrame,
    comorbidities: DataFrame,
    vitals: DataFrame,
    creatinine: DataFrame,
    urine: DataFrame,
    labels: DataFrame,
    horizon_hours: int = 24,
    reg: float = 0.05,
) -> DataFrame:
    """Hourly risk that a stay has an injury-positive reading within the next ``horizon_hours``.

    One row per stay hour from the hour of admission to the hour of discharge. Features are
    known at the hour: vitals carried forward, the latest creatinine at or before it, urine
    of the last six hourly buckets per kg per hour, hours since admission, age, weight and
    history flags. The target is an injury-positive label in the next ``horizon_hours``
    hourly buckets. Six hours without a urine reading or without a known weight leave the
    output unknown, not zero. Stays whose id starts with c, d, e or f are held out of the
    fit; every stay is scored. Returns stay_id, hour, aki_next_24h, p_aki_24h and held_out.
    """
    from ..functions.fhir import hour_floor, micros_between
    from .features import asof_latest, urine_hourly_rate, vitals_hourly_grid_ffill
    from .outcomes import stay_flags

    grid = vitals_hourly_grid_ffill(vitals, stays)
    scr = creatinine.select("stay_id", "charttime", F.lit("scr").alias("kind"), "valuenum")
    grid = asof_latest(
        grid.withColumnRenamed("hour", "charttime"), scr, key="stay_id", time="charttime",
        kind="kind", value="valuenum", kinds={"scr": "last_scr"},
    ).withColumnRenamed("charttime", "hour")
    hourly_urine = urine_hourly_rate(urine, stays).select("stay_id", "hour", "ml_per_kg_h")
    hourly_aki = (
        labels.where(F.col("charttime").isNotNull())
        .groupBy("stay_id", hour_floor("charttime").alias("hour"))
        .agg(F.max(F.col("is_aki").cast("int")).alias("aki_now"))
    )
    g = grid.join(hourly_urine, ["stay_id", "hour"], "left").join(hourly_aki, ["stay_id", "hour"], "left")
    w = Window.partitionBy("stay_id").orderBy("hour")
    g = g.select(
        "*",
        (F.sum("ml_per_kg_h").over(w.rowsBetween(-5, 0)) / F.lit(6.0)).alias("urine_6h_ml_kg_h"),
        F.coalesce(F.max("aki_now").over(w.rowsBetween(1, horizon_hours)), F.lit(0)).alias("aki_next"),
    )
    base = stay_flags(stays.select("stay_id", "patient_id", "intime", "age", "admission_weight"), comorbidities)
    g = g.join(base, "stay_id", "inner").select(
        "stay_id", "hour",
        (micros_between(F.col("intime"), F.col("hour")).cast("double") / F.lit(3_600_000_000.0)).alias("hours_since_admission"),
        "age", "admission_weight", *C.HISTORY_FLAGS, "heart_rate", "map", "bun", "last_scr", "urine_6h_ml_kg_h",
        (F.col("aki_next") > 0).alias("aki_next_24h"),
        is_test_stay().alias("is_test"),
    )
    g = g.checkpoint()  # read several times by the fit, and once more to score
    out = fit_logistic(g, list(ONSET_FEATURES), "aki_next_24h", ["stay_id", "hour"], None, reg)
    return out.select("stay_id", "hour", "aki_next_24h", F.col("p").alias("p_aki_24h"), F.col("is_test").alias("held_out"))
