"""Secret scanning: known shapes of credentials, and random strings of no known shape.

Two character Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A token whose log-likelihood ratio favours the random model
clearly is reported besides what the patterns find. The models become one table of weights
per pair of characters, so scoring is a sum over array lookups.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.spans import count_kind, find_spans, in_order, overlaps, written
from wardlake.llm.storage import documents, sample_texts

KINDS = ["assign", "access", "hex", "random"]

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
#: Tokens long enough to judge. Whether they are random is left to the models.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"

#: Labelled strings of each class used for training, at most.
SAMPLE = 20000
#: Log-likelihood ratio of a whole token above which it counts as random: ordinary tokens are
#: taken to be some 20,000 times as frequent.
THRESHOLD = 10.0
_CODES = 128


def base_spans(text: Column) -> Column:
    """Assignments with a value of 12 characters or more, access keys and long hex strings."""
    assigned = F.filter(find_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_replace(s["value"], ASSIGN_HEAD, "")) >= 12)
    return F.concat(assigned, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex"))


def _pair_codes(value: Column) -> Column:
    """One number per pair of neighbouring characters of an ASCII string."""
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1))) % _CODES
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * _CODES + code(i + 1))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Columns value and random: made-up keys, and ordinary tokens built from words of the texts.

    Keys are digests in hex and base64. Ordinary tokens are neighbouring words joined as in
    source code and in paths, with a number at the end of some, grouped numbers, and lines
    drawn with one character. Both are bounded by SAMPLE.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    random = spark.range(SAMPLE).select(F.when(F.col("id") % 4 == 0, F.substring(digest, 1, 40)).otherwise(F.substring(mixed, 1, 40)).alias("value"), F.lit(1).alias("random"))
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{3,12}\b"), F.lit(0))
    first = sample_texts(docs, "text", SAMPLE // 20).select(F.xxhash64("text").alias("order"), F.slice(words, 1, 60).alias("words"))
    triples = first.select("order", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 3, F.lit(3))).alias("i")).where("size(words) > 3")
    three = F.slice("words", F.col("i"), 3)
    styles = [F.array_join(three, "_"), F.array_join(F.transform(three, F.initcap), ""), F.lower(F.array_join(three, "-")), F.upper(F.array_join(three, "_"))]
    styles += [F.concat(F.lit("/"), F.array_join(three, "/"), F.lit("/")), F.lower(F.array_join(three, "")), F.upper(F.array_join(three, ""))]
    styles += [F.repeat(F.substring(F.lit("-=_/+"), (F.col("i") % 5 + 1).cast("int"), F.lit(1)), F.lit(20))]
    number = lambda *salt: F.pmod(F.xxhash64("order", "i", *map(F.lit, salt)), F.lit(10000)).cast("string")
    styles += [F.concat_ws("-", number(1), number(2), F.concat_ws("/", number(3), number(4)), number(5))]
    style = F.pmod(F.xxhash64("order", "i"), F.lit(2 * len(styles)))
    named = reduce(lambda other, i: F.when(style % len(styles) == i, styles[i]).otherwise(other), range(1, len(styles)), styles[0])
    suffix = F.when(style >= len(styles), F.concat(F.lit("_"), number(0))).otherwise("")
    return random.unionByName(triples.select(F.concat(named, suffix).alias("value"), F.lit(0).alias("random")).limit(SAMPLE))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random against ordinary.

    ``samples`` has value and random (1 or 0). Every transition counts half in advance.
    """
    pairs = samples.where("length(value) > 1").select("random", F.explode(_pair_codes(F.col("value"))).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    models = []
    for label in (0, 1):
        rows = [[counts.get((label, a * _CODES + b), 0) + 0.5 for b in range(_CODES)] for a in range(_CODES)]
        models.append([log(n / sum(row)) for row in rows for n in row])
    return [r - o for o, r in zip(*models, strict=True)]


def scan(docs: DataFrame, weights: list[float]) -> DataFrame:
    """One row per row of ``docs``: doc_id and found, the spans in order with their values.

    ``docs`` needs doc_id and text; other columns are ignored. Null texts hold nothing, and
    long ones are read whole.
    Random strings are reported where no known shape overlaps them.
    """
    # One constant of 128 x 128 numbers, which Spark parses once when it plans the query.
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", base_spans(text).alias("base"), find_spans(text, CANDIDATE, "random").alias("tokens"))
    score = lambda s: F.aggregate(_pair_codes(s["value"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    random = F.filter("tokens", lambda s: ~overlaps(s, F.col("base")) & (score(s) > THRESHOLD))
    return found.select("doc_id", in_order(F.concat("base", random), KINDS).alias("found"))


def secrets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = documents(spark, source_dir)
    found = scan(docs, train(labelled_samples(docs)))
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
    )
