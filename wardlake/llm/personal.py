"""Personal data: e-mail and IP addresses, card and phone numbers, and numbers like them.

Strict patterns find the four known kinds. Grouped numbers that fit none of them are judged
by weak supervision: a shape pattern, a gazetteer of dialling prefixes, the words around and
the company of certain finds each vote or abstain. Expectation-maximisation estimates from
the votes alone how reliable each labeler is, and its probabilities train the linear
classifier that makes the decision.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.spans import count_kind, find_spans, in_order, overlaps, written
from wardlake.llm.storage import documents, stored

KINDS = ["email", "ip", "card", "phone", "number"]

# A match can only begin where a run of its characters does, or where the last one ended.
# Saying so keeps the search linear in very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Three groups of digits, as in local phone, social security and customer numbers, or dates.
NUMBER = r"(?<![A-Za-z0-9+./-])\(?[0-9]{2,4}\)?[\x20./-][0-9]{2,4}[\x20./-][0-9]{2,6}(?![A-Za-z0-9./-])"

PREFIXES = ["00", "01", "02", "03", "04", "06", "07", "08", "09", "800", "888", "555"]
CONTEXT = r"(?i)\b(phone|tel|call|mobile|cell|fax|contact|ssn|social security|passport|customer|account|patient)\b"
COUNTER_CONTEXT = r"(?i)\b(date|on|since|until|version|page|pages|total|isbn|section|room|price)\b"
#: Characters before a number that count as its context, and those between neighbours.
NEAR = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right is doubled."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = 2 * digit
        return total + F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """Matches of the four strict patterns whose digits pass their checks."""
    length = lambda s: F.length(_digits(s["value"]))
    small = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"
    return F.concat(
        find_spans(text, EMAIL, "email"),
        F.filter(find_spans(text, IP, "ip"), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(small))),
        F.filter(find_spans(text, CARD, "card"), lambda s: F.when(length(s).between(12, 19), _luhn(_digits(s["value"]))).otherwise(False)),
        F.filter(find_spans(text, PHONE, "phone"), lambda s: length(s).between(9, 15)),
    )


def _votes(text: Column, span: Column, base: Column) -> dict[str, Column]:
    """Votes of the labelers on a span: 1 personal, 0 not, -1 no opinion."""
    value = span["value"]
    begin = F.greatest(span["start"] - NEAR, F.lit(0))
    before = F.substring(text, (begin + 1).cast("int"), (span["start"] - begin).cast("int"))
    opinion = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    day = value.rlike(r"^(0?[1-9]|[12][0-9]|3[01])[./-](0?[1-9]|1[0-2])[./-]([0-9]{2}|[12][0-9]{3})$|^[12][0-9]{3}[./-][0-9]{2}[./-][0-9]{2}$")
    near = F.exists(base, lambda b: (b["start"] < span["end"] + NEAR) & (span["start"] < b["end"] + NEAR))
    return {
        "shape": opinion(value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}$"), day),
        "gazetteer": opinion(F.array_contains(F.array(*map(F.lit, PREFIXES)), F.regexp_extract(value, r"^\(?(00|0[1-9]|[0-9]{3})", 1)), F.length(_digits(value)) < 7),
        "context": opinion(before.rlike(CONTEXT), before.rlike(COUNTER_CONTEXT)),
        "company": opinion(near, F.size(base) == 0),
    }


LABELERS = ["shape", "gazetteer", "context", "company"]


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is personal, by expectation-maximisation.

    ``counts`` has how often each combination of votes occurs. Labelers start out as right
    in four votes of five. Two votes of each kind are added, so that no rate becomes 0 or 1.
    """
    prior, rates = 0.5, [{0: 0.2, 1: 0.8} for _ in LABELERS]  # P(vote 1 | class)
    chance = {}
    for _ in range(rounds):
        for votes in counts:
            odds = log(prior / (1 - prior))
            for vote, rate in zip(votes, rates, strict=True):
                if vote >= 0:
                    odds += log(rate[1] / rate[0]) if vote else log((1 - rate[1]) / (1 - rate[0]))
            chance[votes] = 1 / (1 + exp(-odds))
        total = sum(counts.values())
        prior = (sum(n * chance[v] for v, n in counts.items()) + 1) / (total + 2)
        for i, rate in enumerate(rates):
            for label in (0, 1):
                weight = {v: n * (chance[v] if label else 1 - chance[v]) for v, n in counts.items() if v[i] >= 0}
                yes = sum(w for v, w in weight.items() if v[i])
                rate[label] = (yes + (1.6 if label else 0.4)) / (sum(weight.values()) + 2)
    return chance


def _features(votes: Iterable[int]) -> list[float]:
    return [1.0, *(x for vote in votes for x in (float(vote == 1), float(vote == 0)))]


def fit_classifier(counts: dict[tuple[int, ...], int], chance: dict[tuple[int, ...], float], rounds: int = 500) -> list[float]:
    """Logistic regression of the estimated probabilities on the votes, by gradient steps."""
    weights, total = [0.0] * (1 + 2 * len(LABELERS)), max(1, sum(counts.values()))
    for _ in range(rounds):
        slope = [0.01 * w for w in weights]
        for votes, n in counts.items():
            x = _features(votes)
            error = 1 / (1 + exp(-sum(w * f for w, f in zip(weights, x, strict=True)))) - chance[votes]
            slope = [s + n / total * error * f for s, f in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and found, the spans in order with their values.

    ``docs`` needs doc_id and text; other columns are ignored. Null texts hold nothing.
    Grouped numbers are reported as ``number`` where no strict match overlaps them and the
    classifier favours personal data.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.select("doc_id", text.alias("text"), base_spans(text).alias("base"), find_spans(text, NUMBER, "number").alias("numbers"))
    free = F.filter("numbers", lambda s: ~overlaps(s, F.col("base")))
    judged = F.transform(free, lambda s: F.struct(s.alias("span"), F.array(*_votes(F.col("text"), s, F.col("base")).values()).alias("votes")))
    spans = stored(spans.select("doc_id", "base", judged.alias("numbers")))
    # Three opinions of four labelers: 81 rows at most.
    votes = spans.select(F.explode("numbers.votes").alias("votes")).groupBy("votes").count()
    counts = {tuple(r["votes"]): r["count"] for r in votes.collect()}
    weights = fit_classifier(counts, estimate(counts))
    combinations = product((-1, 0, 1), repeat=len(LABELERS))
    accepted = [v for v in combinations if sum(w * f for w, f in zip(weights, _features(v), strict=True)) > 0]
    accepted = F.array(*(F.lit("".join(map(str, v))) for v in accepted)).cast("array<string>")
    personal = F.filter("numbers", lambda n: F.array_contains(accepted, F.array_join(n["votes"].cast("array<string>"), "")))
    return spans.select("doc_id", in_order(F.concat("base", F.transform(personal, lambda n: n["span"])), KINDS).alias("found"))


def personal_query(spark: SparkSession, source_dir: str) -> DataFrame:
    found = find_personal(documents(spark, source_dir))
    base = F.filter("found", lambda s: s["kind"] != "number")
    return found.select(
        "doc_id", *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
    )
