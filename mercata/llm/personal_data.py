"""Personal data in texts: known formats, and identifiers found by context.

Email addresses, network addresses, payment cards and phone numbers follow
from their formats.  They are then the seeds of a bootstrap: the words before
a seed form a pattern ("account number"), and other number-like words after
the same pattern become instances.  Scores flow between the two sides of this
graph, from instances to the patterns that hold them and back.  Patterns that
end with a high confidence mark identifiers of unseen formats; confident
instances become seeds for further patterns, until nothing new is learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.spans import MARKS, SPANS, digest, listing, marks, match_spans
from mercata.session import cut_lineage
from mercata.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive loops and starts only where a run of characters starts, or where
#: the last match ended, keep the time in proportion to a text's length.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The next digit of a word.  Steps that never go back, written out instead of looped, are several times faster.
DIGIT = r"[^\s\d]{0,12}+\d"
#: A word with four digits or more, without punctuation around it.
NUMBERED = rf"(?<![^\s(\"'])(?={DIGIT * 4})[A-Za-z0-9](?:[A-Za-z0-9]|[-_./](?=[A-Za-z0-9]))*+"
BEFORE = r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    worth = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros don't count; more than three digits after them exceed 255.
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    size = F.char_length(_digits(value))
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(_digits(value))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _format_spans(text: Column, kind: str) -> Column:
    found = match_spans(text, FORMATS[kind])
    if kind == "email":
        # The sign alone is found much faster than the format, which nearly every character could start.
        found = F.when(text.contains("@"), found).otherwise(F.array().cast(SPANS))
    return F.filter(found, lambda s: _valid(kind, s["value"]))


def _count(found: str, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def _pattern(before: Column) -> Column:
    """The last two words in lower case, or null if there aren't two."""
    found = F.lower(F.concat_ws(" ", F.regexp_extract(before, BEFORE, 1), F.regexp_extract(before, BEFORE, 2)))
    return F.when(F.char_length(found) > 1, found)


def learn(instances: DataFrame, rounds: int, least_seeds: int, trust: float) -> tuple[DataFrame, DataFrame]:
    """Trusted patterns and confidently learnt values, from ``instances(pattern, value, seed)``.

    A seed scores 1.  A pattern's score is the mean score of its distinct
    values, lowered for few values; another value's score is the mean over its
    patterns.  After ``rounds`` of this, patterns with ``least_seeds`` distinct
    seeds and a score of ``trust`` are accepted and score 1 from then on.  Values
    that follow one of them and score ``trust`` over all their patterns become
    seeds, so common numbers don't.  This repeats until nothing is added."""
    edges = cut_lineage(instances.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")).withColumns(
        {"known": F.col("seed"), "accepted": F.lit(0.0)}))
    before, size = None, F.sum(F.col("known") + F.col("accepted"))
    while before != (before := edges.agg(size).first()[0]):
        scored = edges.withColumn("score", F.col("known"))
        for _ in range(rounds):
            patterns = scored.groupBy("pattern").agg(F.sum("known").alias("_seeds"), F.greatest(
                F.max("accepted"), F.sum("score") / (F.count(F.lit(1)) + 1)).alias("_trust"))
            patterns = patterns.withColumn("_accepted", (
                (F.col("_seeds") >= least_seeds) & (F.col("_trust") >= trust)).cast("double"))
            told = scored.drop("_accepted", "_learnt").join(patterns, "pattern")
            values = told.groupBy("value").agg(F.avg("_trust").alias("_score"), F.max(
                F.greatest("accepted", "_accepted")).alias("_follows"))
            scored = cut_lineage(told.join(values, "value").select(
                "pattern", "value", "seed", "known", "accepted", F.greatest("known", "_score").alias("score"),
                F.greatest("accepted", "_accepted").alias("_accepted"),
                ((F.col("_follows") > 0) & (F.col("_score") >= trust)).cast("double").alias("_learnt")))
        edges = cut_lineage(scored.select("pattern", "value", "seed", F.greatest("known", "_learnt").alias("known"),
                                          F.col("_accepted").alias("accepted")))
    return (edges.filter("accepted > 0").select("pattern").distinct(),
            edges.filter("known > seed").select("value").distinct())


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 3,
                       least_seeds: int = 5, trust: float = 0.6) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns ``key``, ``found`` (marks of the known formats) and ``learnt``
    (marks of identifiers known only by context, as kind 4: all that follow a
    trusted pattern, and confidently learnt ones wherever they stand).  A null or empty
    text has none; rows with equal or null keys stay apart; other columns are
    ignored.
    """
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    spans = docs.select(F.col(key).alias("key"), *[_format_spans(plain, k).alias(k) for k in KINDS],
                        match_spans(plain, NUMBERED).alias("other"))
    known = F.concat(*[marks(F.col(k), i) for i, k in enumerate(KINDS)])

    def context(found: Column, seed: bool) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value"),
            _pattern(s["before"]).alias("pattern"), F.lit(seed).alias("seed")))

    spans = spans.withColumn("found", known).withColumn("other", F.filter("other", lambda s: ~F.exists(
        "found", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))))
    spans = spans.select("key", "found", F.concat(*[context(F.col(k), True) for k in KINDS], context(
        F.col("other"), False)).alias("instances"))
    spans = cut_lineage(spans.withColumn("row", F.monotonically_increasing_id()))

    instances = spans.select("row", F.explode("instances").alias("i")).select("row", "i.*")
    patterns, values = learn(instances.filter(F.col("pattern").isNotNull()), rounds, least_seeds, trust)
    others = instances.filter(~F.col("seed"))
    marked = others.join(patterns, "pattern", "left_semi").unionByName(others.join(values, "value", "left_semi"))
    learnt = marked.groupBy("row").agg(F.sort_array(F.collect_set(
        F.struct("start", F.lit(len(KINDS)).alias("kind"), "end"))).cast(MARKS).alias("learnt"))
    return spans.join(learnt, "row", "left").select(
        F.col("key").alias(key), "found", F.coalesce("learnt", F.array().cast(MARKS)).alias("learnt"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every whole document: counts and places, with a checksum of the known formats' places."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    counts = [_count("found", i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    names = [*KINDS, "context"]
    return found.select("doc_id", *counts, digest(listing(F.col("found"), names)).alias("base_sha256"),
                        listing(F.concat("found", "learnt"), names).alias("spans"))
