"""Quality rules: repetition limits, and outliers among each language and source.

Every text is measured with SQL functions.  Texts that are very short or repeat
themselves fail at once.  For the others, the measures are transformed towards
normal distributions, and each language and source gets a robust centre and
covariance: the half-sample method of the minimum covariance determinant.  From
two starts, steps alternate between measuring distances and refitting to the
nearest three quarters, and the smaller determinant wins.  Texts far from the
centre, in Mahalanobis distance, are rejected.  Groups with few texts are judged
by the centre of their language, or of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.spans import let
from mercata.session import cut_lineage
from mercata.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
NEAREST = 0.75
#: Makes the covariance of the nearest three quarters of a normal sample in four dimensions unbiased.
CONSISTENCY = 1.486
#: Least standard deviation of each measure, for groups in which most texts agree.
FLOOR = (0.1, 0.05, 0.03, 0.03)
AXES = range(len(FLOOR))
FEWEST = 20


def _repeat_words(words: Column) -> Column:
    """Words covered by runs of WINDOW words that occur twice or more."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda s, p: F.struct(p.alias("last"), (
            s["total"] + F.least(p - s["last"], F.lit(WINDOW))).alias("total")), lambda s: s["total"])

    def repeated(runs: Column) -> Column:
        # Low bits hold the place, high bits the hash; whole hashes are compared after sorting.
        bits = F.ceil(F.log2(F.size(runs) + 1)).cast("int")
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
        packed = F.sort_array(F.transform(runs, lambda h, i: h - F.pmod(h, size) + i))
        placed = F.transform(packed, lambda x: F.pmod(x, size).cast("int"))
        return let(placed, lambda at: covered(F.sort_array(F.filter(at, lambda p, k: (
            F.get(runs, p) == F.get(runs, F.get(at, k - 1))) | (F.get(runs, p) == F.get(runs, F.get(at, k + 1)))))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(
        *[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(repeated(r))))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its measures."""
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    chars = F.char_length(plain)
    lines = F.filter(F.split(plain, "\n", -1), lambda line: F.char_length(F.translate(line, SPACES, "")) > 0)
    out = docs.withColumns({
        "_words": F.regexp_extract_all(plain, F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0)), "_lines": lines,
        "word_chars": F.char_length(F.translate(plain, SPACES, "")).cast("bigint"),
        "n_symbols": (chars - F.char_length(F.translate(plain, SYMBOLS, ""))).cast("bigint"),
        "n_capitals": (chars - F.char_length(F.translate(plain, CAPITALS, ""))).cast("bigint")})
    return out.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": _repeat_words(F.col("_words")).cast("bigint")}).drop(text, "_words", "_lines")


def _vector() -> list[Column]:
    """The transformed measures; logarithms of sizes, and angles for shares."""
    size = F.greatest("word_chars", F.lit(1)).cast("double")
    return [F.log(F.greatest("n_words", F.lit(1)).cast("double")), F.log(size / F.greatest("n_words", F.lit(1))),
            F.asin(F.sqrt(F.col("n_symbols") / size)), F.asin(F.sqrt(F.least(F.col("n_capitals") / size, F.lit(1.0))))]


def _factor(fits: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l_ij`` of the covariances ``s_ij`` and the determinant's logarithm."""
    for i in AXES:
        for j in range(i + 1):
            rest = F.col(f"s_{i}{j}") - sum((F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)), F.lit(0.0))
            fits = fits.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(FLOOR[i] ** 2 / 100))) if i == j
                                   else rest / F.col(f"l_{j}{j}"))
    return fits.withColumn("volume", sum((F.log(f"l_{i}{i}") for i in AXES), F.lit(0.0)))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x_i`` from the centre ``m_i``."""
    steps: list[Column] = []
    for i in AXES:
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}{j}") * steps[j] for j in range(i)), F.lit(0.0))
        steps.append(rest / F.col(f"l_{i}{i}"))
    return sum((s * s for s in steps), F.lit(0.0))


def _refit(rows: DataFrame, keys: list[str], scale: float) -> DataFrame:
    """Centre and covariance of each group's rows."""
    return _factor(rows.groupBy(*keys).agg(
        *[F.avg(f"x_{i}").alias(f"m_{i}") for i in AXES],
        *[(F.covar_pop(f"x_{i}", f"x_{j}") * scale + (FLOOR[i] ** 2 if i == j else 0.0)).alias(f"s_{i}{j}")
          for i in AXES for j in range(i + 1)]))


def _samples(rows: DataFrame) -> DataFrame:
    """``(group, fit, judges)``: the fits that each group's texts shape, and the one that judges them.

    That is the group's own with FEWEST usable texts or more, else that of its
    language, else that of all documents.  Wider fits are made only if needed."""
    sizes = cut_lineage(rows.groupBy("group", "lang").agg(F.count_if(~F.col("base_failed")).alias("n")))
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("_of_lang"), F.min("n").alias("_least"))
    whole = langs.agg(F.min("_of_lang").alias("_least_lang"))
    sizes = sizes.join(langs.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).crossJoin(whole)
    own, wide = F.col("n") >= FEWEST, F.col("_of_lang") >= FEWEST
    lang, everything = F.concat(F.lit("lang "), F.to_json(F.struct("lang"))), F.lit("all")
    judge = F.when(own, F.col("group")).when(wide, lang).otherwise(everything)
    fits = F.array_compact(F.array(F.when(own, F.col("group")), F.when(wide & (F.col("_least") < FEWEST), lang),
                                   F.when(F.col("_least_lang") < FEWEST, everything)))
    return cut_lineage(sizes.select("group", F.explode(fits).alias("fit"), judge.alias("_judge")).select(
        "group", "fit", (F.col("fit") == F.col("_judge")).alias("judges")))


def robust_fits(rows: DataFrame, samples: DataFrame, steps: int = 4) -> DataFrame:
    """For each ``fit`` of ``samples(group, fit)`` the one with the least determinant over ``rows(group, x_0, ...)``."""
    def beside(fits: DataFrame) -> DataFrame:
        # Joined by group, so that the rows of a wide fit don't meet in one task.
        return rows.join(samples.select("group", "fit").join(fits, "fit"), "group")

    every = rows.join(samples.select("group", "fit"), "group")
    middle = every.groupBy("fit").agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(f"x_{i}", 0.5, 1000).alias(f"m_{i}") for i in AXES])
    middle = cut_lineage(middle.filter(F.col("n") >= FEWEST).drop("n"))
    spread = beside(middle).groupBy("fit").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in AXES],
        *[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5, 1000).alias(f"d_{i}") for i in AXES])
    by_median = _factor(spread.select("fit", F.lit(0).alias("start"), *[f"m_{i}" for i in AXES], *[
        (F.pow(1.4826 * F.col(f"d_{i}"), 2) + FLOOR[i] ** 2 if i == j else F.lit(0.0)).alias(f"s_{i}{j}")
        for i in AXES for j in range(i + 1)]))
    by_mean = _refit(beside(middle.select("fit", F.lit(1).alias("start"))), ["fit", "start"], 1.0)
    fits = cut_lineage(by_median.unionByName(by_mean))
    for _ in range(steps):
        limit = beside(fits).withColumn("far", _distance()).groupBy("fit", "start").agg(
            F.percentile_approx("far", NEAREST, 1000).alias("limit"))
        near = beside(fits.join(limit, ["fit", "start"])).filter(_distance() <= F.col("limit"))
        fits = cut_lineage(_refit(near, ["fit", "start"], CONSISTENCY))
    best = fits.groupBy("fit").agg(F.min(F.struct("volume", "start")).alias("best"))
    return fits.join(best.select("fit", "best.start"), ["fit", "start"]).drop("start", "volume")


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                        source: str = "source", farthest: float = 60.0) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns ``key``, the measures, ``distance`` (squared, from the centre of the
    row's language and source), ``base_failed`` and ``kept``.  A null text
    counts as empty and fails.  Null languages and sources are groups of their
    own.  With fewer than 20 usable texts in a group, the centre is that of its
    language; with fewer in the language too, that of all documents.  Only if
    those are fewer than 20 as well is there no distance, and no outlier.
    """
    group = F.to_json(F.struct(F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source")))
    rows = measures(docs.select(F.col(key).alias("key"), group.alias("group"), F.col(lang).cast("string").alias("lang"),
                                F.col(text).alias("text")))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    rows = cut_lineage(rows.withColumns({f"x_{i}": x for i, x in enumerate(_vector())}))
    samples = _samples(rows)
    fits = robust_fits(rows.filter(~F.col("base_failed")).select("group", *[f"x_{i}" for i in AXES]), samples)
    judges = samples.filter("judges").select("group", "fit").join(fits, "fit")
    judged = rows.join(judges, "group", "left").withColumn("distance", _distance())
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)).alias("kept"), "distance")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return apply_quality_rules(read_table(spark, base_dir, "documents"))
