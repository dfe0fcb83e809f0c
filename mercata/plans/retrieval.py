"""Vector and keyword retrieval: exact, clustered and quantized nearest
neighbours, BM25, reciprocal rank fusion and review embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.operators.ranking import top_n_per_group
from mercata.operators.timeline import running_sums_by_key
from mercata.operators.vectors import Quantizer, blocked_top_k, norm_of
from mercata.session import cut_lineage
from mercata.sources.tables import Tables


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors with a value in every dimension; a null vector has no similarity."""
    e = Tables(spark, base_dir).embeddings
    e = e.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
    return e.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))


def vector_knn(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Exact ten nearest neighbours of every vector by cosine similarity."""
    # Vectors only meet vectors of the same dimension.
    v = _vectors(spark, base_dir).withColumn("key", F.size("vec").cast("bigint"))
    out = blocked_top_k(v, v, k)
    return out.select("query_id", "rank", "neighbor_id", "similarity")


# --------------------------------------------------------------------------- clustered search


def _nearest_clusters(centers: np.ndarray, n: int):
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def nearest(vecs: pd.Series) -> pd.Series:
        out = []
        for v in vecs:
            x = np.asarray(v, dtype=np.float64)
            norm = np.linalg.norm(x)
            if norm == 0:
                out.append([])
                continue
            d = ((centers - x / norm) ** 2).sum(axis=1)
            out.append(np.argsort(d, kind="stable")[:n].astype(np.int64).tolist())
        return pd.Series(out)
    return nearest


def ivf_search(spark: SparkSession, base_dir: str, nlist: int = 16, nprobe: int = 4, k: int = 10,
               copies: int = 4, seed: int = 7) -> DataFrame:
    """Approximate neighbours: the corpus is clustered by k-means on unit
    vectors; each query scores only the corpus rows of its nearest clusters.
    Each row is stored in its ``copies`` nearest clusters, which finds more
    neighbours across their borders for as many times the space."""
    v = _vectors(spark, base_dir).filter(norm_of("vec") > 0)
    unit = v.withColumn("features", array_to_vector(F.transform("vec", lambda x: x / norm_of("vec"))))
    model = KMeans(k=nlist, seed=seed, featuresCol="features", predictionCol="cluster").fit(unit)
    # The model is nlist centroids: small, bounded by the parameter.
    centers = np.asarray([c for c in model.clusterCenters()], dtype=np.float64)
    corpus = v.select("id", "vec", F.explode(_nearest_clusters(centers, copies)(F.col("vec"))).alias("key"))
    probes = v.withColumn("key", F.explode(_nearest_clusters(centers, nprobe)(F.col("vec"))))
    out = blocked_top_k(probes.select("id", "vec", "key"), corpus, k)
    return out.select("query_id", "rank", "neighbor_id", "similarity")


def quantized_search(spark: SparkSession, base_dir: str, shortlist: int = 50, k: int = 10,
                     levels: int = 256) -> DataFrame:
    """Neighbours from 8-bit scalar-quantized vectors: a shortlist by quantized
    cosine, rescored exactly in the tasks that find it."""
    v = _vectors(spark, base_dir).filter(norm_of("vec") > 0)
    dims = v.select(F.posexplode("vec").alias("d", "x")).groupBy("d").agg(F.min("x").alias("lo"),
                                                                          F.max("x").alias("hi"))
    # One row per dimension: a small table.
    ranges = sorted((r.d, r.lo, r.hi) for r in dims.collect())
    low = np.array([r[1] for r in ranges], dtype=np.float64)
    width = np.array([r[2] - r[1] for r in ranges], dtype=np.float64)
    quantizer = Quantizer(low, np.where(width > 0, width / (levels - 1), 1.0), levels)
    v = v.withColumn("key", F.lit(0).cast("bigint"))
    short = blocked_top_k(v, v, shortlist, quantizer=quantizer)
    w = Window.partitionBy("query_id").orderBy(F.col("exact").desc(), F.col("neighbor_id").asc())
    best = short.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return best.select("query_id", F.col("rank").cast("int"), "neighbor_id", F.col("exact").alias("similarity"))


# --------------------------------------------------------------------------- keyword search

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
SCORES_PER_TASK = 1_000_000
SCORE_UNIT = 2.0**40
#: Stands once in the postings of every document, to count documents; no term is empty.
EVERY_TEXT = ""


def tokens(text: F.Column) -> F.Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != "")


def bm25(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
         digits: int | None = None) -> DataFrame:
    """BM25 top ``k`` documents per query.  ``docs(doc_id, text)``,
    ``queries(query_id, text)``.  Scores are rounded to ``digits`` before they are ranked, if given.

    Only postings of terms that occur in some query are kept (a semi-join
    against the distinct query terms, before any aggregation), so the shuffle
    carries the matching postings rather than the whole corpus vocabulary.
    They are written once and serve the number and mean length of documents, the
    document frequencies and the scores, so each text is read and split once.
    Scores are added up and ranked where a document's postings are, so only the
    best ``k`` of each task travel on; tasks hold a bounded number of scores.
    Term and document frequencies of the kept terms are exact.
    """

    def with_mark(toks: F.Column) -> F.Column:
        """The terms and ``EVERY_TEXT``, also for a null text."""
        return F.array_append(F.coalesce(toks, F.array().cast("array<string>")), F.lit(EVERY_TEXT))

    d = docs.select("doc_id", tokens(F.col("text")).alias("toks")).withColumn("dl", F.size("toks"))
    qt = queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term"))
    wanted = queries.select(F.explode(with_mark(tokens(F.col("text")))).alias("term")).distinct()
    terms = d.select("doc_id", "dl", F.explode(with_mark(F.col("toks"))).alias("term"))
    post = terms.join(wanted, "term", "left_semi").groupBy("doc_id", "dl", "term").agg(F.count(F.lit(1)).alias("f"))
    post = cut_lineage(post)
    # One row per term of the queries; the row of the mark has the number and mean length of documents.
    df = cut_lineage(post.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("f").alias("n"),
        (F.sum(F.col("dl") * F.col("f")) / F.sum(F.when(F.col("dl").isNotNull(), F.col("f")))).alias("avgdl")))
    stats = df.filter(F.col("term") == EVERY_TEXT).first()
    n, avgdl = (stats["n"], stats["avgdl"] or 1.0) if stats else (0, 1.0)
    tasks = 1 + n * queries.count() // SCORES_PER_TASK
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("f") * (k1 + 1) / (F.col("f") + k1 * (1 - b + b * F.col("dl") / F.lit(avgdl)))
    # The terms of the queries are few beside the postings.
    hits = post.filter(F.col("term") != EVERY_TEXT).repartition(tasks, "doc_id").join(
        F.broadcast(qt.join(df.select("term", "df"), "term")), "term").withColumn("s", idf * tf)
    # Whole numbers add up alike in any order, so documents with equal terms tie exactly.
    total = F.sum(F.round(F.col("s") * SCORE_UNIT).cast("bigint")) / F.lit(SCORE_UNIT)
    total = total if digits is None else F.round(total, digits)
    scores = hits.groupBy("query_id", "doc_id").agg(total.alias("score")).filter(F.col("score") > 0)
    best = top_n_per_group(scores, ["query_id"], [F.col("score").desc(), F.col("doc_id").asc()], k)
    return best.select("query_id", F.col("rank").cast("int"), "doc_id", "score")


def document_bm25(spark: SparkSession, base_dir: str) -> DataFrame:
    """BM25 ranking of documents for each benchmark query."""
    t = Tables(spark, base_dir)
    return bm25(t.documents.select("doc_id", "text"),
                t.benchmark.select(F.col("item_id").alias("query_id"), "text"))


def rrf(rankings: DataFrame, key: str, item: str, k: int = 60) -> DataFrame:
    """Reciprocal rank fusion: per ``key`` and ``item``, sum of 1 / (k + rank)
    over the ranking columns of ``rankings(key, item, source, rank)``."""
    return rankings.groupBy(key, item).agg(F.sum(1.0 / (F.lit(k) + F.col("rank"))).alias("score"))


def review_rrf_ranking(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Each product's reviews ordered by fusing a usefulness and a recency ranking.

    Rank positions are running counts per product computed within buckets
    that follow each ranking's order (vote value and id range; review day) and
    offset by the product's earlier buckets, so a product with very many
    reviews is spread over many tasks.
    """
    r = Tables(spark, base_dir).reviews.dropDuplicates(["review_id"]).withColumn("_one", F.lit(1))
    by_votes = [F.col("helpful_votes").desc(), F.col("review_id").asc()]
    votes_bucket = F.struct((-F.col("helpful_votes")).alias("v"), F.floor(F.col("review_id") / 4096).alias("i"))
    r = running_sums_by_key(r, "product_id", votes_bucket, by_votes, ["_one"]).withColumnRenamed("_one_so_far", "rv")
    by_time = [F.col("review_time").desc(), F.col("review_id").asc()]
    r = running_sums_by_key(r, "product_id", -F.unix_date(F.to_date("review_time")), by_time, ["_one"]) \
        .withColumnRenamed("_one_so_far", "rt")
    long = r.select("product_id", "review_id", F.explode(F.array("rv", "rt")).alias("rank"))
    fused = rrf(long, "product_id", "review_id")
    best = top_n_per_group(fused, ["product_id"], [F.col("score").desc(), F.col("review_id").asc()], n)
    return best.select("product_id", F.col("rank").cast("int"), "review_id", "score")


REVIEW_RRF_RANKING_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
k AS (SELECT product_id, review_id,
             row_number() OVER (PARTITION BY product_id ORDER BY helpful_votes DESC, review_id) AS rv,
             row_number() OVER (PARTITION BY product_id ORDER BY review_time DESC, review_id) AS rt FROM r),
s AS (SELECT product_id, review_id, 1.0 / (60 + rv) + 1.0 / (60 + rt) AS score FROM k),
o AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, review_id) AS rank FROM s)
SELECT product_id, CAST(rank AS INTEGER) AS rank, review_id, score FROM o WHERE rank <= 20
"""


def embed_texts(df: DataFrame, text_cols: list[str], dim: int = 256) -> DataFrame:
    """Dense unit vectors of hashed token counts of the joined text columns,
    computed batch by batch inside Spark (feature hashing, then L2 norm)."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols])
    d = df.withColumn("_toks", tokens(text))
    tf = HashingTF(inputCol="_toks", outputCol="_tf", numFeatures=dim).transform(d)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return unit.withColumn("embedding", vector_to_array("_unit", "float32")).drop("_toks", "_tf", "_unit")


def review_embeddings(spark: SparkSession, base_dir: str, dim: int = 256) -> DataFrame:
    """Title and body of every review encoded as a dense vector for retrieval."""
    r = Tables(spark, base_dir).reviews.dropDuplicates(["review_id"])
    return embed_texts(r, ["title", "body"], dim).select("review_id", "product_id", "embedding")


def retrieval_metrics(results: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """Precision and recall at ``k`` per query: ``results(query_id, rank,
    doc_id)``, ``truth(query_id, doc_id)``."""
    top = results.filter(F.col("rank") <= k).select("query_id", "doc_id").withColumn("_hit", F.lit(1))
    rel = truth.groupBy("query_id").agg(F.count(F.lit(1)).alias("_rel"))
    hits = top.join(truth.withColumn("_t", F.lit(1)), ["query_id", "doc_id"], "left") \
        .groupBy("query_id").agg(F.count("_t").alias("_hits"))
    j = rel.join(hits, "query_id", "left").fillna(0, ["_hits"])
    return j.select("query_id", (F.col("_hits") / F.lit(k)).alias("precision"),
                    (F.col("_hits") / F.col("_rel")).alias("recall"))


def rerank(candidates: DataFrame, score: F.Column, n: int = 5, min_score: float | None = None) -> DataFrame:
    """Second-stage scoring of ``candidates(query_id, doc_id, ...)`` and a cut at ``n``."""
    c = candidates.withColumn("rerank_score", score)
    if min_score is not None:
        c = c.filter(F.col("rerank_score") >= min_score)
    return top_n_per_group(c, ["query_id"], [F.col("rerank_score").desc(), F.col("doc_id").asc()], n)


def assemble_context(hits: DataFrame, chunks: DataFrame, budget: int = 4096) -> DataFrame:
    """Context per query: each hit chunk with one neighbour on either side
    (``chunks(doc_id, pos, text, tokens)``), numbered by best hit rank, cut
    where the running token count passes ``budget``."""
    near = hits.select("query_id", "rank", "doc_id", F.explode(F.array(
        F.col("pos") - 1, F.col("pos"), F.col("pos") + 1)).alias("pos"))
    near = near.groupBy("query_id", "doc_id", "pos").agg(F.min("rank").alias("rank"))
    j = near.join(chunks, ["doc_id", "pos"])
    w = Window.partitionBy("query_id").orderBy("rank", "doc_id", "pos")
    j = j.withColumn("_used", F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    j = j.filter(F.col("_used") <= budget).withColumn("source_no", F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("rank")))
    g = j.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "doc_id", "pos", "source_no",
                                                                        "text"))).alias("_c"))
    return g.select("query_id", F.array_join(F.transform("_c", lambda x: F.concat(
        F.lit("["), x["source_no"].cast("string"), F.lit("] "), x["text"])), "\n").alias("context"))


def sparse_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Inner product of sparse vectors ``(id, vec MAP<INT, FLOAT>)`` through
    postings joined on the dimension."""
    dp = docs.select(F.col("id").alias("doc_id"), F.explode("vec").alias("dim", "dw"))
    qp = queries.select(F.col("id").alias("query_id"), F.explode("vec").alias("dim", "qw"))
    s = qp.join(dp, "dim").groupBy("query_id", "doc_id").agg(F.sum(F.col("qw") * F.col("dw")).alias("score"))
    return top_n_per_group(s, ["query_id"], [F.col("score").desc(), F.col("doc_id").asc()], k)


def embed_with(df: DataFrame, text_cols: list[str], encoder, dim: int, batch: int = 32) -> DataFrame:
    """Encode joined text columns with a caller's encoder in batches inside
    the tasks: ``encoder(list[str]) -> array (n, dim)``.  Rows keep their columns
    and gain ``embedding``."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols])
    src = df.withColumn("_text", text)
    schema = T.StructType([*src.schema.fields, T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def run(frames):
        for pdf in frames:
            out = []
            texts = pdf["_text"].tolist()
            for i in range(0, len(texts), batch):
                vecs = np.asarray(encoder(texts[i:i + batch]), dtype=np.float32).reshape(-1, dim)
                out.extend(v.tolist() for v in vecs)
            yield pdf.assign(embedding=out)

    return src.mapInPandas(run, schema).drop("_text")


# --------------------------------------------------------------------------- context for questions

WORD_GAP = r"[\x20\x09-\x0D]+"


def word_chunks(docs: DataFrame, size: int) -> DataFrame:
    """Consecutive pieces of ``size`` words, the last one shorter: ``(part(doc_id, chunk, doc_words), text)``.

    Documents without words have none.  ``docs(doc_id, text)``."""
    d = docs.select("doc_id", F.filter(F.split("text", WORD_GAP), lambda w: w != "").alias("_w")).filter(F.size("_w") > 0)
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size("_w") - 1) / size).cast("int")),
                         lambda n: F.array_join(F.slice("_w", n * size + 1, size), " "))
    return d.select("doc_id", F.size("_w").alias("doc_words"), F.posexplode(pieces).alias("chunk", "text")).select(
        F.struct("doc_id", "chunk", "doc_words").alias("part"), "text")


def fill_context(hits: DataFrame, size: int, budget: int) -> DataFrame:
    """The chunks to show for each question: every hit between its two neighbours, none twice.

    Hits come in order of ``rank``, and the context ends before it exceeds
    ``budget`` words.  Neighbours follow from the document's length, so no text is
    read again.  ``hits(query_id, rank, part)``; returns one row per chunk with its position."""
    near = hits.select("query_id", F.col("rank").alias("source"), "part.doc_id", "part.doc_words",
                       F.explode(F.sequence(F.col("part.chunk") - 1, F.col("part.chunk") + 1)).alias("chunk"))
    words = F.least(F.lit(size), F.col("doc_words") - F.col("chunk") * size)
    near = near.withColumn("words", words).filter((F.col("chunk") >= 0) & (F.col("words") > 0)).groupBy(
        "query_id", "doc_id", "chunk", "words").agg(F.min("source").alias("source"))
    order = Window.partitionBy("query_id").orderBy("source", "chunk")
    return near.withColumn("_used", F.sum("words").over(order)).withColumn("position", F.row_number().over(order)).filter(
        F.col("_used") <= budget).select("query_id", "position", "source", "doc_id", "chunk", "words")


def answer_context(spark: SparkSession, base_dir: str, size: int = 512, sources: int = 5, budget: int = 4096) -> DataFrame:
    """For each question, the passages to answer it from: its best chunks by BM25 and their neighbours, within a budget."""
    t = Tables(spark, base_dir)
    chunks = word_chunks(t.documents.select("doc_id", "text"), size).withColumnRenamed("part", "doc_id")
    hits = bm25(chunks, t.benchmark.select(F.col("item_id").alias("query_id"), "text"), sources, digits=6)
    return fill_context(hits.withColumnRenamed("doc_id", "part"), size, budget)


ANSWER_CONTEXT_SQL = r"""
WITH d AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS w FROM documents),
c AS (SELECT doc_id, w, unnest(range((len(w) + 511) // 512)) AS chunk FROM d),
p AS (SELECT doc_id, chunk, len(w[chunk * 512 + 1:chunk * 512 + 512]) AS words, list_filter(regexp_split_to_array(
        lower(array_to_string(w[chunk * 512 + 1:chunk * 512 + 512], ' ')), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS t FROM c),
s AS (SELECT count(*) AS n, avg(len(t)) AS mean FROM p),
f AS (SELECT doc_id, chunk, dl, term, count(*) AS f FROM (SELECT doc_id, chunk, len(t) AS dl, unnest(t) AS term FROM p) GROUP BY ALL),
q AS (SELECT DISTINCT item_id AS query_id, unnest(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS term
      FROM benchmark),
k AS (SELECT term, count(*) AS df FROM f GROUP BY term),
b AS (SELECT query_id, doc_id, chunk, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * f * 2.2
             / (f + 1.2 * (0.25 + 0.75 * dl / mean))), 6) AS score
      FROM q JOIN f USING (term) JOIN k USING (term), s GROUP BY ALL),
h AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id, chunk) AS source FROM b WHERE score > 0
      QUALIFY source <= 5),
x AS (SELECT query_id, p.doc_id, p.chunk, words, min(source) AS source FROM h JOIN p
      ON p.doc_id = h.doc_id AND p.chunk BETWEEN h.chunk - 1 AND h.chunk + 1 GROUP BY ALL),
y AS (SELECT *, row_number() OVER o AS position, sum(words) OVER o AS used FROM x
      WINDOW o AS (PARTITION BY query_id ORDER BY source, chunk))
SELECT query_id, position, source, doc_id, chunk, words FROM y WHERE used <= 4096
"""
