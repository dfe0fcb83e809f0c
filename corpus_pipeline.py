"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
it returned, and the folder of the tables.  Its result is written as Parquet
and read again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.mixing import mixed_documents
from mercata.llm.near_duplicates import near_duplicates
from mercata.llm.packing import pack_documents, word_tokenizer_file
from mercata.llm.quality_rules import apply_quality_rules
from mercata.llm.secret_scan import find_secrets, redact
from mercata.session import checkpoint_dir, release_shuffles
from mercata.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, since ids may be null or repeated.

    Both are written together, so that every later reading finds the same numbers.
    Files that only the stage before needed are deleted first."""
    path = f"{checkpoint_dir(spark)}/rows-{uuid4().hex}"
    release_shuffles(spark)
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``rows`` whose number is in ``kept``."""
    return rows.join(kept.select("_row").hint("merge"), "_row", "left_semi").drop("_row")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _numbered(spark, docs)
    return _only(rows, apply_quality_rules(rows, "_row").filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id; null ids come last."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows, "_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    return _only(rows, rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    found = find_secrets(docs)
    return found.withColumn("text", redact(found)).withColumn("n_chars", F.char_length("text").cast("bigint")).select(
        docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn, and repeated where a source is small, to the sources' target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return pack_documents(docs, word_tokenizer_file(), by_word=True)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; their results stay in a new folder beside the checkpoints."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
