"""Preparation of a text corpus for training, in stages.

Each stage takes all documents that the one before it kept. Its result is stored
before the next stage reads it. Ids can repeat or be missing: what a stage finds
travels with its row, or is joined by a row number of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlens.llm import contamination, near_duplicates, personal_data, quality
from navlens.llm.queries import pack_documents
from navlens.session import stage_table
from navlens.sources.tables import read_table


# Texts go to Python workers in batches of at most this size, so that long ones don't fill their memory.
BATCH_SIZE = "8m"


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Limit the session's Arrow batches when ``stage`` is called; the limit stays, as its result is computed later."""
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)
        return stage(spark, docs, sf_dir)
    return limited


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Texts keyed by their whole row, so that findings need no join."""
    return docs.select(F.struct("*").alias("row"), "text")


@_in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; all of them without labelled texts of both kinds."""
    net = quality.train(docs, read_table(spark, sf_dir, "labels"), "quality")
    if not net.trained:
        return docs
    return quality.score(_whole_rows(docs), net, "row").where("score >= 0.5").select("row.*")


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every class of near duplicates.

    Of rows that repeat an id one stays; a row without id stays only if its class has no id.
    """
    rows = stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    linked = near_duplicates.near_duplicates(rows, key="_row").where("links > 0")
    copies = stage_table(linked.join(rows.select("_row", "doc_id"), "_row").select("_row", "class_id", "doc_id"), "copies")
    first = copies.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")).alias("first"))
    rejected = stage_table(copies.join(first.select("first._row"), "_row", "left_anti").select("_row"), "rejected")
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


@_in_small_batches
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination.find_contamination(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), key="row")
    return found.where((F.col("n_hit") == 0) | (20 * F.col("n_hit") < F.col("n_words"))).select("row.*")


@_in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and credentials replaced by their kind."""
    found = personal_data.find_personal_data(_whole_rows(docs), "row").select("row.*", "spans")
    clean = found.withColumn("text", personal_data.redacted_text("text", "spans"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
