"""Queries that apply the operators to a folder of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlens.llm import (
    contamination, duplicate_links, language, manifest, near_duplicates, neighbours, packing, personal_data, quality, sharding, token_counts, toxicity,
    voronoi_join, whitening,
)
from navlens.session import run_dir, stage_table
from navlens.sources.export import export_tables
from navlens.sources.tables import read_table


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Content of a tokenizers JSON file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_spec("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, mixed as the corpus is."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, tokenizer_spec("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    found = contamination.find_contamination(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the fold with remainder 2 of 4 is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    scores = quality.score(docs, quality.train(docs, labels.where(~held_out), "quality"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the fold with remainder 0 of 5 is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the fold with remainder 2 of 4 is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    parser = language.train(docs, docs.where(~held_out).select("doc_id", "lang"))
    return language.identify(docs, parser).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts that keep source, language, size and id together."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8
    rows = stage_table(docs.select("doc_id", "source", "lang", size.alias("size"),
                                   F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "sizes")
    placed = sharding.assign_shards(rows, ["source", "lang", "size", "doc_id"], 24, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies (Jaccard similarity of 0.8 on five-word runs) and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link between texts that share most three-word runs (written with each document's class and link count)."""
    links, documents = duplicate_links.duplicate_links(read_table(spark, data_dir, "documents"))
    pairs = links.select(F.col("left_key").alias("left_doc_id"), F.col("right_key").alias("right_doc_id"), "similarity",
                         F.col("left_rows").alias("left_documents"), F.col("right_rows").alias("right_documents"))
    paths = export_tables({"near_duplicate_pairs": pairs, "document_classes": documents}, run_dir(spark, "near-duplicate-pairs"))
    return spark.read.schema(pairs.schema).parquet(paths["near_duplicate_pairs"])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data.

    ``n_email`` to ``n_phone`` count entities of the four fixed forms, ``n_spans`` everything found,
    and ``n_secret`` the credentials among it.
    """
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}")
              for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.size(F.filter("spans", lambda s: s["kind"] == "secret")).cast("bigint").alias("n_secret"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, its source's root and the root of all, with a trial of its witness.

    In half of the documents (by a hash of their id) the line breaks are taken out;
    ``verified`` tells whether the document as it then is still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))) \
        .otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.row_digest([*others, F.col("text")]).alias("leaf"),
                         manifest.row_digest([*others, altered]).alias("received"))
    found = manifest.merkle_witnesses(leaves.withColumn("digest", F.col("leaf")), "source", ["doc_id", "leaf"], "digest")
    siblings = F.array_join(F.transform("witness", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select("doc_id", "leaf", F.col("tree_root").alias("subroot"), "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        manifest.folded(F.col("received"), F.col("witness")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def in_steps(vector: str) -> Column:
    """A vector's entries in whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 256))


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """The first whitened components of every embedding, and its exact distance from the mean.

    ``deviation`` is the squared distance times the squared number of fitted vectors; null if it exceeds a long.
    """
    usable = whitening.finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    vectors = stage_table(usable.select("vec_id", in_steps("embedding").alias("x")), "embedding-steps")
    model = whitening.fit(vectors, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    whole = "decimal(38,0)"
    apart = F.zip_with("x", F.array(*[F.lit(s) for s in model.sums]), lambda x, s: (x * model.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(whole), lambda total, d: (total + d * d).cast(whole)).try_cast("bigint")
    rows = whitening.whiten(vectors.withColumn("deviation", deviation).select("vec_id", "x", "deviation"), "x", model)
    explained = F.array(*[F.lit(e) for e in model.explained])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth embedding with the others, in whole steps of 1/256."""
    usable = whitening.finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    return voronoi_join.top_products(usable.select("vec_id", in_steps("embedding").alias("x")), F.col("vec_id") % 50 == 0, 5, "vec_id", "x")
