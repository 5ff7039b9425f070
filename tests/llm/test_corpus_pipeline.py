"""Stages of the corpus preparation on small rows made up for these tests."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def _kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.fixture
def folder(spark, tmp_path):
    passage = " ".join(f"bench{i}" for i in range(20))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), passage


def test_stages_take_repeated_and_missing_ids(spark, folder):
    path, passage = folder
    copy, other = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(30))
    docs = _docs(spark, [(1, copy), (1, copy), (1, copy), (None, copy), (5, copy), (None, other), (None, other), (2, None)])
    assert _kept(corpus_pipeline.drop_near_duplicates(spark, docs, path)) == _kept(_docs(spark, [(1, copy), (None, other), (2, None)]))
    docs = _docs(spark, [(None, passage), (1, passage), (1, other), (None, other), (None, None)])
    assert _kept(corpus_pipeline.drop_benchmark_text(spark, docs, path)) == _kept(_docs(spark, [(1, other), (None, other), (None, None)]))
    docs = _docs(spark, [(None, "to me@a.example x"), (1, "no"), (1, "or 10.0.0.1 x"), (None, None)])  # made-up addresses
    clean = corpus_pipeline.redact_personal_data(spark, docs, path)
    assert _kept(clean) == _kept(_docs(spark, [(None, "to [email] x"), (1, "no"), (1, "or [ip] x"), (None, None)]))


def test_quality_needs_labels_of_both_kinds(spark, tmp_path):
    docs = _docs(spark, [(i, f"some text {i}") for i in range(40)] + [(None, None), (1, "again")])
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    for name, rows in (("none", labels.limit(0)), ("one", labels), ("other", labels.selectExpr("doc_id", "0 as quality"))):
        rows.write.parquet(str(tmp_path / name / "labels.parquet"))
        assert _kept(corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path / name))) == _kept(docs)


def test_all_stages_run_from_end_to_end(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces["doc_id"]) < docs and pieces["doc_id"].nunique() > len(docs) / 2
    for _, part in pieces.sort_values("start").groupby("doc_id"):  # every token of a kept document lies in one piece
        assert part["length"].sum() == part["doc_tokens"].iloc[0] and (part["start"] == part["length"].cumsum() - part["length"]).all()
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part["length"].sum() <= 4096 and (part["offset"] == part["length"].cumsum() - part["length"]).all()


def test_stages_take_empty_tables(spark, folder, tmp_path):
    path, _ = folder
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _docs(spark, []), path).count() == 0
