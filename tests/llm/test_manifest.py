"""The Merkle manifest against a tree built in plain Python, on rows made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from navlens.llm import manifest, queries


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes):
    """Root of some digests and, per leaf, the siblings before and after it on each level."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    steps[leaf].append(("".join(nodes[i] for i in run if i < j), "".join(nodes[i] for i in run if i > j)))
        nodes, below = [_hash(*[nodes[j] for j in run]) for run in runs], [[x for j in run for x in below[j]] for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [{"only": 1}, {"a": 1, None: 2, "": 4}, {"hot": 2300, None: 730, "ä": 729, "z": 3, "b": 1, "c": 28}])
def test_witnesses_equal_a_plain_tree(spark, sizes):
    rows = [(g, i * 7 % 5000, _hash(str(g), str(i)), "x") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "g string, id int, digest string, place string")
    found = manifest.merkle_witnesses(table.withColumn("leaf", F.col("digest")), "g", ["id", "digest"], "digest")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((i, d) for x, i, d, _ in rows if x == g) for g in groups}
    trees = {g: _plain_tree([d for _, d in leaves[g]]) for g in groups}
    root, upper = _plain_tree([trees[g][0] for g in groups])
    want = {d: (trees[g][0], root, steps + above) for g, above in zip(groups, upper)
            for (_, d), steps in zip(leaves[g], trees[g][1])}
    got = found.withColumn("again", manifest.folded(F.col("leaf"), F.col("witness"))).collect()
    assert len(got) == len(rows) and {r.again for r in got} == {root}
    assert {r.leaf: (r.tree_root, r.root, [tuple(s) for s in r.witness]) for r in got} == want


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([("a", None, _hash("1"))] * 5 + [("a", 1, _hash("2"))], "g string, id int, digest string")
    found = manifest.merkle_witnesses(table, "g", ["id"], "digest")
    assert found.count() == 6 and found.select("root").distinct().count() == 1
    assert manifest.merkle_witnesses(table.limit(0), "g", ["id"], "digest").count() == 0


def test_altered_documents_do_not_verify(spark, tmp_path):
    texts = ["one\ntwo", "plain", "", None, "long " * 50_000 + "\n"] * 8
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = queries.document_manifest(spark, str(tmp_path)).withColumn("altered", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0)
    for r in found.collect():
        text = texts[r.doc_id]
        assert r.verified == (not (r.altered and "\n" in (text or ""))) and r.verified == (r.folded_root == r.root)
        lang, source = ("en" if r.doc_id % 3 else None), ("web" if r.doc_id % 2 else None)
        values = [str(r.doc_id), source, lang, str(len(text or "")), text]
        assert r.leaf == _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
