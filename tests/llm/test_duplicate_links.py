"""Links between near-duplicate texts against a comparison of all pairs, on texts made up for these tests."""

import os
import random

import pytest

from navlens.llm import duplicate_links, near_duplicates, queries

ODD = [None, "", "  \n", "one", "ONE", "one two", "One Two ", "a b c", "ÉTÉ a b", "été  a b", "lorem ipsum " * 9000]


def _texts():
    rng = random.Random(6)
    stock = [f"w{i}" for i in range(300)]
    rows = [" ".join(rng.choices(stock, k=rng.randint(1, 90))) for _ in range(40)]
    for base in rows[:15]:
        parts = base.split()
        for _ in range(5):
            changed = list(parts)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = rng.choice(stock)
            rows.append("  ".join(changed).upper())
    # 17 runs each, 14 of them shared: exactly 14 of 20.
    rows += [" ".join(f"x{i}" for i in range(19)), " ".join([*(f"x{i}" for i in range(16)), "y", "y2", "y3"])]
    return ODD + rows


def _plain(rows):
    """Links and classes by comparing all pairs of classes."""
    words = {i: tuple((t or "").lower().split()) for i, t in rows}
    members = {}
    for i, w in words.items():
        if w:
            members.setdefault(w, []).append(i)
    runs = {min(ids): ({w[k:k + 3] for k in range(max(1, len(w) - 2))}, len(ids)) for w, ids in members.items()}
    links = {}
    for a in runs:
        for b in runs:
            both, either = len(runs[a][0] & runs[b][0]), len(runs[a][0] | runs[b][0])
            if a < b and 10 * both >= 7 * either:
                links[a, b] = (both / either, runs[a][1], runs[b][1])
    classes = {i: min(members[w]) if w else None for i, w in words.items()}
    return links, {i: (c, sum(c in pair for pair in links)) for i, c in classes.items()}


def _found(links, documents):
    pairs = {(r.left_key, r.right_key): (r.similarity, r.left_rows, r.right_rows) for r in links.collect()}
    return pairs, {r.doc_id: (r.class_id, r.links) for r in documents.collect()}


@pytest.mark.parametrize("blocks", [(2000, 250), (3, 2)])
def test_links_match_all_pairs(spark, blocks, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", blocks[0])
    monkeypatch.setattr(duplicate_links, "GROUP_BLOCK", blocks[1])
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, digest string, rep int")
    links, classes = _plain(rows)
    assert 0.7 in {similarity for similarity, _, _ in links.values()}
    assert _found(*duplicate_links.duplicate_links(docs)) == (links, classes)


def test_no_documents_have_no_links(spark):
    links, documents = duplicate_links.duplicate_links(spark.createDataFrame([], "doc_id bigint, text string"))
    assert links.count() == documents.count() == 0


def test_pairs_of_the_stored_documents(spark, tmp_path, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text")
    links, _ = _plain([tuple(r) for r in docs.collect()])
    found = queries.near_duplicate_pairs(spark, odd).collect()
    assert {(r.left_doc_id, r.right_doc_id): tuple(r)[2:] for r in found} == links and len(found) == len(links)
