"""Streaming ingest: a stopped and restarted run equals the batch answer."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from navlens.plans.oracle import oracle_queries
from navlens.streaming import feed, lateness
from oracle_compare import compare

from conftest import data_root


def _split_by_arrival(src_file, out_dir, parts):
    """Write the feed as ``parts`` files in published_at order (test input)."""
    table = pq.read_table(src_file)
    table = table.take(pc.sort_indices(table, sort_keys=[("published_at", "ascending")]))
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(out_dir, f"feed-{i:02d}.parquet")
        pq.write_table(chunk, path)
        names.append(path)
    return names


def test_restarted_lateness_counts_every_price_once(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    (tmp_path / "staged").mkdir()
    (tmp_path / "source").mkdir()
    files = _split_by_arrival(os.path.join(data_dir, "nav_history.parquet"), str(tmp_path / "staged"), 4)
    for part in (files[2:], files[:2]):  # the later half first: order plays no part
        for f in part:
            os.link(f, tmp_path / "source" / os.path.basename(f))
        found = lateness.run_lateness(spark, str(tmp_path / "source"), str(tmp_path / "out"), max_files_per_trigger=1)
    problems = compare(found, oracle_queries()["feed_lateness_windows"], data_dir)
    assert not problems, "\n".join(problems)
