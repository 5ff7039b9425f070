"""Merkle manifest of a table: a root over all rows, and for every row the witness that ties it to the root.

Rows are the leaves of one tree per group, and the groups' roots the leaves of a
last tree. A node is the SHA-256 of up to three neighbours' hex digests. Tasks
append the digests of aligned blocks of leaves, one after the other; whenever a run
of siblings is complete, the witnesses of all leaves below it grow by that level.
The roots of the blocks are appended in the same way one tier higher, and their
witnesses then continue those of the leaves.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlens.llm.numbering import number_rows
from navlens.session import stage_table

# Workers need only this module's code, so ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BRANCHES = 3
# Levels of the tree that one task builds: a block has at most BRANCHES ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 6
BLOCK = BRANCHES ** BLOCK_LEVELS

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_WITNESS = "array<struct<before:string,after:string>>"


def _levels(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // BRANCHES), levels + 1
    return levels


class OpenTree:
    """A subtree of ``levels`` levels that is filled from the left.

    Every leaf has a witness, which is partial until the subtree is closed: per level,
    the joined digests of its siblings before and after it.
    """

    def __init__(self, levels: int):
        self.witnesses: list[list[tuple[str, str]]] = []
        self._runs: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]  # digest and first leaf of open siblings

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        self._runs[level].append((digest, first))
        if len(self._runs[level]) == BRANCHES and level + 1 < len(self._runs):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._runs[level] = self._runs[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self) -> str:
        """Complete the runs that lack siblings; returns the subtree's root."""
        for level in range(len(self._runs) - 1):
            if self._runs[level]:
                self._complete(level)
        return self._runs[-1][0][0]


def _grown(block: pa.Table) -> tuple[pa.Table, OpenTree, str]:
    """The rows of a block in order, with the subtree built from them and its root."""
    block = block.sort_by("place")
    tree = OpenTree(min(BLOCK_LEVELS, _levels(block["size"][0].as_py())))
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    return block, tree, tree.close()


def _root_of(block: pa.Table) -> pa.Table:
    block, _, root = _grown(block)
    return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() // BLOCK], pa.int64()),
                     "size": pa.array([-(-block["size"][0].as_py() // BLOCK)], pa.int64()), "digest": [root]})


def _witnessed(block: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a block with their witnesses, continued by the one of the block's root."""
    block, tree, _ = _grown(block)
    rest = [(s["before"], s["after"]) for s in above["witness"][0].as_py()]
    steps = [step for witness in tree.witnesses for step in (*witness, *rest)]
    height = len(tree.witnesses[0]) + len(rest)
    pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], fields=list(_STEP))
    witness = pa.ListArray.from_arrays(pa.array(range(0, len(steps) + 1, height or 1), pa.int32()), pairs) if height \
        else pa.array([[]] * len(block), pa.list_(_STEP))
    same = {name: pa.repeat(above[name][0], len(block)) for name in ("tree_root", "root")}
    return pa.table({**{c: block[c] for c in block.column_names if c not in ("size", "digest")}, "witness": witness, **same})


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of nodes, each with the block roots of the one before, until every tree has one node."""
    tiers = [leaves]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        roots = tiers[-1].select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInArrow(
            _root_of, "tree string, place bigint, size bigint, digest string")
        tiers.append(stage_table(roots, "tree-tier"))
    return tiers


def _descend(tiers: list[DataFrame], found: DataFrame) -> DataFrame:
    """Carry witnesses from the last tier's nodes down to the leaves."""
    for tier in reversed(tiers[:-1]):
        kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in tier.schema if f.name not in ("size", "digest")]
        schema = ", ".join([*kept, f"witness {_WITNESS}", "tree_root string", "root string"])
        above = found.select("tree", "place", "witness", "tree_root", "root")
        found = tier.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInArrow(_witnessed, schema)
    return found


def merkle_witnesses(leaves: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """``leaves`` without ``digest``, with ``witness``, ``tree_root`` (the root of the row's group) and ``root``.

    Leaves of a group are ordered by ``order`` (nulls first), groups by their name as
    UTF-8 bytes, null first. A witness lists, from the leaf up, the joined digests of
    the siblings before and after; ``folded`` turns it and a digest into a root. A
    group of one leaf has that leaf as its root, and a single group gives the root of
    all. Rows that repeat are leaves of their own. An empty table gives no rows. The
    columns ``tree``, ``place`` and ``size`` of the input are replaced.
    """
    rows = leaves.drop("tree", "place", "size").withColumns({
        "tree": F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), "digest": F.col(digest)})
    tiers = _climb(stage_table(number_rows(rows, "tree", order), "leaves"))
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _climb(stage_table(number_rows(groups, "tree", ["name"]), "group-roots"))
    top = upper[-1].select(*[c for c in upper[-1].columns if c not in ("size", "digest")],
                           F.array().cast(_WITNESS).alias("witness"), F.lit(None).cast("string").alias("tree_root"),
                           F.col("digest").alias("root"))
    known = _descend(upper, top).select(F.col("name").alias("tree"), "witness", "root")
    found = _descend(tiers, tiers[-1].withColumn("tree_root", F.col("digest")).join(known, "tree"))
    return found.select(*[c for c in leaves.columns if c not in (digest, "tree", "place", "size")], "witness", "tree_root", "root")


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)
