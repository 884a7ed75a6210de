"""A Merkle manifest of a dataset: one root that vouches for every row, and short proofs.

Rows are leaves, in key order within their group; every two consecutive nodes
are hashed into one until a group's root remains, and the group roots are
joined into the dataset's root in the same way.  A changed, lost or added row
changes the root, and a row can be checked against it with one sibling hash a level.

Trees are cut into aligned blocks of 2**HEIGHT leaves.  Each block is one row
of the manifest and holds its subtree in van Emde Boas order: the upper half of
the levels first, then each subtree below, all laid out alike.  The nodes of a path
thus lie close together whatever the size of a page.  Block roots are the leaves of
the next layer of blocks, so a dataset of 10**12 rows has four layers and no task
ever holds more than a few blocks.

Defined results for odd input: null groups form a group of their own and come
first; nulls within a row count as such; rows that repeat a key are leaves of
their own, ordered by their hash; long texts are hashed whole; an empty table has
no rows, no proofs and no root.  Other columns of the table play no part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.sampling import sequence_number
from hirescope.session import run_dir

HEIGHT = 10
BLOCKS = "tree long, n long, block long, size int, nodes binary, root string"
PATHS = "tree long, block long, path array<string>, group_root string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32


# Blocks ----------------------------------------------------------------------

@cache
def addresses(levels: int) -> np.ndarray:
    """Van Emde Boas address of each node of a complete tree, the nodes taken level by level."""
    if levels <= 1:
        return np.zeros(levels, np.int64)
    top = levels // 2
    upper, lower = addresses(top), addresses(levels - top)
    parts = [upper]
    for depth in range(levels - top):
        subtree, inner = np.divmod(np.arange(2 ** (top + depth)), 2 ** depth)
        parts.append(len(upper) + subtree * len(lower) + lower[2 ** depth - 1 + inner])
    return np.concatenate(parts)


def block_height(n: int) -> int:
    """Levels above the leaves in the blocks of a tree of ``n`` leaves."""
    return min(HEIGHT, (n - 1).bit_length())


def build_block(digests: Sequence[str], height: int) -> tuple[bytes, str]:
    """The stored nodes and the root of a block; places without a node stay zero."""
    place = addresses(height + 1)
    stored = np.zeros((len(place), DIGEST), np.uint8)
    level = list(digests)
    for depth in range(height, -1, -1):
        first = 2 ** depth - 1
        content = np.frombuffer(bytes.fromhex("".join(level)), np.uint8)
        stored[place[first:first + len(level)]] = content.reshape(-1, DIGEST)
        if depth:
            level = [sha256("".join(level[i:i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return stored.tobytes(), level[0]


def block_path(nodes: bytes, size: int, height: int, leaf: int) -> list[str]:
    """One step a level from a leaf to the block's root: '<' or '>' and the sibling before or after, or ''."""
    place = addresses(height + 1)
    steps = []
    for depth in range(height, 0, -1):
        sibling = leaf ^ 1
        if sibling < size:
            at = int(place[2 ** depth - 1 + sibling]) * DIGEST
            steps.append("<>"[sibling > leaf] + nodes[at:at + DIGEST].hex())
        else:
            steps.append("")
        leaf, size = leaf >> 1, (size + 1) >> 1
    return steps


# Trees -----------------------------------------------------------------------

def _arrow_schema(**columns: pa.DataType) -> pa.Schema:
    return pa.schema(list(columns.items()))


def _store_block(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("pos")
    n, pos = leaves["n"][0].as_py(), leaves["pos"][0].as_py()
    nodes, root = build_block(leaves["digest"].to_pylist(), block_height(n))
    row = {"tree": leaves["tree"][0].as_py(), "n": n, "block": pos >> HEIGHT, "size": len(leaves), "nodes": nodes,
           "root": root}
    return pa.Table.from_pylist([row], _arrow_schema(
        tree=pa.int64(), n=pa.int64(), block=pa.int64(), size=pa.int32(), nodes=pa.binary(), root=pa.string()))


def store_blocks(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Writes the blocks of all trees, layer by layer, and returns them, the lowest first.

    ``leaves`` has tree, n (leaves of the tree), pos (from 0) and digest.
    """
    spark = leaves.sparkSession
    layers = []
    while True:
        path = f"{folder}/layer={len(layers)}"
        leaves.select("tree", "n", "pos", "digest").groupBy("tree", F.shiftright("pos", HEIGHT)).applyInArrow(
            _store_block, BLOCKS).write.parquet(path)
        layers.append(spark.read.schema(BLOCKS).parquet(path))
        if (layers[-1].agg(F.max("n")).first()[0] or 0) <= 2 ** HEIGHT:
            return layers
        leaves = layers[-1].select(
            "tree", F.ceil(F.col("n") / 2 ** HEIGHT).alias("n"), F.col("block").alias("pos"), F.col("root").alias("digest"))


def _paths_of_blocks(batches):
    schema = _arrow_schema(tree=pa.int64(), block=pa.int64(), path=pa.list_(pa.string()), group_root=pa.string())
    for batch in batches:
        for b in batch.to_pylist():
            height = block_height(b["n"])
            yield from pa.Table.from_pylist([
                {"tree": b["tree"], "block": (b["block"] << HEIGHT) + i, "group_root": b["group_root"],
                 "path": block_path(b["nodes"], b["size"], height, i) + b["path"]}
                for i in range(b["size"])], schema).to_batches()


def paths_down(layers: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The path from every leaf of ``layers`` to the top, given those of the topmost blocks."""
    for blocks in reversed(layers):
        above = blocks.join(above, ["tree", "block"]).mapInArrow(_paths_of_blocks, PATHS)
    return above


def _prove_leaves(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    b = blocks.to_pylist()[0]
    height = block_height(b["n"])
    proofs = [block_path(b["nodes"], b["size"], height, pos & (2 ** HEIGHT - 1)) + b["path"]
              for pos in leaves["pos"].to_pylist()]
    return leaves.append_column("proof", pa.array(proofs, pa.list_(pa.string()))).append_column(
        "group_root", pa.array([b["group_root"]] * len(leaves), pa.string()))


def prove(rows: DataFrame, group: str, key: str, digest: str = "digest") -> DataFrame:
    """Adds ``proof``, ``group_root`` and ``root`` to rows that have a hash; writes the manifest on the way.

    ``proof`` holds the steps from the row to ``root``, as ``fold`` takes them.
    Pass only the columns that are needed: every row is sorted with all of them.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "merkle_manifest")
    fields = rows.schema.fields
    packed = rows.select(F.col(group).alias("grp"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                         *[F.col(f.name).alias(f"c{i}") for i, f in enumerate(fields)])
    numbered = sequence_number(packed, ["grp", "key", "digest"], "seq")
    # A tree is named by its first row's number, so trees sort as their groups do.
    numbered.groupBy("grp").agg(F.min("seq").alias("tree"), F.count(F.lit(1)).alias("n")).write.parquet(
        f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    leaves = numbered.alias("l").join(groups.alias("g"), F.col("l.grp").eqNullSafe(F.col("g.grp"))).select(
        "tree", "n", (F.col("seq") - F.col("tree")).alias("pos"), "digest", *[f"c{i}" for i in range(len(fields))])

    layers = store_blocks(leaves, f"{folder}/rows")
    subroots = layers[-1].select("tree", F.col("root").alias("digest"))
    tops = sequence_number(subroots, ["tree"], "seq").select(
        F.lit(0).cast("long").alias("tree"), (F.col("seq") - 1).alias("pos"), "digest", F.col("tree").alias("of"))
    tops = tops.withColumn("n", F.lit(groups.count()).cast("long"))
    top_layers = store_blocks(tops, f"{folder}/groups_tree")
    root = top_layers[-1].first()
    start = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("block"),
                                  F.array().cast("array<string>").alias("path"), F.lit("").alias("group_root"))
    to_root = paths_down(top_layers, start).select(F.col("block").alias("pos"), "path")
    above = tops.join(to_root, "pos").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("group_root"))
    lowest = layers[0].drop("root").join(paths_down(layers[1:], above), ["tree", "block"])

    kept = leaves.drop("n", "digest")
    names = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(fields))
    proved = kept.groupBy("tree", F.shiftright("pos", HEIGHT)).cogroup(lowest.groupBy("tree", "block")).applyInArrow(
        _prove_leaves, f"tree long, pos long, {names}, proof array<string>, group_root string")
    return proved.select(*[F.col(f"c{i}").alias(f.name) for i, f in enumerate(fields)], "proof", "group_root",
                         F.lit(root["root"] if root else None).cast("string").alias("root"))


# Rows ------------------------------------------------------------------------

def row_digest(*values: str | Column) -> Column:
    """Hash of a row's values, each with its length, so no two different rows read alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def fold(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's hash and its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest

    def step(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 2 * DIGEST)
        before = F.when(sibling.startswith("<"), other).otherwise("")
        after = F.when(sibling.startswith(">"), other).otherwise("")
        return F.sha2(F.concat(before, node, after).cast("binary"), 256)

    return F.aggregate(proof, start, step)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and a drill: about one in seven is checked with a changed length."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    drilled = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    longer = (F.col("n_chars") + drilled.cast("int")).alias("n_chars")
    rows = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"),
                       row_digest(*[longer if f == "n_chars" else f for f in FIELDS]).alias("presented"))
    proved = prove(rows, "lang", "doc_id", "leaf")
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 2 * DIGEST)), "")
    return proved.select(
        "doc_id", "leaf", F.col("group_root").alias("subroot"), "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), fold("presented", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
