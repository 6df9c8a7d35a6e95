"""Merkle trees over the rows of a dataset: one digest that any changed row changes, and proofs for single rows.

Each group of rows has a binary tree over its leaves, and the groups' roots have a
tree of their own.  Trees are stored as blocks: aligned subtrees of up to
``BLOCK_HEIGHT`` levels above their leaves, whose roots are the leaves of the next
blocks.  Within a block, nodes lie in van Emde Boas order: the upper half of the
levels first, then each subtree below it, each laid out in the same way, so that a
path from a leaf to the root touches few stretches of memory, whatever their size.

A node's digest is the SHA-256 of its children's digests, as lower-case
hexadecimal text one after the other; a last node without a neighbour is hashed alone.
"""

from __future__ import annotations

import functools
import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.sources.positions import write_numbered

BLOCK_HEIGHT = 10
#: ``height`` counts the levels above the leaves of a block, ``above`` those above it in its tree.
BLOCK = "tree string, block long, height int, above int, nodes array<string>"
PROOF = T.StructType().add("proof", T.ArrayType(T.StringType())).add("subroot", "string").add("root", "string")
#: Steps from a node to the root: the neighbour's digest behind the side it stands on, or nothing.
LEFT, RIGHT = "<", ">"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: every value as text behind its length in bytes and a colon; null is a dash."""

    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@functools.cache
def addresses(levels: int) -> list[list[int]]:
    """Where the nodes of a full tree of ``levels`` levels lie, level by level from the root."""
    if levels == 1:
        return [[0]]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    subtree = 2 ** len(lower) - 1
    starts = [2 ** len(upper) - 1 + number * subtree for number in range(2 ** len(upper))]
    return upper + [[start + place for start in starts for place in level] for level in lower]


def build(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of ``height`` levels above ``leaves``, each at its address; empty where there is none."""
    at = addresses(height + 1)
    nodes = [""] * (2 ** (height + 1) - 1)
    for place, leaf in zip(at[height], leaves, strict=False):
        nodes[place] = leaf
    width = len(leaves)
    for level in reversed(range(height)):
        width, below = (width + 1) // 2, at[level + 1]
        for number in range(width):
            nodes[at[level][number]] = digest(nodes[below[2 * number]] + nodes[below[2 * number + 1]])
    return nodes


def steps(nodes: list[str], height: int, leaf: int) -> list[str]:
    """The way from a leaf to the root of its block."""
    at, found = addresses(height + 1), []
    for level in range(height, 0, -1):
        beside = nodes[at[level][leaf ^ 1]]
        found.append(beside and (LEFT if leaf & 1 else RIGHT) + beside)
        leaf >>= 1
    return found


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        leaf = digest(step[1:] + leaf if step[:1] == LEFT else leaf + step[1:])
    return leaf


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """:func:`fold` for columns."""

    @F.pandas_udf("string")
    def roots(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([fold(*pair) for pair in zip(leaves, proofs, strict=True)], dtype=object)

    return roots(leaf, proof)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks over ``nodes`` (tree, position, above, digest), ``above`` being the levels above them."""

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, number, above = key
        height = min(above, BLOCK_HEIGHT)
        built = build(rows.sort_values("position").digest.tolist(), height)
        return pd.DataFrame({"tree": [tree], "block": number, "height": height, "above": above - height, "nodes": [built]})

    number = F.shiftright("position", BLOCK_HEIGHT).alias("block")
    return nodes.groupBy("tree", number, "above").applyInPandas(block, BLOCK)


def _write_trees(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Writes the blocks over numbered ``leaves`` and returns them, the lowest first."""
    spark, stored = leaves.sparkSession, []
    levels = F.when(F.col("group_rows") > 1, F.length(F.bin(F.col("group_rows") - 1))).otherwise(0)
    nodes = leaves.select("tree", "position", levels.cast("int").alias("above"), F.col("leaf").alias("digest"))
    while not stored or not nodes.isEmpty():
        path = f"{folder}/blocks-{len(stored)}"
        _blocks(nodes).write.parquet(path)
        stored.append(spark.read.schema(BLOCK).parquet(path))
        roots = stored[-1].where("above > 0")
        nodes = roots.select("tree", F.col("block").alias("position"), "above", F.col("nodes")[0].alias("digest"))
    return stored


def _proven(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """``leaves`` (tree, position and more) with ``proof``, from blocks that know the ``way`` on from their root."""

    def prove(rows: pa.Table, there: pa.Table) -> pa.Table:
        (block,) = there.to_pylist()
        leaf_in_block = (place % 2**BLOCK_HEIGHT for place in rows["position"].to_pylist())
        proofs = [steps(block["nodes"], block["height"], leaf) + block["way"] for leaf in leaf_in_block]
        rows = rows.drop_columns("block").append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([block[name]] * len(proofs), pa.string()))
        return rows

    schema = T.StructType([*leaves.schema.fields, *PROOF.fields])
    leaves = leaves.withColumn("block", F.shiftright("position", BLOCK_HEIGHT))
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def _with_way(stored: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest blocks with the ``way`` from their root on; ``ends`` has that of each tree's root."""
    known = None
    for blocks in reversed(stored):
        placed = blocks.where("above = 0").join(ends, "tree")
        if known is not None:
            placed = placed.unionByName(blocks.where("above > 0").join(known, ["tree", "block"]))

        def hand_down(batches):
            for batch in batches:
                for row in batch.itertuples():
                    nodes, first = list(row.nodes), row.block << BLOCK_HEIGHT
                    count = sum(1 for place in addresses(row.height + 1)[row.height] if nodes[place])
                    ways = [steps(nodes, row.height, child) + list(row.way) for child in range(count)]
                    yield pd.DataFrame({
                        "tree": row.tree, "block": range(first, first + count), "way": ways,
                        "subroot": row.subroot, "root": row.root,
                    })

        known = placed.mapInPandas(hand_down, "tree string, block long, way array<string>, subroot string, root string")
    return placed


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str, folder: str) -> DataFrame:
    """Builds the trees over ``rows`` below ``folder`` and returns the rows with their proofs.

    ``leaf`` names the column of row digests.  Leaves are ordered by ``key``, then by
    digest, and the groups' roots by ``group``, bytewise with null first.  Added are
    ``subroot`` (root of the row's group), ``root`` (of all) and ``proof``: for each
    level from the leaf to the root the neighbour's digest behind ``<`` or ``>`` for
    its side, or an empty text where the node stands alone.  Columns with these names
    are replaced.  No rows give no proofs.
    """
    rows = rows.drop("tree", "position", "group_rows", "subroot", "root", "proof")
    name = F.col(group).cast("string")
    leaves = write_numbered(
        rows.withColumn("tree", F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name))), "tree", [key, leaf],
        f"{folder}/leaves",
    )
    trees = _write_trees(leaves.withColumn("leaf", F.col(leaf)), folder)
    subroots = functools.reduce(DataFrame.unionByName, trees).where("above = 0")
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("nodes")[0].alias("leaf"))
    subroots = write_numbered(subroots, "tree", ["name"], f"{folder}/roots")
    top = _write_trees(subroots, f"{folder}/roots")
    root = top[-1].select(
        "tree", F.array().cast("array<string>").alias("way"), F.lit("").alias("subroot"), F.col("nodes")[0].alias("root")
    )
    ends = _proven(subroots.drop("group_rows"), _with_way(top, root)).select(
        F.col("name").alias("tree"), F.col("proof").alias("way"), F.col("leaf").alias("subroot"), "root"
    )
    proven = _proven(leaves.drop("group_rows"), _with_way(trees, ends))
    return proven.select(*rows.columns, "subroot", "root", "proof")
