"""Merkle manifest of a dataset: one hash that vouches for every row, and a short proof for each.

Rows are leaves of one tree per group, and the groups' roots are leaves of one tree above
them. A node is the SHA-256 of up to ``FANOUT`` consecutive nodes below it, joined as hex text.

The nodes of a tree are cut into aligned blocks of ``BLOCK``. A block holds each of its levels
as one string of fixed-width hashes, so parents are hashes of its substrings, and the
siblings of a node are the substrings left and right of it. The blocks' roots are the
nodes of the next table, so each table is ``BLOCK`` times smaller than the one before.
No task ever holds more than one block of a tree, however large the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.positions import group_positions
from ratewise.session import stored

#: Nodes under one parent, and levels that a block spans.
FANOUT = 8
STEPS = 3
BLOCK = FANOUT ** STEPS

#: Characters of a hash.
WIDTH = 64


def row_digest(*values: Column) -> Column:
    """SHA-256 of values in turn: ``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                        F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on ``path`` as one string, level by level, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def _parents(level: Column) -> Column:
    run = FANOUT * WIDTH
    hashes = F.transform(F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / run).cast("int")),
                         lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256))
    # As binary, a substring is found by its offset instead of by counting characters.
    return F.array_join(hashes, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, size, block, rows, level0, ..., steps, top`` of nodes given as ``tree, size, pos, node, row``.

    ``size`` is the number of nodes in the tree. Levels are built only while it has several.
    """
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("pos") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("pos", "node", "row"))).alias("rows"))
              .withColumn("level0", F.array_join("rows.node", "").cast("binary"))
              .withColumn("steps", sum((F.col("size") > FANOUT ** k).cast("int") for k in range(STEPS))))
    for k in range(STEPS):
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("steps") > k, _parents(below)).otherwise(below))
    return blocks.withColumn("top", F.col(f"level{STEPS}").cast("string")).drop(f"level{STEPS}")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the leaves up; in the last one every tree is a single block."""
    tables = [stored(_blocks(nodes), "manifest")]
    while tables[-1].where(F.col("size") > BLOCK).take(1):
        below = tables[-1]
        tables.append(stored(_blocks(below.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("pos"),
            F.col("top").alias("node"), F.struct("block").alias("row"))), "manifest"))
    return tables


def _flanks(at: Column, k: int) -> Column:
    """Siblings of the node above position ``at`` of a block on its level ``k``."""
    node = F.floor(at / FANOUT ** k).cast("int")
    place = node % FANOUT
    level = F.col(f"level{k}")
    return F.struct(F.substring(level, (node - place) * WIDTH + 1, place * WIDTH).cast("string").alias("left"),
                    F.substring(level, (node + 1) * WIDTH + 1, (FANOUT - 1 - place) * WIDTH).cast("string").alias("right"))


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, row, path`` and the other columns of ``above`` for every leaf.

    ``above`` has one row per tree: ``tree``, the ``path`` from its root up, and further columns.
    """
    rest = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(tables):
        inside = F.transform("rows", lambda r: F.struct(
            r["row"].alias("row"), r["pos"].alias("pos"),
            F.concat(F.slice(F.array(*(_flanks((r["pos"] % BLOCK).cast("int"), k) for k in range(STEPS))), F.lit(1),
                             F.col("steps")), F.col("path")).alias("path")))
        leaves = blocks.join(above, ["tree", "block"]).select("tree", *rest, F.explode(inside).alias("leaf"))
        above = leaves.select("tree", *rest, F.col("leaf.pos").alias("block"), "leaf.row", "leaf.path")
        if blocks is not tables[0]:
            above = above.drop("row")
    return above.drop("block")


def with_proofs(leaves: DataFrame, tree: str, key: str, leaf: str = "leaf") -> DataFrame:
    """All columns of ``leaves`` with ``subroot`` (of the row's tree), ``root`` and ``path``.

    ``leaf`` holds each row's hash as hex text. Rows with equal ``tree`` form one tree, in order
    of ``key`` and then ``leaf``; trees are ordered by ``tree``, and null comes first in both
    orders. ``path`` lists the siblings of the row's node on each level up to ``root`` as
    structs of ``left`` and ``right``. A tree with one leaf is that leaf. Repeated rows are
    leaves of their own. An empty table gives an empty result.
    """
    # Structs, unlike plain columns, match in joins even if the value in them is null.
    rows = stored(leaves.select(F.struct(F.col(tree).alias("name")).alias("tree"), F.struct(F.col(key).alias("key")).alias("key"),
                                F.col(leaf).alias("node"), F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("row")),
                  "manifest")
    trees = _climb(group_positions(rows, ["tree"], "key", "node", size_col="size"))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("top").alias("node"), F.col("tree").alias("row"))
    forest = _climb(group_positions(subroots, ["tree"], "row", size_col="size"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = forest[-1].select("tree", F.col("top").alias("root"), nothing.alias("path"))
    upper = (_descend(forest, top).select(F.col("row").alias("tree"), "root", "path")
             .join(trees[-1].select("tree", F.col("top").alias("subroot")), "tree"))
    return _descend(trees, upper).select("row.*", "subroot", "root", "path")
