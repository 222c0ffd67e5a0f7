"""A manifest that proves which documents a dataset holds.

Every row is a leaf, named by the SHA-256 of its columns.  Within a group, every
eight nodes in a row get a parent named by the SHA-256 of their names, level by
level, up to one subroot; the subroots get one root the same way.  A record of
each node's children is kept under the node's name, so equal nodes are stored
once, and whoever knows the root can check everything below it.

The proof of a leaf is made of the names beside its path to the root.  Requests
for proofs go down from the root: the digits of a leaf's rank, in base eight,
choose the child, and the names of the children not chosen are kept.  Requests
travel as one until their ways part, so few rows carry long paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

WIDTH = 8
#: For each level, the joined names to the left and to the right of the path.
PATH = "array<struct<left:string,right:string>>"


def digest(*columns: str) -> Column:
    """Name of a row: each value as text after its length in bytes and a colon, a NULL as a dash."""
    texts = (F.col(f"`{c}`").cast("string") for c in columns)
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*parts), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 0, in ``order`` within their ``key``, and ``nodes``, the rows of the key.

    Sorted in ranges, so a key may span any number of tasks; only a count for
    each key and range is put in one order.
    """
    placed = rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
    placed = stored(placed.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    counts = placed.groupBy("key", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    whole = Window.partitionBy("key")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    # Stored, so that Spark knows its size when it plans the join.
    shifts = stored(counts.select("key", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("nodes")))
    return placed.join(shifts, ["key", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


@dataclass
class Tree:
    """Trees over ranked names, one for each key.

    ``levels`` holds, from the parents of leaves up, the nodes (key, rank, nodes,
    name, children), and ``roots`` the (key, name, height) of each key's last node.
    """

    levels: list[DataFrame]
    roots: DataFrame

    @classmethod
    def over(cls, names: DataFrame) -> Tree:
        """The trees over ``names`` (key, rank, nodes, name)."""
        most = names.agg(F.max("nodes")).first()[0] or 0
        levels, roots, level = [], [], names.select("key", "rank", "nodes", "name")
        while True:
            roots.append(level.where("nodes = 1").select("key", "name", F.lit(len(levels)).alias("height")))
            if most <= 1:
                break
            most = -(-most // WIDTH)
            children = F.sort_array(F.collect_list(F.struct("rank", "name")))["name"]
            above = level.where("nodes > 1").groupBy("key", F.floor(F.col("rank") / WIDTH).alias("rank"))
            above = above.agg(F.ceil(F.max("nodes") / WIDTH).alias("nodes"), children.alias("children"))
            level = stored(above.withColumn("name", F.sha2(F.array_join("children", ""), 256)))
            levels.append(level)
        last = roots[0]
        for more in roots[1:]:
            last = last.unionAll(more)
        return cls(levels, stored(last))

    def records(self, level: int) -> DataFrame:
        """(name, children) of each different node of a level."""
        return self.levels[level].select("name", "children").dropDuplicates(["name"])

    def descend(self, starts: DataFrame, requests: DataFrame) -> DataFrame:
        """``requests`` (key, rank, ...) with ``path``: that of their root in ``starts`` (key, path), then one part for each level."""
        digit = [F.floor(F.col("rank") / WIDTH).alias("rank"), (F.col("rank") % WIDTH).cast("int").alias("digit")]
        own = F.struct(*(F.col(f"`{c}`") for c in requests.columns)).alias("own")
        ways = [requests.select("key", *digit, own)]
        for _ in self.levels[1:]:
            ways.append(stored(ways[-1].select("key", "rank").distinct().select("key", *digit)))
        begin = self.roots.join(starts, "key")
        alone = begin.where("height = 0").select("key", "path").join(requests.select("key", own), "key").select("own.*", "path")
        nodes = None
        for level in reversed(range(len(self.levels))):
            first = begin.where(F.col("height") == level + 1).select("key", F.lit(0).cast("long").alias("rank"), "name", "path")
            nodes = first if nodes is None else nodes.unionAll(first)
            met = nodes.join(self.records(level), "name").join(ways[level], ["key", "rank"])
            left = F.array_join(F.slice("children", 1, F.col("digit")), "")
            right = F.array_join(F.slice("children", F.col("digit") + 2, WIDTH), "")
            path = F.array_append("path", F.struct(left.alias("left"), right.alias("right"))).alias("path")
            if level == 0:
                return met.select("own.*", path).unionAll(alone)
            nodes = met.select("key", (F.col("rank") * WIDTH + F.col("digit")).alias("rank"), F.element_at("children", F.col("digit") + 1).alias("name"), path)
        return alone


@dataclass
class Manifest:
    """``leaves`` (key, rank, nodes, name, and what the rows bring along), their trees, and the tree over the ``subroots`` (key, rank, group, name)."""

    leaves: DataFrame
    trees: Tree
    subroots: DataFrame
    top: Tree
    root: str | None

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """``leaves``, by default all, with ``subroot``, ``root`` and ``proof``: the names beside each path, from the leaf up."""
        none = F.array().cast(PATH).alias("path")
        start = self.top.roots.select("key", none)
        subroots = self.top.descend(start, self.subroots)
        subroots = stored(subroots.select(F.col("group").alias("key"), "path", F.col("name").alias("subroot")))
        found = self.trees.descend(subroots.select("key", "path"), (self.leaves if leaves is None else leaves).drop("nodes"))
        found = found.join(subroots.select("key", "subroot"), "key")
        return found.withColumn("root", F.lit(self.root).cast("string")).withColumn("proof", F.reverse("path")).drop("key", "rank", "path")


def build(docs: DataFrame, columns: list[str], group: str = "lang", doc_id: str = "doc_id", bring: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``docs``: a leaf for each row, named by ``columns``.

    Leaves stand in the order of their id within each value of ``group``; NULL
    is a group and an id of its own and comes first, and rows with the same id
    stand in the order of their names.  Equal rows are leaves of their own.
    ``bring`` adds columns to the leaves.  An empty table has no root.
    """
    # NULL sorts before every text, also the empty one.
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("key")
    brought = [c.alias(name) for name, c in (bring or {}).items()]
    leaves = ranked(docs.select(key, F.col(f"`{doc_id}`").alias("doc_id"), digest(*columns).alias("name"), *brought), ["doc_id", "name"])
    trees = Tree.over(leaves)
    subroots = ranked(trees.roots.select(F.lit("").alias("key"), F.col("key").alias("group"), "name"), ["group"])
    top = Tree.over(subroots)
    root = top.roots.first()
    return Manifest(leaves, trees, subroots.drop("nodes"), top, root and root["name"])


def fold(name: Column, proof: Column) -> Column:
    """The root that follows from a leaf's name and its proof."""
    return F.aggregate(proof, name, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def proof_names(proof: Column) -> Column:
    """All names of a proof joined, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")
