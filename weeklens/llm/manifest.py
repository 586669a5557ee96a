"""A signed-off record of a data set: one hash for all rows, and a short proof for each.

Rows are leaves of a hash tree for each group, whose roots are the leaves of a last tree.
Any ``BLOCK`` neighbours are gathered in one row that keeps each level of their part of the
tree as one string of hex digests. Digests have a fixed width, so substrings of a level
hash to the next one, and what flanks a node in it are the node's siblings. The roots of
these parts are the leaves of the next, smaller pass, until each group has one root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklens.llm.numbered import numbered
from weeklens.llm.saved import saved

ARITY = 3
_HEIGHT = 6
BLOCK = ARITY**_HEIGHT
_DIGEST = 64
_PATH = "array<struct<before:string,after:string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 of a row: each value's size in bytes, a colon and the value as text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The next level: each ``ARITY`` digests hashed together, the rest at the end likewise."""
    width = ARITY * _DIGEST
    runs = F.sequence(F.lit(0), ((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands before and after a leaf and its ancestors in their runs, level by level."""
    def climb(done: Column, level: Column) -> Column:
        at = done["at"]
        nth = at % ARITY
        before = F.substring(level, (at - nth) * _DIGEST + 1, nth * _DIGEST)
        after = F.substring(level, (at + 1) * _DIGEST + 1, (ARITY - 1 - nth) * _DIGEST)
        step = F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))
        return F.struct(F.concat(done["path"], F.array(step)).alias("path"), ((at - nth) / ARITY).cast("int").alias("at"))

    start = F.struct(F.array().cast(_PATH).alias("path"), place.cast("int").alias("at"))
    return F.aggregate(F.slice(levels, 1, F.size(levels) - 1), start, climb)["path"]


class _Pass(NamedTuple):
    """One pass over a tree: rows of (group, block, total, items, levels)."""

    blocks: DataFrame

    def tops(self) -> DataFrame:
        """The node that each block ends in."""
        return self.blocks.select("group", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                  F.element_at("levels", -1).cast("string").alias("node"), F.lit(None).cast("int").alias("item"))

    def paths(self, above: DataFrame) -> DataFrame:
        """group, at, node, item, path and the columns of ``above`` for each node.

        ``above`` has the path from each block's top (group, at) upwards."""
        more = [c for c in above.columns if c not in ("group", "at", "path")]
        above = above.select(F.col("group").alias("_group"), F.col("at").alias("_at"), F.col("path").alias("_up"), *more)
        wide = self.blocks.join(above, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_at")))
        node = F.transform("items", lambda x, i: F.struct(
            x["at"].alias("at"), x["node"].alias("node"), x["item"].alias("item"),
            F.concat(_siblings(F.col("levels"), i), F.col("_up")).alias("path")))
        return wide.select("group", *more, F.explode(node).alias("n")).select("group", "n.*", *more)


def _passes(nodes: DataFrame) -> list[_Pass]:
    """Blocks over ``nodes`` (group, at, total, node, item), blocks over their tops, and so on up to one top for each group."""
    done: list[_Pass] = []
    while True:
        rows = nodes.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block")).agg(
            F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("at", "node", "item"))).alias("items"))
        height = sum(((F.col("total") > ARITY**k).cast("int") for k in range(_HEIGHT)), F.lit(0))
        leaves = F.array_join(F.transform("items", lambda x: x["node"]), "").cast("binary")
        steps = F.slice(F.array(*[F.lit(k) for k in range(_HEIGHT)]), F.lit(1), height)
        levels = F.aggregate(steps, F.array(leaves), lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))))
        done.append(_Pass(saved(rows.withColumn("levels", levels), "hash-levels")))
        most = done[-1].blocks.agg(F.max("total")).first()[0]
        if most is None or most <= BLOCK:
            return done
        nodes = done[-1].tops()


def _handed_down(passes: list[_Pass], above: DataFrame) -> DataFrame:
    for step in reversed(passes):
        above = step.paths(above.drop("node", "item"))
    return above


def manifest(rows: DataFrame, key: str, group: str, columns: Sequence[str], received: Mapping[str, str] | None = None) -> DataFrame:
    """The hash tree over ``rows``: for each row its ``key``, ``leaf``, ``subroot`` (of its group),
    ``root`` (of the whole), ``path`` (siblings before and after, from the leaf up) and ``received``.

    A leaf is the digest of ``columns``. Leaves of a group stand in the order of ``key``, groups
    in their own order, nulls first; rows with equal keys stand in the order of their leaves.
    ``received`` maps columns to others that hold the same values as they arrived elsewhere;
    the digest over these is returned for :func:`checked`. No rows give no manifest rows."""
    digest = record_digest([F.col(c) for c in columns])
    arrived = record_digest([F.col((received or {}).get(c, c)) for c in columns])
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), digest.alias("node"),
                         F.when(arrived != digest, arrived).alias("received"))  # null: as sent
    leaves = saved(leaves, "leaves")  # sorting by range reads its rows twice; texts are hashed once
    nodes = numbered(leaves, "group", ["key", "node"]).select("group", "at", "total", "node", F.struct("key", "received").alias("item"))
    trees = _passes(nodes)
    subroots = trees[-1].tops().select(F.lit(0).alias("all"), "group", F.col("node"))
    forest = _passes(numbered(subroots, "all", ["group"]).select(
        F.col("all").alias("group"), "at", "total", "node", F.struct(F.col("group").alias("name")).alias("item")))
    top = forest[-1].tops().select("group", "at", F.array().cast(_PATH).alias("path"), F.col("node").alias("root"))
    above = _handed_down(forest, top).select(F.col("item.name").alias("group"), F.lit(0).cast("long").alias("at"), "path",
                                             F.col("node").alias("subroot"), "root")
    return _handed_down(trees, above).select(
        F.col("item.key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "path",
        F.coalesce("item.received", "node").alias("received"))


def checked(proofs: DataFrame) -> DataFrame:
    """``proofs`` with ``folded_root``, the root that the received row leads to along its path, and
    ``verified``, whether that is the root of the manifest."""
    folded = F.aggregate("path", F.col("received"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
    return proofs.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """The manifest of ``docs`` by source, checked against the columns in ``received``, with each proof as one hash."""
    proofs = checked(manifest(docs, "doc_id", "source", ["doc_id", "source", "lang", "n_chars", "text"], received))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
