"""Links between rows: grouping inside a task and connected components over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklens.llm.saved import saved


def least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the least node that links a[i]-b[i] lead to, itself included."""
    label = np.arange(n)
    while len(a):
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``keys``, cut so that no group is split between two."""
    held: list[pd.DataFrame] = []
    for b in batches:
        if not len(b):
            continue
        changed = np.flatnonzero((b[keys] != b[keys].shift()).any(axis=1).to_numpy())
        if held and (held[-1][keys].iloc[-1] == b[keys].iloc[0]).all():
            changed = changed[1:]
        if len(changed):
            done = [*held, b.iloc[:changed[-1]]]
            if sum(map(len, done)):
                yield pd.concat(done, ignore_index=True)
            held = []
            b = b.iloc[changed[-1]:]
        held.append(b)
    if held:
        yield pd.concat(held, ignore_index=True)


def in_blocks(rows: DataFrame, group: str, node: str, size: int) -> DataFrame:
    """``rows`` dealt out for comparing all members of each ``group`` in bounded blocks.

    A group of more than ``size`` rows is split into parts by a hash of ``node``, and every
    pair of parts meets in one block. Adds ``left`` and ``right`` (the block) and ``part``:
    pairs are compared where left = right, else only between the two parts."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64(node), F.col("_parts")).cast("int")
    return (rows.join(sizes, group).withColumn("part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("left", F.least("part", "_other")).withColumn("right", F.greatest("part", "_other"))
            .drop("_parts", "_other"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the links (a, b): the least node reachable from each node that has a link.

    Alternates two star operations that hang every node under ever smaller ones; each step
    keeps at most one row per link and is written to the shared folder. A much linked node
    is aggregated, never gathered."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = saved(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours go under the least neighbour
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = saved(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # smaller neighbours and the node itself go under the least one
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        links = saved(small, "small-star")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        seen = state
