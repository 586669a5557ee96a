"""Near-duplicate search among embeddings: all pairs of vectors with a cosine of at least 0.95.

Equal vectors are one node. The nodes are dealt over shards, each with its own small-world
graph, and every node queries every shard. Each batch of queries audits itself against a
brute-force search of a few of its rows, and the beam doubles until the audit passes. A query
whose beam holds nothing but hits may have more of them, so it is compared with the whole
shard. The hits only join nodes into groups; within a group every pair is compared in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.llm.graph import components, in_blocks, least_reachable, whole_groups
from weeklens.llm.saved import saved
from weeklens.llm.small_world import SmallWorld
from weeklens.sources.tables import read_table

COSINE = 0.95
RECALL = 0.99
#: Vectors in one graph; a task holds one graph at a time.
SHARD_ROWS = 100_000
_QUERY_PARTS = 8
_AUDITED = 128
#: Beyond this beam a comparison with the whole shard is cheaper.
_WIDEST = 32
_BLOCK = 1024
_SLACK = 1e-4
_LAST = 2**63 - 1


def unit_vectors(values: list) -> np.ndarray:
    """The values of equal length in double precision, scaled to length 1."""
    v = np.stack([np.asarray(x, dtype=np.float64) for x in values])
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _graphs(dealt: DataFrame) -> DataFrame:
    """(size, shard, graph, nodes): one small-world graph for each shard of ``dealt``."""
    keys = ["size", "shard"]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, keys):
            for (size, shard), g in b.groupby(keys):
                order = np.random.default_rng(len(g)).permutation(len(g))
                graph = SmallWorld.build(unit_vectors(g["vector"].tolist()).astype(np.float32)[order])
                yield pd.DataFrame({"size": [size], "shard": [shard], "graph": [graph.to_bytes()],
                                    "nodes": [g["node"].to_numpy()[order].tobytes()]})

    return (dealt.select(*keys, "node", "vector").repartition(*keys).sortWithinPartitions(*keys, "node")
            .mapInPandas(build, "size int, shard int, graph binary, nodes binary"))


def _audited_search(graph: SmallWorld, queries: np.ndarray, beam: int, cosine: float, recall: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(ids, cosines) of the nearest vectors to each query, which queries may have hits beyond
    those, and the beam at which the audit of the others passed."""
    some = np.linspace(0, len(queries) - 1, min(_AUDITED, len(queries))).astype(int)
    wanted = (queries[some] @ graph.vectors.T >= cosine).sum(axis=1)
    while True:
        parts = [graph.search(queries[k:k + 512], beam) for k in range(0, len(queries), 512)]
        ids, near = (np.concatenate(p) for p in zip(*parts, strict=True))
        hit = (ids >= 0) & (near >= cosine)
        full = hit.all(axis=1) & (ids.shape[1] < len(graph.vectors))
        sure = ~full[some]
        if hit[some][sure].sum() >= recall * wanted[sure].sum():
            return ids, near, full, beam
        if beam >= _WIDEST:
            return ids, near, np.ones(len(queries), bool), beam
        beam *= 2


def _joined(graph: SmallWorld, queries: np.ndarray, beam: int, cosine: float, recall: float) -> tuple[np.ndarray, int]:
    """For each vector of the graph, then each query, the first vector that hits lead to; and the beam."""
    ids, near, full, beam = _audited_search(graph, queries, beam, cosine, recall)
    n = len(graph.vectors)
    row, col = np.nonzero((ids >= 0) & (near >= cosine))
    label = least_reachable(n + len(queries), n + row, ids[row, col])
    rest = np.flatnonzero(full)
    for k in range(0, len(rest), 256):
        for at in range(0, n, 16_384):
            row, col = np.nonzero(queries[rest[k:k + 256]] @ graph.vectors[at:at + 16_384].T >= cosine)
            a, b = label[n + rest[k + row]], label[at + col]
            apart = a != b
            if apart.any():
                label = least_reachable(len(label), a[apart], b[apart])[label]
    return label, beam


def _hits(nodes: DataFrame, graphs: DataFrame, shards: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Links (a, b) that join each node with all its hits in every shard, directly or through others."""
    keys = ["size", "shard", "part"]
    queries = (nodes.join(F.broadcast(shards), "size")
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .select("size", "shard", F.pmod(F.hash("node"), F.lit(_QUERY_PARTS)).alias("part"), F.lit(1).alias("turn"), "node", "vector"))
    served = graphs.select("size", "shard", F.explode(F.sequence(F.lit(0), F.lit(_QUERY_PARTS - 1))).alias("part"),
                           F.lit(0).alias("turn"), "graph", "nodes")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph, names, beam = None, None, 16
        for batch in batches:
            for _, b in batch.groupby([*keys, "turn"], sort=False):
                if b["turn"].iloc[0] == 0:
                    graph, names = SmallWorld.from_bytes(b["graph"].iloc[0]), np.frombuffer(b["nodes"].iloc[0], np.int64)
                    continue
                q = unit_vectors(b["vector"].tolist()).astype(np.float32)
                label, beam = _joined(graph, q, beam, cosine - _SLACK, recall)
                both = np.concatenate([names, b["node"].to_numpy()])
                linked = np.flatnonzero(both != both[label])
                yield pd.DataFrame({"a": both[linked], "b": both[label[linked]]})

    return (served.unionByName(queries, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys, "turn")
            .mapInPandas(search, "a long, b long"))


def _compare_groups(members: DataFrame, cosine: float) -> DataFrame:
    """(node, links, least): how many rows each node links to within its group's block, and
    the first node there that links lead to."""
    keys = ["group", "left", "right"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, keys):
            for (_, left, right), g in b.groupby(keys, sort=False):
                v, part, copies = unit_vectors(g["vector"].tolist()), g["part"].to_numpy(), g["copies"].to_numpy()
                linked = v @ v.T >= cosine
                np.fill_diagonal(linked, False)
                if left != right:
                    linked &= part[:, None] != part[None, :]
                label = least_reachable(len(g), *np.nonzero(np.triu(linked)))
                node = g["node"].to_numpy()
                yield pd.DataFrame({"node": node, "links": linked @ copies, "least": node[label]})

    return (in_blocks(members, "group", "node", _BLOCK).repartition(*keys).sortWithinPartitions(*keys, "node")
            .select(*keys, "part", "node", "copies", "vector").mapInPandas(compare, "node long, links long, least long"))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links (other rows with a cosine of
    at least ``cosine``) and component_id (the least vec_id that links lead to).

    A vector that is null, empty, zero, or holds null or non-finite parts links with nothing;
    neither do vectors of different lengths. Repeated rows link with each other. A null
    vec_id counts as the largest. Other columns are ignored."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.coalesce(F.col("vec_id").cast("long"), F.lit(_LAST)).alias("order"),
                          F.when(usable, v).alias("vector"))
    nodes = saved(rows.where("vector is not null").groupBy("vector").agg(F.min("order").alias("order"), F.count("*").alias("copies"))
                  .select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")), "vectors")
    shards = nodes.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(F.broadcast(shards), "size").withColumn("shard", F.pmod(F.hash("node"), F.col("shards")))
    graphs = saved(_graphs(dealt), "small-worlds")
    groups = components(_hits(nodes, graphs, shards, cosine, recall))
    members = nodes.select("node", "copies", "vector").join(groups.select("node", F.col("component").alias("group")), "node")
    found = saved(_compare_groups(members, cosine), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = nodes.join(links, "node", "left").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = known.groupBy("component").agg(F.min("order").alias("first"))
    known = known.join(first, "component").select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = F.coalesce("first", "order")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(least != _LAST, least).alias("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of near copies of every embedding; the first of each group is kept."""
    return similar_vectors(read_table(spark, folder, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
