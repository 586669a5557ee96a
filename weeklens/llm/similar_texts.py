"""Similarity join of texts: all texts that share at least 80 % of their five-word runs.

Equal texts are one node. Each node follows several random paths: every step samples the
token that is least under a fresh hash, so that two sets take the same step with a chance
equal to their Jaccard similarity. Crowded paths split again on the next token, sparse
ones stop. The number of runs follows from the recall wanted at the greatest depth. Nodes
that meet on a path and look alike by their sampled tokens form groups, in which every
pair is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.llm.columns import free_name
from weeklens.llm.graph import components, in_blocks, least_reachable, whole_groups
from weeklens.llm.saved import saved
from weeklens.llm.words import hash_words, mix, sequence_hashes, shingles, slices
from weeklens.sources.tables import read_table

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.99
_DEPTH = 4
_CROWD = 64
_BLOCK = 512
_LAST = 2**63 - 1


def runs_needed(similarity: float, recall: float, depth: int = _DEPTH) -> int:
    """Runs after which a pair of that similarity has met with that probability."""
    return ceil(log(1 - recall) / log(1 - similarity ** depth))


def _sample(texts: list[str | None], width: int, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 128-bit hash of each text's words, and its ``tokens`` least hashed word runs."""
    w = hash_words(texts, "letters")
    values, first = shingles(w, width)
    some = np.flatnonzero(np.diff(first))
    out = np.zeros((len(texts), tokens), np.uint32)
    factors = np.random.default_rng(7).integers(1, 2**62, tokens, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if len(some):
        for k, f in enumerate(factors):
            out[some, k] = np.minimum.reduceat(((values ^ (f >> np.uint64(7))) * f >> np.uint64(32)).astype(np.uint32), first[some])
    return sequence_hashes(w, 1), sequence_hashes(w, 2), out


def _nodes(docs: DataFrame, width: int, runs: int) -> DataFrame:
    """Per row: doc_id, order, key (hash of id and text), same1 and same2 (hash of the
    words), paths (for each run and depth) and tokens (the sample)."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = b["text"].tolist()
            for i, j in slices(texts):
                one, two, tokens = _sample(texts[i:j], width, runs * _DEPTH)
                steps = tokens.reshape(j - i, runs, _DEPTH).astype(np.uint64)
                path = np.zeros((j - i, runs, _DEPTH), np.uint64)
                at = np.arange(1, runs + 1, dtype=np.uint64)[None, :].repeat(j - i, 0)
                for d in range(_DEPTH):
                    at = path[:, :, d] = mix(at * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, d])
                yield pd.DataFrame({**{c: b[c].iloc[i:j].to_numpy() for c in ("doc_id", "order", "key")},
                                    "same1": one.view(np.int64), "same2": two.view(np.int64),
                                    "paths": [p.tobytes() for p in path], "tokens": [t.tobytes() for t in tokens]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("order"),
                       F.xxhash64("doc_id", "text").alias("key"), "text")
    return rows.mapInPandas(hashed, f"doc_id {kind}, order long, key long, same1 long, same2 long, paths binary, tokens binary")


def _leaves(nodes: DataFrame, runs: int) -> DataFrame:
    """(leaf, node) where at least two nodes end on one path.

    A path with at most ``_CROWD`` nodes ends; others split by one more token, down to
    ``_DEPTH`` tokens. What is still crowded there is handed on whole."""
    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            p = np.frombuffer(b"".join(b["paths"]), np.int64).reshape(-1, _DEPTH)
            yield pd.DataFrame({"node": np.repeat(b["node"].to_numpy(), runs), **{f"p{d}": p[:, d] for d in range(_DEPTH)}})

    columns = [f"p{d}" for d in range(_DEPTH)]
    rest = nodes.select("node", "paths").mapInPandas(unfold, ", ".join(["node long", *(f"{c} long" for c in columns)]))
    ended = []
    for d, path in enumerate(columns):
        crowds = rest.groupBy(path).agg(F.count("*").alias("n")).where("n > 1")
        met = saved(rest.join(crowds, path), "paths")
        stop = F.lit(True) if d == _DEPTH - 1 else F.col("n") <= _CROWD
        ended.append(met.where(stop).select(F.col(path).alias("leaf"), "node"))
        rest = met.where(~stop).drop("n", path)
    out = ended[0]
    for e in ended[1:]:
        out = out.unionByName(e)
    return out


def _look_alikes(leaves: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the nodes of each leaf whose sampled tokens agree."""
    keys = ["leaf", "left", "right"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, keys):
            group = np.cumsum((b[keys] != b[keys].shift()).any(axis=1).to_numpy())
            tokens = np.frombuffer(b"".join(b["tokens"]), np.uint32).reshape(len(b), -1)
            least = similarity - 3 * (similarity * (1 - similarity) / tokens.shape[1]) ** 0.5
            left, right, at, shift = [], [], np.arange(len(b) - 1), 1
            while len(at := at[at + shift < len(b)]) and len(at := at[group[at] == group[at + shift]]):
                for k in range(0, len(at), 100_000):
                    some = at[k:k + 100_000]
                    some = some[(tokens[some] == tokens[some + shift]).mean(axis=1) >= least]
                    left.append(some)
                    right.append(some + shift)
                shift += 1
            if left:
                a = np.concatenate(left)
                label = least_reachable(len(b), a, np.concatenate(right))
                node = b["node"].to_numpy()
                moved = np.flatnonzero(label != np.arange(len(b)))
                yield pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    rows = in_blocks(leaves, "leaf", "node", _BLOCK).join(nodes.select("node", "tokens"), "node")
    return (rows.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "node", "tokens")
            .mapInPandas(compare, "a long, b long"))


def _exact_links(texts: list[str | None], part: np.ndarray, width: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``texts`` with at least that similarity; between parts only if there are two."""
    values, first = shingles(hash_words(texts, "letters"), width)
    own = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((own, values))
    values, own = values[order], own[order]
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (own[1:] != own[:-1])]) if len(values) else np.zeros(0, bool)
    values, own = values[new], own[new]
    size = np.bincount(own, minlength=len(texts))
    token = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else own
    common = np.bincount(token)[token] > 1 if len(token) else new
    token, own = np.unique(token[common], return_inverse=True)[1], own[common]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for k in range(0, int(token.max()) + 1 if len(token) else 0, 4096):
        some = slice(*np.searchsorted(token, [k, k + 4096]))
        block = np.zeros((len(texts), 4096), np.float32)
        block[own[some], token[some] - k] = 1
        shared += block @ block.T
    linked = shared.astype(np.float64) * (1 + similarity) >= similarity * (size[:, None] + size[None, :]) - 1e-9
    linked &= (shared > 0) & np.tri(len(texts), k=-1, dtype=bool)
    if len(set(part.tolist())) > 1:
        linked &= part[:, None] != part[None, :]
    return np.nonzero(linked)


def _compare_groups(members: DataFrame, width: int, similarity: float) -> DataFrame:
    """(node, links, least): how many rows each node links to within its group's block,
    and the first node there that links lead to. ``members``: group, node, copies, text."""
    keys = ["group", "left", "right"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, keys):
            edges = np.flatnonzero((b[keys] != b[keys].shift()).any(axis=1).to_numpy())
            texts, node = b["text"].tolist(), b["node"].to_numpy()
            part, copies = b["part"].to_numpy(), b["copies"].to_numpy()
            split = (b["left"] != b["right"]).to_numpy()
            links, label = np.zeros(len(b), np.int64), np.arange(len(b))
            for i, j in zip(edges, [*edges[1:], len(b)], strict=True):
                if split[i] and len(set(part[i:j].tolist())) < 2:
                    continue
                a, c = _exact_links(texts[i:j], part[i:j], width, similarity)
                np.add.at(links, a + i, copies[c + i])
                np.add.at(links, c + i, copies[a + i])
                label[i:j] = least_reachable(j - i, a, c) + i
            yield pd.DataFrame({"node": node, "links": links, "least": node[label]})

    rows = in_blocks(members, "group", "node", _BLOCK)
    return (rows.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "part", "node", "copies", "text")
            .mapInPandas(compare, "node long, links long, least long"))


def similar_texts(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per row of ``docs``: doc_id, key (hash of id and text), class_id (the smallest id among
    the texts that links lead to), class_key (the key of that row) and n_links (rows linked directly).

    Two texts link if the sets of their ``width``-word runs, in lower case and without
    punctuation, have a Jaccard similarity of at least ``similarity``. A shorter text is one
    run. Rows with equal words link; a text without words links with nothing. A null id
    counts as the largest. Groups of any size are compared whole, in blocks."""
    runs = runs_needed(similarity, recall)
    rows = saved(_nodes(docs, width, runs), "samples")
    wordless = (F.col("same1") == 0) & (F.col("same2") == 0)
    same = ["same1", "same2"]
    nodes = saved(rows.where(~wordless).groupBy(*same).agg(
        F.min(F.struct("order", "key")).alias("_first"), F.count("*").alias("copies"),
        F.first("paths").alias("paths"), F.first("tokens").alias("tokens"))
        .select(*same, "copies", "paths", "tokens", F.col("_first.order").alias("order"), F.col("_first.key").alias("node")), "nodes")
    groups = saved(components(_look_alikes(_leaves(nodes, runs), nodes, similarity)), "groups")
    members = groups.select("node", F.col("component").alias("group")).join(nodes.select("node", "copies"), "node")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("node"), "text").join(members, "node").dropDuplicates(["node"])
    found = saved(_compare_groups(texts, width, similarity), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = (nodes.select(*same, "node", "order", "copies").join(links, "node", "left").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = known.groupBy("component").agg(F.min(F.struct("order", "node")).alias("_first"))
    known = known.join(first, "component").select(
        *same, F.col("_first.order").alias("_order"), F.col("_first.node").alias("_node"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("doc_id", "order", "key", *same).join(known, same, "left")
    number = F.coalesce("_order", "order")
    return out.select("doc_id", "key", F.when(number != _LAST, number).alias("class_id"),
                      F.coalesce("_node", "key").alias("class_key"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar texts, that with the smallest id.
    Texts without words stay, one row for each id."""
    key = free_name(docs, "_key")
    kept = similar_texts(docs).where("key = class_key").select(F.col("key").alias(key)).distinct()
    return (docs.withColumn(key, F.xxhash64("doc_id", "text")).join(kept, key, "left_semi")
            .dropDuplicates([key]).select(*docs.columns))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and the number of documents it links to."""
    return similar_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))
