"""Removal of long word sequences that already occur in an earlier document.

The windows of 50 words are the edges of a De Bruijn graph over the corpus. Consecutive
edges that share the same least 12-word hash (their anchor) form one path, so a text
becomes one row per path instead of one per word. Anchors are chosen by content alone:
equal windows always lie on paths with equal anchors. Joins then settle whole paths that
repeat without branching at once; only where paths of one anchor fork, at the ends of a
shared passage, are single windows compared, read from the source text by their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.llm.saved import saved
from weeklens.llm.words import hash_words, inside, mix, slices, windows
from weeklens.sources.tables import read_table

WINDOW = 50
_ANCHOR = 12
_LAST = 2**63 - 1
_C = np.uint64(0xC2B2AE3D27D4EB4F)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _paths(texts: list[str | None], width: int) -> dict[str, np.ndarray]:
    """The paths of each text: text (its place in the list), anchor, path and path2 (a
    128-bit hash of the words), first (its first window) and count (its windows)."""
    w = hash_words(texts)
    anchor = min(_ANCHOR, width)
    at = np.flatnonzero(inside(w.first, width, len(w.hashes)))
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("text", "anchor", "path", "path2", "first", "count")}
    least = _sliding_least(windows(w.hashes, anchor, 3), width - anchor + 1)[at]
    starts = np.concatenate([[0], np.flatnonzero((least[1:] != least[:-1]) | (np.diff(at) != 1)) + 1])
    count = np.diff(np.append(starts, len(at)))
    place = np.arange(len(at)) - np.repeat(starts, count)
    powers = np.multiply.accumulate(np.full(int(count.max()), _C))[place]
    text = np.searchsorted(w.first, at[starts], side="right") - 1
    path = [mix(np.add.reduceat(windows(w.hashes, width, salt)[at] * powers, starts) + count.astype(np.uint64)).view(np.int64)
            for salt in (1, 2)]
    return {"text": text, "anchor": least[starts].view(np.int64), "path": path[0], "path2": path[1],
            "first": at[starts] - w.first[text], "count": count}


def _numbered(docs: DataFrame) -> DataFrame:
    """Text, its order (the id; null comes last) and a key of id and text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("order"),
                       F.xxhash64("doc_id", "text").alias("key"), "text")


def _path_rows(docs: DataFrame, width: int) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, order, key = b["text"].tolist(), b["order"].to_numpy(), b["key"].to_numpy()
            for i, j in slices(texts):
                found = _paths(texts[i:j], width)
                own = found.pop("text") + i
                yield pd.DataFrame({"order": order[own], "key": key[own], **found})

    return _numbered(docs).mapInPandas(
        split, "order long, key long, anchor long, path long, path2 long, first int, count int")


def _window_rows(docs: DataFrame, forks: DataFrame, width: int) -> DataFrame:
    """The single windows of the paths in ``forks`` (key, first, count), read from the texts."""
    places = forks.groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("places"))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = b["text"].tolist()
            for i, j in slices(texts):
                w = hash_words(texts[i:j])
                spans = [(i + k, w.first[k], p["first"], p["count"]) for k in range(j - i) for p in b["places"].iloc[i + k]]
                own, base, first, count = (np.array(x, dtype=np.int64) for x in zip(*spans, strict=True))
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
                place = at + np.repeat(base, count)
                own = np.repeat(own, count)
                yield pd.DataFrame({"order": b["order"].to_numpy()[own], "key": b["key"].to_numpy()[own], "first": at,
                                    **{f"h{s}": windows(w.hashes, width, s)[place].view(np.int64) for s in (1, 2)}})

    return _numbered(docs).dropDuplicates(["key"]).join(places, "key").mapInPandas(
        look, "order long, key long, first int, h1 long, h2 long")


def repeated_windows(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Runs of windows of ``width`` words that also start in a document with a smaller id:
    (key, first, count), where key is the hash of id and text."""
    anchors = (_path_rows(docs, width).groupBy("anchor").agg(F.min("order").alias("lowest"), F.max("order").alias("_highest"))
               .where("lowest < _highest").select("anchor"))
    shared = saved(_path_rows(docs, width).join(anchors, "anchor"), "shared-paths")
    same = ["anchor", "path", "path2"]
    paths = saved(shared.groupBy(*same).agg(F.min("order").alias("earliest")), "paths")
    judged = shared.join(paths, same)
    whole = judged.where("order > earliest").select("key", "first", "count")
    forked = paths.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1").select("anchor")
    forks = judged.where("order = earliest").join(forked, "anchor").select("key", "first", "count")
    single = saved(_window_rows(docs, forks, width), "fork-windows")
    earliest = single.groupBy("h1", "h2").agg(F.min("order").alias("earliest"), F.max("order").alias("_latest")) \
        .where("earliest < _latest").drop("_latest")
    ends = single.join(earliest, ["h1", "h2"]).where("order > earliest")
    return whole.unionByName(ends.select("key", "first", F.lit(1).alias("count")))


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and text: the words of each document, joined by a blank,
    without those in a window of ``width`` words that also starts in a document with a
    smaller id.

    Words are runs without ASCII white space. A null text has none. Rows with the same id
    do not count against each other; a null id counts as the largest."""
    runs = repeated_windows(docs, width).groupBy("key").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    source = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, runs in zip(b["text"], b["runs"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                total = len(words)
                if runs is not None and len(runs):
                    edge = np.zeros(total + 1, np.int64)
                    np.add.at(edge, [r["first"] for r in runs], 1)
                    np.add.at(edge, [r["first"] + r["count"] + width - 1 for r in runs], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                out.append((total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
            yield pd.concat([b[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["n_words", "n_removed", "text"])], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.join(runs, "key", "left").select("doc_id", "text", "runs").mapInPandas(
        cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    out = remove_repeated_spans(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
