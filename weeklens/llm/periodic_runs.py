"""Stretches of a text that repeat the same words over and over.

Stuck generators, menus and boilerplate leave runs in which a few words follow each other
again and again. All maximal runs of a text are found, and each can be cut to its first
period. Most words can't belong to a run, since the words next to them don't recur often
enough; only the stretches between these are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklens.llm.lyndon import repetitions
from weeklens.llm.words import Words, hash_words, inside, mix, slices, windows

TIMES = 4
LEAST_WORDS = 6
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _recurring_stretches(w: Words, times: int, least: int) -> list[tuple[int, int]]:
    """Stretches of words outside which no run can be.

    In a run of ``times`` periods every pair of neighbours, and with over ``times`` words
    every three of them, recur ``times`` - 1 times or more."""
    width = 3 if least > times else 2
    if len(w.hashes) < width:
        return []
    groups = mix(windows(w.hashes, width) + w.text_of()[:len(w.hashes) - width + 1].astype(np.uint64))
    at = np.flatnonzero(inside(w.first, width, len(w.hashes)))
    order = at[np.argsort(groups[at], kind="stable")]
    edges = np.flatnonzero(np.diff(groups[order], prepend=groups[order[:1]] + np.uint64(1)))
    count = np.diff(edges, append=len(order))
    often = np.zeros(len(w.hashes) + 1, dtype=bool)
    often[order] = np.repeat(count >= times - 1, count)
    turns = np.flatnonzero(np.diff(often, prepend=False))  # nothing starts at the last words of a text, so texts stay apart
    return [(a, b + width - 1) for a, b in zip(turns[::2], turns[1::2], strict=True) if b + width - 1 - a >= least]


def runs_of_texts(texts: list[str | None], times: int = TIMES, least: int = LEAST_WORDS) -> list[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs (start, length, period, counted in words) and its words without repeats.

    Words are separated by ASCII white space. A run has its smallest period at least
    ``times`` times and ``least`` words or more. Words that any run holds after its first
    period are left out, and the others are joined by one blank. A null text has no words."""
    w = hash_words(texts)
    stretches = _recurring_stretches(w, times, least)
    part, start, length, period = repetitions([w.hashes[a:b] for a, b in stretches], times, least)
    start = start + np.array([a for a, _ in stretches], np.int64)[part] if len(part) else start
    owner = np.searchsorted(w.first, start, side="right") - 1
    change = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    found: dict[int, list[tuple[int, int, int]]] = {}
    for i, s, n, p in zip(owner.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True):
        found.setdefault(i, []).append((s - int(w.first[i]), n, p))
    out = []
    for i, t in enumerate(texts):
        words = (t or "").encode("utf-8", "surrogatepass").split()
        if i in found:
            words = [words[k] for k in np.flatnonzero(kept[w.first[i]:w.first[i + 1]])]
        out.append((found.get(i, []), b" ".join(words).decode("utf-8", "surrogatepass")))
    return out


def periodic_runs(docs: DataFrame, times: int = TIMES, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` by start, then period, and ``collapsed``, the text without repeats, of each row of ``docs``.

    See :func:`runs_of_texts`. Null and empty texts have no runs and an empty collapsed text.
    Repeated rows are judged one by one; other columns are ignored. Texts are searched in
    slices, so a task's memory follows the longest text."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, names = b["text"].tolist(), b["doc_id"].tolist()
            for i, j in slices(texts):
                found = runs_of_texts(texts[i:j], times, least)
                yield pd.DataFrame({"doc_id": pd.Series(names[i:j], dtype=b["doc_id"].dtype), "runs": [
                    [{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found],
                    "collapsed": [text for _, text in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and hashes of all runs and of the collapsed text.

    Of runs with equally many periods the first by start, then period, is reported."""
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
