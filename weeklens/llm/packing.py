"""Packing of tokenised documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so the placement is worked out on the
number of pieces of each length, at most one count per length up to the capacity,
however large the corpus. Bins filled alike are one entry with a multiplicity. Swaps
between underfull bins then gather free space until whole bins are empty, and a join
deals the pieces into the planned places.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklens.llm.saved import saved
from weeklens.llm.words import hash_words, slices
from weeklens.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
_BUCKETS = 512
ATTEMPTS = 50_000
_MARK = "^"  # stands between runs that are encoded together
_TOGETHER = 256


class CachedEncoder:
    """Token ids of texts for a tokenizer that drops white space and ignores case.

    Such a tokenizer treats every run without white space on its own, so runs met before
    are looked up by hash instead of being encoded again. The cache has a fixed size."""

    def __init__(self, path: str, slots: int = 1 << 21) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        [self.mark] = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.slots = slots
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.begin = np.zeros(self.slots, np.int32)
        self.count = np.zeros(self.slots, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _encode_runs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs in order and how many each has.

        Runs are encoded many at a time with a mark after each, which costs far less than a
        call for each. Inside a run the mark is indistinguishable, so such runs go alone."""
        alone = np.array([_MARK in t for t in texts], dtype=bool)
        joined = [t for t, own in zip(texts, alone, strict=True) if not own]
        groups = [f" {_MARK} ".join([*joined[i:i + _TOGETHER], ""]) for i in range(0, len(joined), _TOGETHER)]
        found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        flat = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        marks = np.flatnonzero(flat == self.mark)
        count = np.zeros(len(texts), np.int32)
        count[~alone] = np.diff(marks, prepend=-1) - 1
        flat = np.delete(flat, marks)
        if alone.any():
            single = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
                [texts[i] for i in np.flatnonzero(alone)], add_special_tokens=False)]
            at = np.cumsum(count)[alone]
            count[alone] = [len(s) for s in single]
            flat = np.insert(flat, np.repeat(at, count[alone]), np.concatenate(single))
        return flat, count

    def _learn(self, h: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new, count = self._encode_runs(texts)
        begin = self.used + np.cumsum(count) - count
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(new)] = new
        self.used += len(new)
        slot = (h % np.uint64(self.slots)).astype(np.int64)
        self.keys[slot], self.begin[slot], self.count[slot] = h, begin, count
        return begin, count

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        if self.used > 4 * self.slots:
            self._clear()
        w = hash_words(texts, "folded")
        slot = (w.hashes % np.uint64(self.slots)).astype(np.int64)
        begin, count = self.begin[slot], self.count[slot]
        new = np.flatnonzero(self.keys[slot] != w.hashes)
        if len(new):
            h, at, back = np.unique(w.hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            runs = [w.data[s:s + n].decode("utf-8", "replace") for s, n in zip(w.start[at], w.length[at], strict=True)]
            b, c = self._learn(h, runs)
            begin[new], count[new] = b[back], c[back]
        ends = np.concatenate([[0], np.cumsum(count)])
        flat = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], count)]
        edges = ends[w.first]
        return [flat[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


@lru_cache(maxsize=1)
def encoder_of_process(path: str) -> CachedEncoder:
    """One encoder for all tasks that a Python worker runs, so its memory doesn't grow with
    the number of partitions and words met before stay known."""
    return CachedEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's token ids and an end mark, cut after every ``capacity`` ids.

    Returns doc_id, piece (from 0), start, length and ids (little-endian unsigned 32-bit).
    A null or empty text gives the end mark alone; repeated rows are separate documents."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of_process(tokenizer_path)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            texts, names = batch["text"].tolist(), batch["doc_id"].tolist()
            for i, j in slices(texts):
                rows = [(name, k // capacity, k, min(capacity, len(ids) - k), ids[k:k + capacity].astype("<u4").tobytes())
                        for name, own in zip(names[i:j], encoder.encode(texts[i:j]), strict=True)
                        for ids in [np.concatenate([own, end])] for k in range(0, len(ids), capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Bins:
    """``times`` bins that each hold ``sizes`` (a count per length), with ``free`` places left."""

    def __init__(self, sizes: Counter, times: int, capacity: int) -> None:
        self.sizes, self.times, self.capacity = sizes, times, capacity
        self.free = capacity - sum(s * n for s, n in sizes.items())


def _first_fill(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Fill bins with the longest piece that still fits, and repeat each filling for as
    long as its pieces last; every step uses some length up."""
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    bins = []
    while (sizes := np.flatnonzero(left)).size:
        inside, free, k = Counter(), capacity, len(sizes) - 1
        while free and (k := min(k, int(np.searchsorted(sizes, free, side="right")) - 1)) >= 0:
            size = int(sizes[k])
            inside[size] = min(free // size, int(left[size]))
            free -= size * inside[size]
            k -= 1
        times = min(int(left[s]) // n for s, n in inside.items())
        for s, n in inside.items():
            left[s] -= n * times
        bins.append(Bins(inside, times, capacity))
    return bins


def _best_swap(giver: Bins, taker: Bins) -> tuple[Counter, Counter] | None:
    """What to hand from an emptier to a fuller bin: one or two pieces for none or one,
    so that the fuller bin gains most."""
    sizes = sorted(giver.sizes)
    pairs = [(a, b) for i, a in enumerate(sizes) for b in sizes[i:] if a != b or giver.sizes[a] > 1]
    gifts = sorted([(a, (a,)) for a in sizes] + [(a + b, (a, b)) for a, b in pairs])
    backs = np.array([0, *taker.sizes])
    totals = np.array([g[0] for g in gifts])
    best = np.searchsorted(totals, backs + taker.free, side="right") - 1  # the largest gift that fits for each piece given back
    gains = np.where(best >= 0, totals[best] - backs, 0)
    k = int(gains.argmax())
    return (Counter(gifts[best[k]][1]), Counter([int(backs[k])] if k else [])) if gains[k] > 0 else None


def _swap_until_empty(bins: list[Bins], capacity: int, attempts: int = ATTEMPTS) -> list[Bins]:
    """Local search: while more bins are used than the total length needs, move or swap
    pieces out of the emptiest bins into the others, the emptiest of these first.

    Each swap raises the sum of squared fills and none opens a bin, so the search can stop
    anywhere: once nothing helps, or after ``attempts`` pairs of bins."""
    needed = -(-sum((capacity - b.free) * b.times for b in bins) // capacity)
    full, loose = [b for b in bins if not b.free], [b for b in bins if b.free]
    stuck = 0
    while stuck < len(loose) and attempts > 0 and sum(b.times for b in full) + sum(b.times for b in loose) > needed:
        loose.sort(key=lambda b: -b.free)
        giver = loose.pop(stuck)
        if giver.times > 1:  # the other half can take
            loose.insert(stuck, Bins(giver.sizes, giver.times - giver.times // 2, capacity))
            giver.times //= 2
        others, moved = loose, False
        loose = others[:stuck]
        for taker in others[stuck:]:
            attempts -= 1
            swap = _best_swap(giver, taker) if giver.sizes and attempts > 0 else None
            if not swap:
                loose.append(taker)
                continue
            moved, times = True, min(giver.times, taker.times)
            gift, back = swap
            filled = Bins(taker.sizes + gift - back, times, capacity)
            (loose if filled.free else full).append(filled)
            if taker.times > times:
                loose.append(Bins(taker.sizes, taker.times - times, capacity))
            if giver.times > times:
                loose.append(Bins(giver.sizes, giver.times - times, capacity))
            giver = Bins(giver.sizes - gift + back, times, capacity)
        if giver.sizes:
            loose.append(giver)
        stuck = 0 if moved else stuck + 1
    return full + loose


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: rows of (length, first, last, each, bin, place).

    The pieces of a length ranked ``first`` to ``last`` lie ``each`` to a bin, from bin
    number ``bin`` on, side by side from ``place`` on."""
    rows, base, used = [], 0, Counter()
    for b in _swap_until_empty(_first_fill(counts, capacity), capacity):
        place = 0
        for size, n in sorted(b.sizes.items(), reverse=True):
            rows.append((size, used[size], used[size] + n * b.times - 1, n, base, place))
            used[size] += n * b.times
            place += size * n
        base += b.times
    return pd.DataFrame(rows, columns=["length", "first", "last", "each", "bin", "place"], dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that no sequence exceeds
    ``capacity`` and its pieces follow each other without a gap.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in every row. It is written once to
    the shared folder. Pieces of one length are ranked in buckets by a hash of the row, so
    a frequent length is spread over many tasks."""
    spark = pieces.sparkSession
    names = pieces.columns
    table = saved(pieces, "pieces").withColumn("_bucket", F.pmod(F.xxhash64(*names), F.lit(_BUCKETS)))
    counts = table.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    per_length = {r["length"]: r["n"] for r in table.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_bins(per_length, capacity),
                                 "_length long, _first long, _last long, _each long, _bin long, _place long")
    ranked = (table.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*names)))
              .join(begins, ["length", "_bucket"]).withColumn("_rank", F.col("_begin") + F.col("_row") - 1))
    nth = F.col("_rank") - F.col("_first")
    # The plan has at most 90 different lengths in a bin and a filling per length: under 400,000 rows at this capacity.
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select(*names, (F.col("_bin") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_place") + nth % F.col("_each") * F.col("length")).alias("offset")))


def packed_sequences(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The place of every piece of ``docs``, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the lower-case word tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(read_table(spark, folder, "documents"), path)
