"""Benchmark passages in training documents, copied or reworded.

Blocks of passages get a semantic space each: a randomised singular value decomposition of
their words, weighted by how few passages hold them. Overlapping windows of every document are
compared with all passages there, and a window that comes close to one counts if the longest
common subsequence of words, and for rewordings also the answer, bear it out. As a space has
room for one block only, passages keep most of their length however large the benchmark is.

Copies don't depend on a cosine: of a copied passage at most a known number of words is
missing, so of any larger choice of them some must be there. The rarest words of each passage
are indexed, and stretches that hold enough of them are compared word by word as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.llm.columns import free_name
from weeklens.llm.saved import saved
from weeklens.llm.words import Words, hash_words, slices
from weeklens.sources.tables import read_table

#: Share of a passage's words, in order, that makes a copy, and with the answer a rewording.
COPY, REWORDED = 0.8, 0.6
#: Shorter passages count only where all their words stand in one unbroken run.
LEAST_WORDS = 8
ANSWER_WORDS = 5
#: Passages that share a semantic space, its dimensions, and the least cosine of a candidate there.
BLOCK, RANK, CANDIDATE = 200, 128, 0.4
_BUCKETS = 1 << 15
_STEP = 8
#: Passages compared in one pass over the documents, and steps projected together.
_ITEMS = 2000
_CHUNK = 512
_SLICE = 250_000
_MASK = np.uint64((1 << 20) - 1)
#: Indexed words looked at together, unless a single text has more.
_FOUND = 1_000_000


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_BUCKETS)).astype(np.int64)


def semantic_space(texts: list[str], rank: int = RANK, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of words that ``texts`` hold, their weights, and their places (buckets x rank)
    along the leading right singular vectors of the texts' weighted word counts.

    A random basis is multiplied by the matrix and its transpose ``rounds`` + 1 times."""
    w = hash_words(texts, "letters")
    known, col = np.unique(_buckets(w.hashes), return_inverse=True)
    pair, n = np.unique(w.text_of() * _BUCKETS + col, return_counts=True)
    row, col = pair // _BUCKETS, pair % _BUCKETS
    weights = np.log((len(texts) + 1) / (np.bincount(col, minlength=len(known)) + 1)) + 0.01
    value = n * weights[col]
    matrix = np.zeros((len(texts), len(known)))
    matrix[row, col] = value / np.sqrt(np.bincount(row, value ** 2))[row]
    last = basis = np.random.default_rng(5).standard_normal((len(known), min(rank, *matrix.shape)))
    for _ in range(rounds + 1):
        last = np.linalg.qr(basis)[0]
        basis = matrix.T @ (matrix @ last)
    values, turn = np.linalg.eigh(last.T @ basis)
    return known, weights, last @ turn[:, values > 1e-9 * values.max(initial=0)]


def _spaces(items: DataFrame) -> DataFrame:
    """The semantic space of each block of passages, one block a task: (block, buckets, weights, places)."""
    def one(block: pd.DataFrame) -> pd.DataFrame:
        known, weights, places = semantic_space(block["text"].tolist())
        return pd.DataFrame({"block": block["block"].iloc[:1], "buckets": [known.tobytes()], "weights": [weights.tobytes()],
                             "places": [places.astype(np.float32).tobytes()]})

    return items.select("block", "text").groupBy("block").applyInPandas(one, "block long, buckets binary, weights binary, places binary")


def _holds(words: list[int], run: tuple[int, ...]) -> bool:
    n, first = len(run), run[0]
    return any(w == first and tuple(words[i:i + n]) == run for i, w in enumerate(words))


@dataclass(frozen=True)
class _Passage:
    item_id: object
    places: dict[int, int]  # word: the bits of its places in the passage
    size: int
    answer: tuple[int, ...]
    run: tuple[int, ...]  # all words of a short passage

    def common(self, words: list[int], held: set[int]) -> float:
        """The share of the passage in its longest common subsequence with ``words``, or 0 if
        too few of its words are ``held`` there at all for a rewording."""
        if self.run:
            return float(_holds(words, self.run))
        shared = 0
        for w in self.places.keys() & held:
            shared += self.places[w].bit_count()
        if shared < REWORDED * self.size:
            return 0.0
        full = (1 << self.size) - 1
        v = full
        for w in words:
            if m := self.places.get(w):
                u = v & m
                v = ((v + u) | (v - u)) & full
        return (self.size - v.bit_count()) / self.size

    def answered(self, words: list[int]) -> bool:
        return _holds(words, self.answer)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... of each range, ``count[i]`` of them."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


@dataclass(frozen=True)
class _Space:
    """A block of passages in its semantic space."""
    row: np.ndarray  # each bucket's row in ``table``; 0 for words that no passage has
    table: np.ndarray  # the weighted place of a word
    energy: np.ndarray  # the square of its weight
    lengths: tuple[tuple[int, int, np.ndarray, np.ndarray], ...]  # (words in a window, least words shared, passages, their places)

    @classmethod
    def of(cls, buckets: np.ndarray, weights: np.ndarray, places: np.ndarray, passages: dict[int, np.ndarray]) -> _Space:
        """``passages``: the words of each passage by its number."""
        row = np.zeros(_BUCKETS, np.int32)
        row[buckets] = np.arange(len(buckets)) + 1
        table = np.zeros((len(buckets) + 1, places.shape[1]), np.float32)
        table[1:] = places * weights[:, None]
        groups: dict[int, list[int]] = {}
        for p, words in passages.items():
            groups.setdefault(_width(len(words)), []).append(p)
        lengths = []
        for width, own in sorted(groups.items()):
            sums = np.stack([table[row[_buckets(passages[p])]].sum(axis=0) for p in own])
            sums /= np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
            lengths.append((width, ceil(REWORDED * min(len(passages[p]) for p in own) - 1e-9), np.array(own), sums))
        return cls(row, table, np.append(0, weights ** 2), tuple(lengths))

    def near(self, w: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(texts, passages, windows) that lie close together."""
        count = np.diff(w.first)
        steps = -(-count // _STEP)
        begin = np.append(0, np.cumsum(steps))
        text = np.repeat(np.arange(len(count)), steps)
        own = np.arange(begin[-1]) - begin[text]
        rows = np.zeros((len(text), _STEP), np.int32)  # the last step of a text may have fewer words
        rows.ravel()[np.arange(len(w.hashes)) + np.repeat(begin[:-1] * _STEP - w.first[:-1], count)] = self.row[_buckets(w.hashes)]
        known = np.append(0, np.cumsum(np.count_nonzero(rows, axis=1)))
        energy = np.append(0, np.cumsum(self.energy[rows].sum(axis=1)))
        windows = []
        for width, least, passages, places in self.lengths:
            size, hop = width // _STEP, _hop(width) // _STEP
            final = np.maximum(0, -((width - count) // _hop(width)))
            at = np.flatnonzero((own % hop == 0) & (own // hop <= final[text]))
            low, high = np.maximum(at - hop, begin[text[at]]), np.minimum(at + size + hop, begin[text[at] + 1])
            at = at[known[high] - known[low] >= least]  # the others lack the words
            windows.append((at, np.minimum(at + size, begin[text[at] + 1]), hop, passages, places))
        longest = max(width for width, *_ in self.lengths) // _STEP
        chunk = max(_CHUNK, longest)
        for a in range(0, len(text), chunk):
            b = min(a + chunk + longest, len(text))
            sums = np.zeros((b - a + 1, self.table.shape[1]), np.float32)
            for nth in range(_STEP):
                sums[1:] += self.table[rows[a:b, nth]]
            np.cumsum(sums, axis=0, out=sums)
            for at, end, hop, passages, places in windows:
                i, j = np.searchsorted(at, (a, a + chunk))
                some, stop = at[i:j], end[i:j]
                cosine = (sums[stop - a] - sums[some - a]) @ places.T
                k, p = np.nonzero(cosine >= CANDIDATE * np.sqrt(np.maximum(energy[stop] - energy[some], 1e-9))[:, None].astype(np.float32))
                yield text[some[k]], passages[p], own[some[k]] // hop


def _width(size: int) -> int:
    """Words in a window for a passage of ``size`` words."""
    return max(_STEP, 1 << (size - 1).bit_length())


def _hop(width: int) -> int:
    """Words from one window to the next."""
    return max(_STEP, width // 4)


@dataclass(frozen=True)
class _Index:
    """Benchmark passages in their semantic spaces and by their rarest words."""
    passages: tuple[_Passage, ...]
    spaces: tuple[_Space, ...]
    needed: np.ndarray  # how many indexed words a stretch with the passage holds at least
    width: np.ndarray  # words in a window for the passage
    hop: np.ndarray  # words from one window to the next
    words: np.ndarray  # indexed words in order
    first: np.ndarray  # the place in ``owner`` of each word's first passage, and the end
    owner: np.ndarray
    seen: np.ndarray  # the last bits of indexed words

    @classmethod
    def of(cls, items: pd.DataFrame, spaces: pd.DataFrame) -> _Index:
        w = hash_words(items["text"].tolist(), "letters")
        answers = hash_words(items["answer"].tolist(), "letters")
        _, word, count = np.unique(w.hashes, return_inverse=True, return_counts=True)
        passages, needed, keys = [], [], [np.zeros(0, np.uint64)]
        blocks: dict[int, dict[int, np.ndarray]] = {}
        for k, (item, block) in enumerate(zip(items["item_id"].tolist(), items["block"].tolist(), strict=True)):
            own = slice(w.first[k], w.first[k + 1])
            words = w.hashes[own]
            if not len(words):
                continue
            short = len(words) < LEAST_WORDS
            if not short:
                blocks.setdefault(block, {})[len(passages)] = words
            places: dict[int, int] = {}
            for i, h in enumerate(words.tolist()):
                places[h] = places.get(h, 0) | 1 << i
            answer = answers.hashes[answers.first[k]:answers.first[k + 1]].tolist() or words[-ANSWER_WORDS:].tolist()
            passages.append(_Passage(item, places, len(words), tuple(answer), tuple(words.tolist()) if short else ()))
            needed.append(len(words) if short else len(words) // 5)
            missing = 0 if short else len(words) - ceil(COPY * len(words) - 1e-9)
            keys.append(np.unique(words[np.lexsort((words, count[word[own]]))[:missing + needed[-1]]]))
        owner, key = np.repeat(np.arange(len(passages)), np.array([len(x) for x in keys[1:]], np.int64)), np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        indexed, first = np.unique(key[order], return_index=True)
        seen = np.zeros(int(_MASK) + 1, bool)
        seen[indexed & _MASK] = True
        width = np.array([_width(p.size) for p in passages], np.int64)
        hop = np.array([_hop(x) for x in width.tolist()], np.int64)
        found = []
        for block, buckets, weights, vectors in spaces[spaces["block"].isin(list(blocks))].itertuples(index=False):
            known = np.frombuffer(buckets, np.int64)
            found.append(_Space.of(known, np.frombuffer(weights), np.frombuffer(vectors, np.float32).reshape(len(known), -1), blocks[block]))
        return cls(tuple(passages), tuple(found), np.array(needed, np.int64), width, hop, indexed,
                   np.append(first, len(key)), owner[order], seen)

    def _copies(self, w: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(texts, passages, windows) wherever enough indexed words of a passage stand close together."""
        place = np.flatnonzero(self.seen[w.hashes & _MASK])
        word = np.searchsorted(self.words, w.hashes[place])
        known = self.words[np.minimum(word, len(self.words) - 1)] == w.hashes[place] if len(self.words) else np.zeros(len(place), bool)
        place, word = place[known], word[known]
        count = self.first[word + 1] - self.first[word]
        before = np.append(0, np.cumsum(count))
        edges = np.searchsorted(place, w.first)  # where each text begins among the places
        i = 0
        while i < len(edges) - 1:
            j = max(i + 1, int(np.searchsorted(before[edges], before[edges[i]] + _FOUND, side="right")) - 1)
            some = slice(edges[i], edges[j])
            i = j
            total = len(w.hashes)
            found = np.sort(self.owner[_ranges(self.first[word[some]], count[some])] * total + np.repeat(place[some], count[some]))
            p, at = found // total, found % total
            last = np.arange(len(found)) + self.needed[p] - 1
            begin = np.flatnonzero(last < len(found))
            last = last[begin]
            close = (p[last] == p[begin]) & (at[last] - at[begin] < self.width[p[begin]] + 2 * self.hop[p[begin]])
            begin, last = begin[close], last[close]
            text = np.searchsorted(w.first, at[begin], side="right") - 1
            same = at[last] < w.first[text + 1]
            begin, last, text = begin[same], last[same], text[same]
            p, a, b = p[begin], at[begin] - w.first[text], at[last] - w.first[text]
            width, hop = self.width[p], self.hop[p]
            final = np.maximum(0, -((width - w.first[text + 1] + w.first[text]) // hop))  # this window reaches the end of the text
            low = np.clip((b - width - hop) // hop + 1, 0, final)
            n = np.maximum(0, np.minimum(a // hop + 1, final) - low + 1)
            code = np.unique((np.repeat(text, n) * len(self.passages) + np.repeat(p, n)) * total + _ranges(low, n))
            pair, window = code // total, code % total
            yield pair // len(self.passages), pair % len(self.passages), window

    def _windows(self, w: Words) -> Iterator[tuple[int, int, int]]:
        """(text, passage, window) of all candidates, each once, with those of a window in a row."""
        parts = [x for space in self.spaces for x in space.near(w)] + list(self._copies(w))
        if parts:
            text, p, window = (np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True))
            order = np.lexsort((p, window, self.width[p], text))
            text, p, window = text[order], p[order], window[order]
            new = np.append(True, (np.diff(text) != 0) | (np.diff(p) != 0) | (np.diff(window) != 0))[:len(text)]
            yield from zip(text[new].tolist(), p[new].tolist(), window[new].tolist(), strict=True)

    def leaks(self, w: Words) -> Iterator[tuple[int, object, int, float, bool]]:
        """(text, item_id, first word of the window, share, answered) of every leak in some texts."""
        best: dict[tuple[int, int], tuple] = {}
        edges, widths, hops, last = w.first.tolist(), self.width.tolist(), self.hop.tolist(), None
        for t, p, window in self._windows(w):
            hop = hops[p]
            start = edges[t] + window * hop
            first, end = max(edges[t], start - hop), min(edges[t + 1], start + widths[p] + hop)
            if last != (first, end):
                last, words = (first, end), w.hashes[first:end].tolist()
                held = set(words)
            share = self.passages[p].common(words, held)
            if share >= REWORDED and share > best.get((t, p), (0,))[0]:
                best[t, p] = (share, first - edges[t], self.passages[p].answered(words))
        for (t, p), (share, first, answered) in best.items():
            if share >= COPY or answered:
                yield t, self.passages[p].item_id, first, share, answered


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for every benchmark passage in every document: key (hash of id and text), doc_id,
    item_id, first_word (where the window with it begins), share and answered.

    ``share`` is the part of the passage's words that stands there in order. From ``COPY`` on
    it is a leak, from ``REWORDED`` on if the answer stands there too: the ``answer`` column of
    ``benchmark`` if it has one, else the passage's last words. A passage of fewer than
    ``LEAST_WORDS`` words must stand there whole and unbroken. Case and punctuation do not count. Null and empty texts hold and match nothing. Repeated rows are judged one by one.

    The benchmark is compared in parts of bounded size, each with all documents. What a part
    finds is written to the shared folder, and its passages leave the executors."""
    kind, item = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"key long, doc_id {kind}, item_id {item}, first_word long, share double, answered boolean"
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text is not null").select("item_id", "text", answer.alias("answer")).distinct()
    spark = docs.sparkSession
    total = items.count()
    if not total:
        return spark.createDataFrame([], schema)
    parts = -(-total // _ITEMS)
    blocks = parts * -(-total // (parts * BLOCK))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))

    def leaks_of(shared) -> DataFrame:
        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                texts, key, names = b["text"].tolist(), b["key"].tolist(), b["doc_id"].tolist()
                for i, j in slices(texts, _SLICE):
                    found = [(key[i + t], names[i + t], *rest) for t, *rest in shared.value.leaks(hash_words(texts[i:j], "letters"))]
                    yield pd.DataFrame(found, columns=["key", "doc_id", "item_id", "first_word", "share", "answered"])

        return rows.mapInPandas(look, schema)

    out = None
    for k in range(parts):
        part = items.where(F.col("block") % parts == k)
        shared = spark.sparkContext.broadcast(_Index.of(part.toPandas(), _spaces(part).toPandas()))
        found = saved(leaks_of(shared), "leaks")
        shared.unpersist()
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    key = free_name(docs, "_key")
    leaked = find_leaks(docs, benchmark).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(leaked, key, "left_anti").select(*docs.columns)


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents, with the share of it that stands there."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("key")
