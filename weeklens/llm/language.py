"""Language identification with language-bitmask n-gram filters.

One Bloom filter serves all languages: each slot holds a bit per language, so looking a
character 4-gram up and combining its slots with AND gives every language that contains
it. A document goes to the language that holds most of its 4-grams, after taking off
the share that the filter lets through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklens.llm.columns import free_name
from weeklens.llm.words import slices
from weeklens.sources.tables import read_table

SLOTS = 1 << 20
UNKNOWN = "und"
#: A document this little of which is known in any language is in none of them.
MIN_SCORE = 0.1
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the character 4-grams of lower-case ``texts`` whose two inner characters
    are letters, the text each belongs to, and whether each text has a letter."""
    parts = [f" {t.lower()} ".encode("utf-32-le", "surrogatepass") if t else b"" for t in texts]
    ends = np.cumsum([0] + [len(p) // 4 for p in parts])
    codes = np.frombuffer(b"".join(parts), dtype=np.uint32)
    letter = _LETTER[codes]
    seen = np.concatenate([[0], np.cumsum(letter)])
    has_letter = seen[ends[1:]] > seen[ends[:-1]]
    codes = np.where(letter, codes, 0)
    at = np.flatnonzero(letter[1:-2] & letter[2:-1]) if len(codes) > 3 else np.zeros(0, np.int64)
    pair = codes[:-1].astype(np.uint64) << np.uint64(21) | codes[1:]
    h = pair[at] * np.uint64(0x9E3779B97F4A7C15) + pair[at + 2] * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32)), np.searchsorted(ends, at, side="right") - 1, has_letter


def _slots(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (h % np.uint64(SLOTS)).astype(np.int64), (h >> np.uint64(40)).astype(np.int64) % SLOTS


@dataclass(frozen=True)
class LanguageFilter:
    """The learned filter: its languages by name, and for every 63 of them one mask per slot."""

    languages: tuple[str, ...]
    masks: tuple[np.ndarray, ...]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and score of each text; see ``predict_language``."""
        h, owner, has_letter = _grams(texts)
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        a, b = _slots(h)
        shares = np.zeros((len(self.languages) or 1, len(texts)))
        for word, mask in enumerate(self.masks):
            both = mask[a] & mask[b]
            for bit, _ in enumerate(self.languages[63 * word:63 * word + 63]):
                one = mask.dtype.type(1 << bit)
                chance = np.count_nonzero(mask & one) ** 2 / SLOTS ** 2
                hits = np.bincount(owner[both & one != 0], minlength=len(texts)) / total
                shares[63 * word + bit] = (hits - chance) / (1 - chance)
        best = shares.argmax(axis=0)
        known = has_letter & bool(self.languages)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
        return names, np.where(known, shares.max(axis=0).clip(0, 1), 0.0)


def learn_languages(labelled: DataFrame, docs_per_language: int = 2000, closeness: float = 0.5) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of ``labelled``.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of
    their text. A 4-gram belongs to each language in which it is at least ``closeness``
    times as frequent as where it is most frequent. What reaches Spark's driver is at most
    one mask per slot of the filter, whatever the corpus."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().orderBy("lang").collect()
    names = tuple(r["lang"] for r in counts)
    if not names:
        return LanguageFilter((), ())
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], docs_per_language / r["count"])])
    luck = F.pmod(F.xxhash64("text", F.lit("learn")), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(luck < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lang, part in b.groupby("lang"):
                texts = part["text"].tolist()
                for i, j in slices(texts):
                    h, n = np.unique(_grams(texts[i:j])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": h.view(np.int64), "n": n})

    grams = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    kept = (grams.join(F.broadcast(totals), "lang").withColumn("rate", rate)
            .withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
            .where((F.col("n") > 1) & (F.col("rate") >= closeness * F.col("most"))))
    order = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for s in _slots(b["gram"].to_numpy().view(np.uint64)):
                yield pd.DataFrame({"slot": s, "word": b["k"] // 63, "mask": np.int64(1) << (b["k"] % 63)})

    filled = (kept.select("gram", order[F.col("lang")].cast("long").alias("k"))
              .mapInPandas(place, "slot long, word long, mask long")
              .groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    kind = np.uint8 if len(names) <= 8 else np.uint64
    masks = [np.zeros(SLOTS, dtype=kind) for _ in range(0, len(names), 63)]
    for word, part in filled.groupby("word"):
        masks[word][part["slot"].to_numpy()] = part["mask"].to_numpy().astype(kind)
    return LanguageFilter(names, tuple(masks))


def _guess(docs: DataFrame, model: LanguageFilter) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in texts:
            values = s.tolist()
            parts = [shared.value.predict(values[i:j]) for i, j in slices(values)]
            yield pd.DataFrame({"lang_pred": [n for p in parts for n in p[0]],
                                "score": np.concatenate([[], *[p[1] for p in parts]])})

    return F.pandas_udf(judge, "lang_pred string, score double")("text")


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's 4-grams that the
    language holds beyond chance (0 to 1).

    A text that is null or has no letter, or any text if no language was learned, gives
    ``und`` and 0. Ties go to the language first by name. Columns of those names are replaced."""
    names = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    guess = free_name(docs, "_guess")
    return docs.select(*names, _guess(docs, model).alias(guess)).select(*names, f"{guess}.lang_pred", f"{guess}.score")


def in_known_language(docs: DataFrame, model: LanguageFilter, least_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those in no learned language: texts that are null, have no letter or
    score less than ``least_score``."""
    guess = free_name(docs, "_guess")
    return (docs.withColumn(guess, _guess(docs, model))
            .where((F.col(f"{guess}.lang_pred") != UNKNOWN) & (F.col(f"{guess}.score") >= least_score)).drop(guess))


def _held_out(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``: a fixed third by id; a null id is neither held out nor learned from."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def learned_from_folder(spark: SparkSession, folder: str) -> LanguageFilter:
    """The filter learned from the labelled documents of a folder that are not held out."""
    return learn_languages(_held_out(read_table(spark, folder, "documents")).where("not held_out"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _held_out(read_table(spark, folder, "documents").select("doc_id", "text"))
    out = predict_language(docs, learned_from_folder(spark, folder))
    return out.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score")
