"""From raw documents to training sequences: the stages of a corpus in order.

Each stage takes the documents that the one before kept, and its result is written to the
shared folder before the next begins, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weeklens.llm import benchmark_leaks, language, packing, personal_data, similar_texts
from weeklens.llm.saved import saved
from weeklens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the folder's labelled documents teach; the rest goes."""
    return language.in_known_language(docs, language.learned_from_folder(spark, sf_dir))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return similar_texts.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by marks."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences, with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(docs, path))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each", one_of_each),
    ("without_benchmark", without_benchmark),
    ("masked", masked),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder: (doc_id, piece, start, length, ids, sequence_id, offset)."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
