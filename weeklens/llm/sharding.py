"""Shards for records by rendezvous hashing.

Every shard draws a score for a record's key, and the highest score wins. A further shard
can only win records for itself, so growing a data set from n to n + 1 shards moves about
one record in n + 1 and leaves all others where they are. Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.llm.numbered import numbered
from weeklens.sources.tables import read_table

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard from 0 of each ``key``; a shard gets records in proportion to its weight.

    Keys count as text, so an id keeps its shard whatever its column type. Null is a key of
    its own. Of equal scores the lower shard wins."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    name = key.cast("string")
    draws = []
    for shard, weight in enumerate(weights):
        share = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + 0.5) / float(2**53)
        draws.append(F.struct((-weight / F.log(share)).alias("score"), F.lit(-shard).alias("shard")))
    return (-F.array_max(F.array(*draws))["shard"]).cast("int")


def in_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``rows`` with their ``shard`` by ``key`` and a ``slot``, gapless from 0 in each shard.

    Rows with equal keys share a shard. An empty table stays empty."""
    return numbered(rows.withColumn("shard", rendezvous_shard(F.col(key), weights)), "shard", number="slot").drop("total")


def write_shards(rows: DataFrame, path: str, key: str, weights: Sequence[float]) -> None:
    """Write ``rows`` as Parquet with a folder ``shard=N`` for each shard.

    Every task writes its own rows of each shard, so nothing is shuffled."""
    rows.withColumn("shard", rendezvous_shard(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight equal ones, its place there, and its shard among nine.

    ``law`` names what holds: the key and the number of shards alone decide. ``size`` is the
    document's bytes and one more for its end; a null text has none, and no checksum."""
    equal = [1.0] * SHARDS
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [*equal, 1.0]).alias("grown_shard"))
    return in_shards(docs, "doc_id", equal).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
