"""Entity levels shared by the scoring, series and dashboard operators.

Vendor level: the entity is ``vendor_code`` over all of its facts (ASIN rows and
vendor-total rows). ASIN level: the entity is ``(vendor_code, asin)`` over facts
with an ASIN. Both levels are stacked with a ``level`` column; the two branches read
the same deduplicated facts, so Spark reuses one shuffle for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITY = ["level", "vendor_code", "asin"]


def by_level(facts: DataFrame) -> DataFrame:
    """Facts stacked at both levels (``asin`` is null at vendor level)."""
    vendor = facts.withColumn("level", F.lit("vendor")).withColumn("asin", F.lit(None).cast("string"))
    asin = facts.filter(F.col("asin").isNotNull()).withColumn("level", F.lit("asin"))
    cols = ["level"] + [c for c in facts.columns if c != "level"]
    return vendor.select(*cols).unionByName(asin.select(*cols))


def valued(facts: DataFrame) -> DataFrame:
    """Facts with a value."""
    return facts.filter(F.col("value").isNotNull())


def entity_id(level_col: Column | None = None) -> Column:
    """``vendor_code`` at vendor level, ``vendor_code_asin`` at ASIN level."""
    return F.when(F.col("asin").isNotNull(), F.concat_ws("_", "vendor_code", "asin")).otherwise(
        F.col("vendor_code"))


def metric_table(spark, spec: list[tuple]) -> DataFrame:
    """A small literal DataFrame of configured metrics (size fixed by configuration)."""
    return spark.createDataFrame(spec)


def nsjoin(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal (``asin`` is null at vendor level).
    Key columns appear once, as in a ``join(on=[...])``; only inner, left and semi/anti
    joins are supported."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return j
    return j.drop(*[f"__r_{k}" for k in keys])


def global_positions(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """``df`` with ``out``: the 1-based position of each row when all rows are sorted
    by ``order`` (which must identify a row), without a window over one partition.

    Rows are range-partitioned by ``order`` and checkpointed to the shared folder (so
    every later step sees the same partition of each row); each partition's row
    count gives its first position, and rows are numbered inside their partition."""
    from pyspark.sql.window import Window

    from weeklens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__p", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("__p").agg(F.count(F.lit(1)).alias("__c"))  # one row per partition
    offsets = sizes.select("__p", (F.sum("__c").over(Window.orderBy("__p")) - F.col("__c")).alias("__off"))
    local = F.row_number().over(Window.partitionBy("__p").orderBy(*order))
    j = ranged.withColumn("__i", local).join(F.broadcast(offsets), "__p")
    return j.withColumn(out, (F.col("__off") + F.col("__i")).cast("long")).drop("__p", "__i", "__off")
