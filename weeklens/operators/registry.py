"""Metric registry operators: completing the registry, alias renaming and fuzzy
resolution of configured names."""

from __future__ import annotations

import difflib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from weeklens.functions.text import strip, token_key

# Built-in metric names of the weekly exports.
BUILTIN_METRICS = [
    "Product_GMS", "Net_Ordered_GMS", "Deal_GMS", "Customer_Returns", "PCOGS", "CP", "ASP", "CPPU", "CM",
    "PPM", "Net_PPM", "CCOGS_As_A_Percent_Of_Revenue", "Net_Ordered_Units", "Net_Shipped_Units", "GV",
    "Amzn_GV", "On_Hand_Inventory_Units_Sellable", "Total_Inventory_Units", "Fill_Rate_Sourceable",
    "Vendor_Confirmation_Rate_Sourceable", "SoROOS",
]
# Built-in metrics where a lower value is better.
BUILTIN_DOWN = ["SoROOS", "PCOGS", "Customer_Returns"]
REGISTRY_COLUMNS = ["metric_name", "display_name", "unit", "direction", "category", "forecastable",
                    "description", "keywords"]


def bootstrap_registry(registry: DataFrame) -> DataFrame:
    """Registry rows unchanged (direction lower-cased) plus missing built-in metrics;
    ``added`` marks the new rows. Idempotent."""
    spark = registry.sparkSession
    reg = registry.select(*[F.col(c) for c in REGISTRY_COLUMNS]).withColumn(
        "direction", F.lower(F.col("direction"))).withColumn("added", F.lit(False))
    rows = [(m, "down" if m in BUILTIN_DOWN else "up") for m in BUILTIN_METRICS]
    defaults = spark.createDataFrame(rows, "metric_name string, direction string")
    new = defaults.join(registry.select("metric_name"), "metric_name", "left_anti").select(
        "metric_name", F.lit(None).cast("string").alias("display_name"), F.lit(None).cast("string").alias("unit"),
        "direction", F.lit(None).cast("string").alias("category"), F.lit(None).cast("boolean").alias("forecastable"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("keywords"),
        F.lit(True).alias("added"))
    return reg.unionByName(new)


def alias_metrics(texts: DataFrame, registry: DataFrame, aliases: DataFrame, text_col: str = "metric") -> DataFrame:
    """Per distinct trimmed text: the alias with exactly that spelling, else the
    registry name with the same letters-and-digits token (alphabetically first)."""
    t = texts.select(strip(F.col(text_col)).alias("metric_text")).filter(F.col("metric_text").isNotNull()).distinct()
    a = aliases.groupBy(F.col("alias").alias("metric_text")).agg(F.min("metric_name").alias("by_alias"))
    tok = registry.select(token_key(F.col("metric_name")).alias("tok"), "metric_name").groupBy("tok").agg(
        F.min("metric_name").alias("by_token"))
    j = t.join(F.broadcast(a), "metric_text", "left").withColumn("tok", token_key(F.col("metric_text"))).join(
        F.broadcast(tok), "tok", "left")
    mapped = F.coalesce(F.col("by_alias"), F.col("by_token"))
    how = F.when(F.col("by_alias").isNotNull(), F.lit("alias")).when(F.col("by_token").isNotNull(), F.lit("token"))
    return j.select("metric_text", mapped.alias("mapped"), how.alias("matched_by"))


@F.pandas_udf(DoubleType())
def similarity_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Ratcliff-Obershelp similarity 2M/T of two texts (``difflib``), vectorised per batch."""
    return pd.Series([difflib.SequenceMatcher(None, x, y, autojunk=False).ratio()
                      if x is not None and y is not None else None for x, y in zip(a, b)])


def _alnum(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"[^A-Za-z0-9]", "")


def fuzzy_match_metrics(candidates: DataFrame, aliases: DataFrame, targets: Sequence[str],
                        cutoff: float = 0.84) -> DataFrame:
    """Resolve each configured target name: exact alias; else a candidate equal after
    removing non-alphanumerics (case kept); else the most similar candidate at or
    above ``cutoff`` (ties alphabetically). Targets are a configured handful, so the
    target-by-candidate grid is bounded by the distinct metric names."""
    spark = candidates.sparkSession
    tg = spark.createDataFrame([(t,) for t in targets], "target string")
    cand = candidates.select(F.col("metric").alias("cand")).filter(F.col("cand").isNotNull()).distinct()
    al = aliases.groupBy(F.col("alias").alias("target")).agg(F.min("metric_name").alias("by_alias"))
    alnum = _alnum
    exact = tg.join(cand, alnum(F.col("target")) == alnum(F.col("cand"))).groupBy("target").agg(
        F.min("cand").alias("by_exact"))
    grid = F.broadcast(tg).crossJoin(cand).withColumn("ratio", similarity_ratio(F.col("target"), F.col("cand")))
    best = grid.filter(F.col("ratio") >= cutoff).groupBy("target").agg(
        F.min_by(F.struct("cand", "ratio"), F.struct((-F.col("ratio")).alias("r"), "cand")).alias("b"))
    j = tg.join(al, "target", "left").join(exact, "target", "left").join(best, "target", "left")
    resolved = F.coalesce(F.col("by_alias"), F.col("by_exact"), F.col("b.cand"))
    how = (F.when(F.col("by_alias").isNotNull(), F.lit("alias")).when(F.col("by_exact").isNotNull(), F.lit("exact"))
           .when(F.col("b.cand").isNotNull(), F.lit("fuzzy")))
    ratio = F.when(F.col("by_alias").isNotNull() | F.col("by_exact").isNotNull(), F.lit(1.0)).otherwise(F.col("b.ratio"))
    return j.select("target", resolved.alias("resolved"), ratio.alias("ratio"), how.alias("matched_by"))
