"""Group statistics over facts: winsorising, outlier flags, robust z, percentile
standardisation, imputation, derived metrics and run statistics.

Quantiles are exact (linear interpolation between closest ranks, as ``percentile``)
and computed by ``group_quantiles`` without gathering a group into one task; pass
``accuracy`` to use the mergeable ``percentile_approx`` sketch instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.values import clip_nonnull, inverse_normal_cdf, safe_div
from weeklens.operators.levels import nsjoin
from weeklens.session import checkpoint_dir

KEY = ["vendor_code", "asin", "metric", "week_start"]


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    out: str = "q") -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``: one row per group with a
    non-null value, ``out`` an array in the order of ``probs``. Each quantile
    interpolates linearly between the values at ranks floor and ceil of
    ``p x (n - 1)``, exactly as Spark's ``percentile``.

    ``percentile`` merges a whole group's values in one task, which fails when one
    metric holds billions of values. Here the values are range-partitioned by
    (group, value), so a large group spans many partitions; the row count of each
    (group, partition) chunk gives every chunk its first global rank, and only the
    chunks holding a needed rank are sorted to read the values at those ranks. The
    partitioned values are checkpointed to the shared checkpoint folder: every later
    step must see the same partition of each value, and a recomputed range
    partitioning could draw other bounds."""
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    checkpoint_dir(df.sparkSession)
    ranged = v.repartitionByRange(*keys, "__v").withColumn("__p", F.spark_partition_id()).checkpoint()
    chunks = ranged.groupBy(*keys, "__p").agg(F.count(F.lit(1)).alias("__c"))
    chunks = chunks.withColumn("__end", F.sum("__c").over(Window.partitionBy(*keys).orderBy("__p")))
    chunks = chunks.withColumn("__start", F.col("__end") - F.col("__c"))
    total = chunks.groupBy(*keys).agg(F.max("__end").alias("__n"))
    t = total.select(*keys, "__n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("__j", "__prob"))
    t = t.withColumn("__pos", F.col("__prob") * (F.col("__n") - 1))
    t = t.withColumn("__lo", F.floor("__pos")).withColumn("__hi", F.ceil("__pos"))
    # Ranks to look up: a few for each group, so they go to the values and not the values to them.
    need = t.select(*keys, F.explode(F.array("__lo", "__hi")).alias("__rank")).distinct()
    loc = nsjoin(need, chunks, keys).filter((F.col("__rank") >= F.col("__start")) & (F.col("__rank") < F.col("__end")))
    loc = loc.select(*keys, "__p", "__rank", (F.col("__rank") - F.col("__start") + 1).alias("__local"))
    sel = nsjoin(ranged, F.broadcast(loc.select(*keys, "__p").distinct()), keys + ["__p"], "left_semi")
    sel = sel.withColumn("__local", F.row_number().over(Window.partitionBy(*keys, "__p").orderBy("__v")))
    vals = nsjoin(sel, F.broadcast(loc), keys + ["__p", "__local"]).select(*keys, "__rank", "__v")
    lo = vals.select(*keys, F.col("__rank").alias("__lo"), F.col("__v").alias("__vlo"))
    hi = vals.select(*keys, F.col("__rank").alias("__hi"), F.col("__v").alias("__vhi"))
    j = nsjoin(nsjoin(t, lo, keys + ["__lo"], "left"), hi, keys + ["__hi"], "left")
    q = F.when(F.col("__lo") == F.col("__hi"), F.col("__vlo")).otherwise(
        (F.col("__hi") - F.col("__pos")) * F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * F.col("__vhi"))
    g = j.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("__j"), q.alias("q")))).alias("__qs"))
    return g.select(*keys, F.transform("__qs", lambda e: e["q"]).alias(out))


def quantile_table(df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float],
                   accuracy: int | None = None, out: str = "q") -> DataFrame:
    """Quantiles of ``col`` per group of ``keys``: exact by default (``group_quantiles``),
    the ``percentile_approx`` sketch with ``accuracy``."""
    if accuracy is None:
        return group_quantiles(df, keys, col, qs, out)
    arr = F.array(*[F.lit(float(q)) for q in qs])
    return df.groupBy(*keys).agg(F.percentile_approx(col, arr, accuracy).alias(out))


def winsorize(facts: DataFrame, q_low: float = 0.01, q_high: float = 0.99,
              accuracy: int | None = None) -> DataFrame:
    """Clip each valued fact to its metric's ``q_low``/``q_high`` quantiles over all history."""
    f = facts.filter(F.col("value").isNotNull()).select(*KEY, "value")
    b = quantile_table(f, ["metric"], "value", (q_low, q_high), accuracy)
    j = f.join(F.broadcast(b), "metric", "left").withColumn("lo", F.col("q")[0]).withColumn("hi", F.col("q")[1])
    return j.select(*KEY, "value", "lo", "hi", clip_nonnull(F.col("value"), F.col("lo"), F.col("hi")).alias("clipped"))


def outlier_flags(facts: DataFrame, method: str = "mad", threshold: float = 3.5,
                  accuracy: int | None = None) -> DataFrame:
    """Outlier flag of each valued fact within its metric by MAD or IQR."""
    f = facts.filter(F.col("value").isNotNull()).select(*KEY, "value")
    x = F.col("value")
    if method == "mad":
        med = quantile_table(f, ["metric"], "value", (0.5,), accuracy).select("metric", F.col("q")[0].alias("med"))
        j = f.join(F.broadcast(med), "metric", "left").withColumn("dev", F.abs(x - F.col("med")))
        mad = quantile_table(j, ["metric"], "dev", (0.5,), accuracy).select("metric", F.col("q")[0].alias("mad"))
        j = j.join(F.broadcast(mad), "metric", "left")
        out = F.when(F.col("mad") == 0, x != F.col("med")).otherwise(0.6745 * F.col("dev") / F.col("mad") > threshold)
    elif method == "iqr":
        q = quantile_table(f, ["metric"], "value", (0.25, 0.75), accuracy)
        j = f.join(F.broadcast(q), "metric", "left")
        q1, q3 = F.col("q")[0], F.col("q")[1]
        iqr = q3 - q1
        out = F.when(iqr == 0, F.lit(False)).otherwise((x < q1 - threshold * iqr) | (x > q3 + threshold * iqr))
    else:
        raise ValueError("method must be 'mad' or 'iqr'")
    return j.select(*KEY, "value", out.alias("is_outlier"))


def robust_z(inp: DataFrame, by: Sequence[str] = ("metric", "week_order"), iqr_floor: float = 1e-6,
             accuracy: int | None = None) -> DataFrame:
    """(x - median) / max(IQR, floor) within each group."""
    by = list(by)
    q = quantile_table(inp, by, "value", (0.25, 0.5, 0.75), accuracy)
    j = inp.join(F.broadcast(q), by, "left")
    z = (F.col("value") - F.col("q")[1]) / F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(iqr_floor))
    return j.select("entity_id", "metric", "week_order", z.alias("z"))


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, count: str | None = None) -> DataFrame:
    """Each distinct non-null ``value`` of each group with how many rows hold it (``n``), how many
    hold a smaller one (``less``) and how many the group has (``total``).

    ``count`` is a column that says how many rows each row of ``df`` stands for. Values are
    range-partitioned by (group, value), so a large group spans many partitions; the sums of
    each partition's part of a group tell where the next part begins."""
    keys = list(keys)
    checkpoint_dir(df.sparkSession)
    n = F.count(F.lit(1)) if count is None else F.sum(count)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(n.alias("n"))
    ranged = counts.repartitionByRange(*keys, value).withColumn("__p", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(*keys, "__p").agg(F.sum("n").alias("__n"))
    group = Window.partitionBy(*keys)
    begins = parts.select(*keys, "__p", (F.sum("__n").over(group.orderBy("__p")) - F.col("__n")).alias("__before"),
                          F.sum("__n").over(group).alias("total"))
    so_far = F.sum("n").over(Window.partitionBy(*keys, "__p").orderBy(value)) - F.col("n")
    return ranged.withColumn("less", so_far).join(F.broadcast(begins), [*keys, "__p"]).select(
        *keys, value, "n", (F.col("less") + F.col("__before")).alias("less"), "total")


def percentile_score(average_rank: Column, total: Column) -> Column:
    """The share of ``total`` that ``average_rank`` stands for, kept off 0 and 1."""
    return F.least(F.greatest(average_rank / total, F.lit(0.001)), F.lit(0.999))


def percentile_standardize(inp: DataFrame, by: Sequence[str] = ("metric", "week_order")) -> DataFrame:
    """Average rank / count clipped to [0.001, 0.999], through the inverse normal CDF."""
    by = list(by)
    r = inp.join(value_ranks(inp, by, "value"), [*by, "value"], "left")
    p = F.when(F.col("value").isNotNull(), percentile_score(F.col("less") + (F.col("n") + 1) / 2.0, F.col("total")))
    return r.withColumn("p", p).select("entity_id", "metric", "week_order", "p", inverse_normal_cdf(F.col("p")).alias("z"))


def impute_values(facts: DataFrame, policies: dict | None = None, default: str = "zero") -> DataFrame:
    """Fill missing values per metric policy: ``median`` (same metric and week, else
    the metric's overall median), ``zero``, or ``drop``."""
    if policies is None:
        policies = {"Product_GMS": "median", "Fill_Rate_Sourceable": "median", "ASP": "median", "SoROOS": "drop"}
    f = facts.filter(F.col("asin").isNotNull()).select(*KEY, "value")
    by_median = F.col("metric").isin([m for m, p in policies.items() if p == "median"])
    if default == "median":
        by_median = ~F.col("metric").isin([m for m, p in policies.items() if p != "median"])
    known = f.where(by_median)
    wk = group_quantiles(known, ["metric", "week_start"], "value", (0.5,)).select("metric", "week_start", F.col("q")[0].alias("m_week"))
    allm = group_quantiles(known, ["metric"], "value", (0.5,)).select("metric", F.col("q")[0].alias("m_all"))
    j = f.join(F.broadcast(wk), ["metric", "week_start"], "left").join(F.broadcast(allm), "metric", "left")
    pol = F.lit(default)
    for m, p in policies.items():
        pol = F.when(F.col("metric") == m, F.lit(p)).otherwise(pol)
    j = j.withColumn("policy", pol).filter(~((F.col("policy") == "drop") & F.col("value").isNull()))
    fill = (F.when(F.col("policy") == "median", F.coalesce(F.col("m_week"), F.col("m_all")))
            .when(F.col("policy") == "zero", F.lit(0.0)))
    filled = F.coalesce(F.col("value"), fill)
    return j.select(*KEY, filled.alias("value_filled"), (F.col("value").isNull() & filled.isNotNull()).alias("imputed"))


def derived_metrics(facts: DataFrame, revenue: Sequence[str] = ("Product_GMS", "Net_Ordered_GMS"),
                    units: Sequence[str] = ("Net_Shipped_Units", "Net_Ordered_Units"),
                    cogs: Sequence[str] = ("PCOGS",)) -> DataFrame:
    """ASP, CPPU, CP, CM and Net_PPM per vendor, ASIN and week from the first operand
    metric present anywhere in the table; observed facts win over derived ones.
    Which candidates are present is one small aggregate joined as a broadcast."""
    f = facts.filter(F.col("asin").isNotNull())
    cands = list(revenue) + list(units) + list(cogs)
    present = f.filter(F.col("metric").isin(cands)).agg(
        *[F.max((F.col("metric") == c).cast("int")).alias(f"has_{i}") for i, c in enumerate(cands)])

    def pick(names: Sequence[str], offset: int) -> Column:
        out = F.lit(None).cast("string")
        for i in reversed(range(len(names))):
            out = F.when(F.col(f"has_{offset + i}") == 1, F.lit(names[i])).otherwise(out)
        return out

    chosen = present.select(pick(revenue, 0).alias("rev_m"), pick(units, len(revenue)).alias("unit_m"),
                            pick(cogs, len(revenue) + len(units)).alias("cogs_m"))
    g = f.crossJoin(F.broadcast(chosen)).groupBy("vendor_code", "asin", "week_start").agg(
        F.first(F.when(F.col("metric") == F.col("rev_m"), F.col("value")), ignorenulls=True).alias("rev"),
        F.first(F.when(F.col("metric") == F.col("unit_m"), F.col("value")), ignorenulls=True).alias("units"),
        F.first(F.when(F.col("metric") == F.col("cogs_m"), F.col("value")), ignorenulls=True).alias("cogs"))
    cp = F.col("rev") - F.col("cogs")
    rows = F.array(
        F.struct(F.lit("ASP").alias("metric"), safe_div(F.col("rev"), F.col("units")).alias("value")),
        F.struct(F.lit("CPPU").alias("metric"), safe_div(F.col("cogs"), F.col("units")).alias("value")),
        F.struct(F.lit("CP").alias("metric"), cp.alias("value")),
        F.struct(F.lit("CM").alias("metric"), safe_div(cp, F.col("rev")).alias("value")),
        F.struct(F.lit("Net_PPM").alias("metric"), safe_div(cp, F.col("rev")).alias("value")))
    d = g.select("vendor_code", "asin", "week_start", F.inline(rows))
    observed = f.select("vendor_code", "asin", "week_start", "metric")
    d = d.join(observed, ["vendor_code", "asin", "week_start", "metric"], "left_anti")
    return d.select("vendor_code", "asin", "week_start", "metric", "value")


def run_statistics(facts: DataFrame) -> DataFrame:
    """Per metric: value range, entity counts and history span."""
    return facts.groupBy("metric").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count_distinct("vendor_code").alias("vendors"), F.count_distinct("asin").alias("asins"),
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.count_distinct("week_start").alias("weeks"))
