"""Recent-weeks scoring (model B) and last-four-week features.

L4W are the four greatest distinct ``week_start`` values of the whole fact table and
P4W the four before them. The distinct weeks are a calendar-sized set (one row per
week), so selecting them is cheap and they join back as a broadcast.
Per-metric percentiles are grouped aggregates over (level, metric) joined back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.values import clip_nonnull, round_half_even, safe_div
from weeklens.operators.levels import ENTITY, by_level, nsjoin, valued
from weeklens.operators.stats import group_quantiles


@dataclass(frozen=True)
class ZeroRule:
    metric: str
    signal: float
    forbid_all_zero: bool
    zero_as_missing: bool


@dataclass(frozen=True)
class WeeklyConfig:
    """Model B parameters."""

    zero_rules: tuple[ZeroRule, ...] = (
        ZeroRule("Product_GMS", 10, True, True),
        ZeroRule("Net_Ordered_Units", 5, True, True),
        ZeroRule("GV", 5, True, True),
        ZeroRule("SoROOS", 0, False, False),
        ZeroRule("Fill_Rate_Sourceable", 0, False, False),
        ZeroRule("Net_PPM", 0, False, False),
        ZeroRule("CPPU", 0, False, False),
    )
    clip: tuple[float, float] = (0.02, 0.98)
    dimensions: tuple[tuple[str, float, tuple[str, ...]], ...] = (
        ("sales", 0.3, ("Product_GMS", "Net_Ordered_Units")),
        ("margin", 0.3, ("Net_PPM", "PPM", "CP", "CPPU")),
        ("availability", 0.2, ("SoROOS", "Fill_Rate_Sourceable", "Vendor_Confirmation_Rate_Sourceable")),
        ("traffic", 0.2, ("GV", "Net_Ordered_Units")),
    )
    reliability_metrics: tuple[str, ...] = ("Product_GMS", "Net_PPM", "SoROOS")
    min_weeks: int = 8
    low_missing: float = 0.4
    medium_missing: float = 0.2
    scale: float = 1000.0
    window_weeks: int = 4


DEFAULT = WeeklyConfig()


def recent_weeks(facts: DataFrame, n: int = 4) -> DataFrame:
    """``week_start`` and ``period`` ('L4W' or 'P4W') of the 2n latest distinct weeks."""
    weeks = facts.select("week_start").filter(F.col("week_start").isNotNull()).distinct()
    ranked = weeks.withColumn("r", F.row_number().over(Window.orderBy(F.col("week_start").desc())))
    return ranked.filter(F.col("r") <= 2 * n).select(
        "week_start", F.when(F.col("r") <= n, F.lit("L4W")).otherwise(F.lit("P4W")).alias("period"))


def weekly_pivot(facts: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """Long cells of the recent-weeks pivot: mean value per level, entity, L4W week
    and metric (cells without any value are absent)."""
    weeks = recent_weeks(facts, cfg.window_weeks).filter(F.col("period") == "L4W").select("week_start")
    f = by_level(valued(facts)).join(F.broadcast(weeks), "week_start", "left_semi")
    return f.groupBy(*ENTITY, "week_start", "metric").agg(F.avg("value").alias("value"))


def _rules_df(spark, cfg: WeeklyConfig) -> DataFrame:
    rows = [(r.metric, float(r.signal), r.forbid_all_zero, r.zero_as_missing) for r in cfg.zero_rules]
    return spark.createDataFrame(rows, "metric string, signal double, forbid_all_zero boolean, "
                                       "zero_as_missing boolean")


def zero_behavior(cells: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """Zero and non-zero cell counts and absolute sums of ruled series, and whether a
    series is excluded (all zero where forbidden, or a signal below its threshold)."""
    rules = _rules_df(cells.sparkSession, cfg)
    c = cells.join(F.broadcast(rules), "metric", "inner")
    g = c.groupBy(*ENTITY, "metric").agg(
        F.count_if(F.col("value") == 0).alias("zeros"),
        F.count_if(~(F.col("value") == 0) | F.col("value").isNull()).alias("nonzeros"),
        F.sum(F.abs("value")).alias("abs_sum"),
        F.first("signal").alias("signal"),
        F.first("forbid_all_zero").alias("forbid"),
    )
    excluded = (F.col("forbid") & (F.col("nonzeros") == 0)) | (F.coalesce(F.col("abs_sum"), F.lit(0.0)) < F.col("signal"))
    return g.select(*ENTITY, "metric", F.col("zeros").cast("long"), F.col("nonzeros").cast("long"),
                    "abs_sum", excluded.alias("excluded"))


def winsorized_minmax(cells: DataFrame, registry: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """Per level and metric: zero-as-missing, clip to the 2nd/98th percentiles, min-max
    to [0, 1] (a constant metric gives 0), flip metrics whose direction is 'down'."""
    zero_missing = [r.metric for r in cfg.zero_rules if r.zero_as_missing]
    c = cells.withColumn("v", F.when(F.col("metric").isin(zero_missing) & (F.col("value") == 0), None)
                         .otherwise(F.col("value")))
    lo_q, hi_q = cfg.clip
    bounds = group_quantiles(c, ["level", "metric"], "v", (lo_q, hi_q))
    c = c.join(F.broadcast(bounds), ["level", "metric"], "left")
    c = c.withColumn("clipped", clip_nonnull(F.col("v"), F.col("q")[0], F.col("q")[1]))
    mm = c.groupBy("level", "metric").agg(F.min("clipped").alias("mn"), F.max("clipped").alias("mx"))
    down = registry.select(F.col("metric_name").alias("metric"),
                           (F.lower(F.col("direction")) == "down").alias("down")).distinct()
    c = c.join(F.broadcast(mm), ["level", "metric"], "left").join(F.broadcast(down), "metric", "left")
    score = F.when(F.col("mx") == F.col("mn"), F.lit(0.0)).otherwise(
        (F.col("clipped") - F.col("mn")) / (F.col("mx") - F.col("mn")))
    score = F.when(F.coalesce(F.col("down"), F.lit(False)), 1.0 - score).otherwise(score)
    score = F.when(F.col("clipped").isNotNull(), score)
    return c.select(*ENTITY, "week_start", "metric", score.alias("score"))


def dimension_scores(scores: DataFrame, zero: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """Four dimension scores (sum of their metrics' scores over the configured metric
    count, missing as 0) and the composite (1000 x weighted sum), per entity-week.
    Scores of excluded series are nulled first."""
    ex = zero.filter("excluded").select(*ENTITY, "metric", F.lit(True).alias("ex"))
    s = nsjoin(scores, ex, ENTITY + ["metric"], "left")
    s = s.withColumn("s", F.when(F.col("ex").isNull(), F.col("score")))
    aggs = []
    for name, _, metrics in cfg.dimensions:
        total = F.lit(0.0)
        for m in metrics:
            total = total + F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("s"))), F.lit(0.0))
        aggs.append((total / len(metrics)).alias(f"{name}_score"))
    g = s.groupBy(*ENTITY, "week_start").agg(*aggs)
    comp = F.lit(0.0)
    for name, w, _ in cfg.dimensions:
        comp = comp + F.lit(w) * F.col(f"{name}_score")
    return g.withColumn("composite_score", comp * cfg.scale)


def reliability_flags(facts: DataFrame, cells: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """History length in weeks, the missing share of key metrics over the entity's
    recent weeks, and the resulting reliability class."""
    f = by_level(valued(facts))
    hist = f.groupBy(*ENTITY).agg(F.count_distinct("week_start").alias("weeks"))
    key = list(cfg.reliability_metrics)
    rec = cells.groupBy(*ENTITY).agg(
        F.count_distinct("week_start").alias("nweeks"),
        F.count_if(F.col("metric").isin(key) & F.col("value").isNotNull()).alias("filled"),
    )
    j = nsjoin(hist, rec, ENTITY, "left")
    slots = F.col("nweeks") * len(key)
    missing = F.when(slots > 0, 1.0 - F.col("filled") / slots)
    rel = (F.when((F.col("weeks") < cfg.min_weeks) | (missing > cfg.low_missing), F.lit("low"))
           .when(missing > cfg.medium_missing, F.lit("medium")).otherwise(F.lit("high")))
    return j.select(*ENTITY, F.col("weeks").cast("long"), missing.alias("missing_rate"), rel.alias("reliability"))


def weekly_dimension_scorecard(facts: DataFrame, registry: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """Dimension scores, composite and reliability per level, entity and recent week."""
    cells = weekly_pivot(facts, cfg)
    zero = zero_behavior(cells, cfg)
    dims = dimension_scores(winsorized_minmax(cells, registry, cfg), zero, cfg)
    rel = reliability_flags(facts, cells, cfg).select(*ENTITY, "reliability")
    return nsjoin(dims, rel, ENTITY, "left").select(
        *ENTITY, "week_start", "sales_score", "margin_score", "availability_score", "traffic_score",
        "composite_score", "reliability")


def score_changes(scorecard: DataFrame, cfg: WeeklyConfig = DEFAULT) -> DataFrame:
    """Change of each entity's composite since its previous scored week, split into the
    parts of its dimensions; ``driver`` names the largest part, null when nothing moved."""
    before = Window.partitionBy(*ENTITY).orderBy("week_start")
    names = [name for name, _, _ in cfg.dimensions]

    def moved(c: str):
        return F.col(c) - F.lag(c).over(before)

    s = scorecard.select(
        *ENTITY, "week_start", F.lag("week_start").over(before).alias("previous_week"),
        round_half_even(moved("composite_score"), 6).alias("change"),
        *[round_half_even(cfg.scale * w * moved(f"{name}_score"), 6).alias(f"{name}_part")
          for name, w, _ in cfg.dimensions]).filter(F.col("previous_week").isNotNull())
    most = F.greatest(*[F.abs(f"{n}_part") for n in names])
    driver = F.coalesce(*[F.when((most > 0) & (F.abs(f"{n}_part") == most), F.lit(n)) for n in names])
    return s.withColumn("driver", driver)


def score_audit(scorecard: DataFrame) -> DataFrame:
    """Vendor and ASIN weekly scorecards stacked with their entity level."""
    vendor = scorecard.filter(F.col("level") == "vendor")
    asin = scorecard.filter(F.col("level") == "asin")
    out = vendor.unionByName(asin, allowMissingColumns=True)
    return out.select(F.col("level").alias("entity_level"), "vendor_code", "asin", "week_start",
                      "composite_score")


# ---------------------------------------------------------------- L4W features

L4W_SUMS = [("Product_GMS", "product_gms"), ("Net_Ordered_Units", "net_ordered_units"), ("GV", "gv"),
            ("Deal_GMS", "deal_gms"), ("CP", "cp"), ("Customer_Returns", "customer_returns"),
            ("Total_Inventory_Units", "total_inventory_units")]
P4W_SUMS = [("Product_GMS", "product_gms"), ("Net_Ordered_Units", "net_ordered_units"), ("GV", "gv")]
L4W_MEANS = [("Net_PPM", "net_ppm"), ("PPM", "ppm"), ("CPPU", "cppu"), ("CM", "cm"),
             ("CCOGS_As_A_Percent_Of_Revenue", "ccogs"), ("ASP", "asp"),
             ("Fill_Rate_Sourceable", "fill_rate"),
             ("Vendor_Confirmation_Rate_Sourceable", "confirmation_rate"), ("SoROOS", "soroos")]
ON_HAND = "On_Hand_Inventory_Units_Sellable"

L4W_COLUMNS = [
    "product_gms_l4w", "product_gms_p4w", "net_ordered_units_l4w", "net_ordered_units_p4w", "gv_l4w",
    "gv_p4w", "deal_gms_l4w", "cp_l4w", "customer_returns_l4w", "total_inventory_units_l4w",
    "net_ppm_l4w", "ppm_l4w", "cppu_l4w", "cm_l4w", "ccogs_l4w", "asp_l4w", "fill_rate_l4w",
    "confirmation_rate_l4w", "soroos_l4w", "on_hand", "gms_share",
]


def l4w_raw(facts: DataFrame, n: int = 4) -> DataFrame:
    """Per ASIN entity with any valued fact: the L4W/P4W sums and L4W means, null
    where no fact exists, in one conditional aggregation."""
    weeks = recent_weeks(facts, n)
    f = valued(facts).filter(F.col("asin").isNotNull()).join(F.broadcast(weeks), "week_start", "left")
    m, v, period = F.col("metric"), F.col("value"), F.col("period")
    aggs = []
    for metric, name in L4W_SUMS:
        aggs.append(F.sum(F.when((m == metric) & (period == "L4W"), v)).alias(f"{name}_l4w"))
    for metric, name in P4W_SUMS:
        aggs.append(F.sum(F.when((m == metric) & (period == "P4W"), v)).alias(f"{name}_p4w"))
    for metric, name in L4W_MEANS:
        aggs.append(F.avg(F.when((m == metric) & (period == "L4W"), v)).alias(f"{name}_l4w"))
    aggs.append(F.max_by(v, F.when((m == ON_HAND) & (period == "L4W"), F.col("week_start"))).alias("on_hand"))
    return f.groupBy("vendor_code", "asin").agg(*aggs)


def _vendor_total(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy("vendor_code").agg(F.sum(col).alias("vendor_total"))


def l4w_aggregates(facts: DataFrame, n: int = 4) -> DataFrame:
    """Twenty L4W features per ASIN (nulls as 0) and its share of vendor L4W GMS."""
    raw = l4w_raw(facts, n)
    feats = [c for c in raw.columns if c not in ("vendor_code", "asin")]
    filled = raw.select("vendor_code", "asin", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in feats])
    tot = _vendor_total(filled, "product_gms_l4w")
    j = filled.join(tot, "vendor_code", "left")
    share = F.when(F.col("vendor_total") == 0, F.lit(0.0)).otherwise(F.col("product_gms_l4w") / F.col("vendor_total"))
    return j.select("vendor_code", "asin", *[F.col(c).cast("double") for c in L4W_COLUMNS[:-1]],
                    share.alias("gms_share"))


def growth_rate(new: F.Column, base: F.Column, cap: float = 5.0) -> F.Column:
    """Growth of ``new`` over ``base``; on a zero or null base 0 (no new value),
    ``new / 0.01 - 1`` (positive new value) or null; capped to [-cap, cap]."""
    zero_base = base.isNull() | (base == 0)
    g = (F.when(zero_base & (new.isNull() | (new == 0)), F.lit(0.0))
         .when(zero_base & (new > 0), new / 0.01 - 1.0)
         .when(zero_base, F.lit(None))
         .otherwise(new / base - 1.0))
    return clip_nonnull(g, F.lit(-cap), F.lit(cap))


def l4w_performance(facts: DataFrame, n: int = 4) -> DataFrame:
    """GMS and unit growth against P4W, conversion now and before, and vendor share."""
    raw = l4w_raw(facts, n)
    tot = _vendor_total(raw, "product_gms_l4w")
    j = raw.join(tot, "vendor_code", "left")
    conv = safe_div(F.col("net_ordered_units_l4w"), F.col("gv_l4w"))
    conv_prev = safe_div(F.col("net_ordered_units_p4w"), F.col("gv_p4w"))
    return j.select(
        "vendor_code", "asin",
        growth_rate(F.col("product_gms_l4w"), F.col("product_gms_p4w")).alias("gms_growth"),
        growth_rate(F.col("net_ordered_units_l4w"), F.col("net_ordered_units_p4w")).alias("units_growth"),
        conv.alias("conversion"), conv_prev.alias("conversion_prev"),
        (conv - conv_prev).alias("conversion_change"),
        safe_div(F.col("product_gms_l4w"), F.col("vendor_total")).alias("vendor_share"),
    )


def enriched_scores(dims: DataFrame, perf: DataFrame, cells: DataFrame) -> DataFrame:
    """ASIN weekly scores with growth KPIs and unprofitable / availability-risk flags."""
    d = dims.filter(F.col("level") == "asin")
    kp = cells.filter((F.col("level") == "asin") & F.col("metric").isin("Net_PPM", "CPPU")).groupBy(
        "vendor_code", "asin", "week_start").agg(
        F.first(F.when(F.col("metric") == "Net_PPM", F.col("value")), ignorenulls=True).alias("net_ppm"),
        F.first(F.when(F.col("metric") == "CPPU", F.col("value")), ignorenulls=True).alias("cppu"))
    j = (d.join(perf.select("vendor_code", "asin", "gms_growth", "units_growth"), ["vendor_code", "asin"], "left")
         .join(kp, ["vendor_code", "asin", "week_start"], "left"))
    unprof = F.coalesce(F.col("net_ppm") < 0, F.lit(False)) | F.coalesce(F.col("cppu") < 0, F.lit(False))
    return j.select("vendor_code", "asin", "week_start", "composite_score", "gms_growth", "units_growth",
                    "net_ppm", "cppu", unprof.alias("unprofitable"),
                    (F.col("availability_score") < 0.7).alias("availability_risk"))


def growth_segments(l4w: DataFrame) -> DataFrame:
    """Growth class of each ASIN from recent sales, units, growth and vendor share."""
    base = F.col("product_gms_p4w")
    growth = F.when(base == 0, F.lit(0.0)).otherwise(F.col("product_gms_l4w") / base - 1.0)
    g, share = F.col("growth"), F.col("gms_share")
    seg = (F.when((F.col("product_gms_l4w") < 1000) | (F.col("net_ordered_units_l4w") < 10), F.lit("Low_Data"))
           .when((g >= 0.20) & (share >= 0.03), F.lit("Breakout"))
           .when(g >= 0.20, F.lit("Emerging"))
           .when((g <= -0.05) & (share >= 0.03), F.lit("Squeezed"))
           .when(share >= 0.03, F.lit("Core"))
           .otherwise(F.lit("Sunset")))
    return l4w.withColumn("growth", growth).select("vendor_code", "asin", "growth", "gms_share",
                                                    seg.alias("segment"))


def _ratio0(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def growth_kpis(l4w: DataFrame) -> DataFrame:
    """Dashboard KPIs per ASIN; each ratio is 0 on a zero divisor."""
    c = F.col
    conv = _ratio0(c("net_ordered_units_l4w"), c("gv_l4w"))
    conv_prev = _ratio0(c("net_ordered_units_p4w"), c("gv_p4w"))
    avail = 0.4 * c("fill_rate_l4w") + 0.3 * c("confirmation_rate_l4w") - 0.3 * c("soroos_l4w")
    return l4w.select(
        "vendor_code", "asin",
        _ratio0(c("product_gms_l4w"), c("product_gms_p4w")).alias("r_gms"),
        _ratio0(c("net_ordered_units_l4w"), c("net_ordered_units_p4w")).alias("r_units"),
        _ratio0(c("gv_l4w"), c("gv_p4w")).alias("r_gv"),
        c("product_gms_p4w"), c("net_ordered_units_p4w"), c("gv_p4w"),
        _ratio0(c("deal_gms_l4w"), c("product_gms_l4w")).alias("deal_share"),
        conv.alias("conversion"), (conv - conv_prev).alias("conversion_change"),
        _ratio0(c("customer_returns_l4w"), c("product_gms_l4w")).alias("return_rate"),
        ((c("net_ppm_l4w") < 0) | (c("cppu_l4w") < 0)).alias("unprofitable"),
        avail.alias("availability"),
    ).select(
        "vendor_code", "asin",
        F.when(c("product_gms_p4w") == 0, 0.0).otherwise(c("r_gms") - 1.0).alias("gms_growth"),
        F.when(c("net_ordered_units_p4w") == 0, 0.0).otherwise(c("r_units") - 1.0).alias("units_growth"),
        F.when(c("gv_p4w") == 0, 0.0).otherwise(c("r_gv") - 1.0).alias("gv_growth"),
        "deal_share", "conversion", "conversion_change", "return_rate", "unprofitable", "availability",
        (c("availability") < 0).alias("stock_risk"),
    )
