"""Robust rolling scores (model C): week order, rolling features, signal quality,
dynamic weights, rolling standardisation, coverage, penalties, reliability,
scoreboard, integrity gate and contribution matrix.

Series windows are partitioned by (entity, metric), which bounds a partition by the
number of weeks. The rolling pool of a target week spans all entities, so distinct
values are counted, copied to the N target weeks they belong to and ranked there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.values import clip_nonnull, inverse_normal_cdf, safe_div
from weeklens.operators.stats import percentile_score, value_ranks

SERIES = ["entity_id", "metric"]


@dataclass(frozen=True)
class MetricSetting:
    metric: str
    base_weight: float
    clip: tuple[float, float] = (0.01, 0.99)
    transform: str = "none"  # none | log1p | logit
    method: str = "robust_z"  # robust_z | percentile
    lower_is_better: bool = False
    impute: str = "none"  # none | median


@dataclass(frozen=True)
class RobustConfig:
    metrics: tuple[MetricSetting, ...] = (
        MetricSetting("Product_GMS", 0.4, (0.01, 0.99), "log1p", "robust_z", False, "median"),
        MetricSetting("Fill_Rate_Sourceable", 0.3, (0.01, 0.99), "logit", "percentile"),
        MetricSetting("SoROOS", 0.2, (0.02, 0.98), "none", "percentile", True),
        MetricSetting("ASP", 0.1, (0.01, 0.99), "none", "robust_z"),
    )
    rolling_weeks: int = 8
    feature_window: int = 8
    min_multiplier: float = 0.5
    max_multiplier: float = 1.25
    iqr_floor: float = 1e-6
    # (name, Spark SQL predicate over metric, std_value, coverage, points)
    penalty_rules: tuple[tuple[str, str, float], ...] = (
        ("low-registration-rate", "metric = 'RegRate%' AND std_value < -1.0", -30.0),
        ("chronic-oos", "metric = 'SoROOS' AND std_value > 1.5 AND coverage < 0.9", -25.0),
    )
    cap_low: float = -200.0
    cap_high: float = 1000.0

    @property
    def metric_names(self) -> list[str]:
        return [m.metric for m in self.metrics]

    def validate(self) -> None:
        """Reject weights below 0, an empty or zero weight sum, and clip bounds that are
        not 0 <= low < high <= 1."""
        if not self.metrics:
            raise ValueError("robust scoring needs at least one metric")
        if any(m.base_weight < 0 for m in self.metrics) or sum(m.base_weight for m in self.metrics) <= 0:
            raise ValueError("metric weights must be non-negative with a positive sum")
        for m in self.metrics:
            lo, hi = m.clip
            if not (0 <= lo < hi <= 1):
                raise ValueError(f"clip bounds of {m.metric} must satisfy 0 <= low < high <= 1")
        if self.rolling_weeks < 1:
            raise ValueError("rolling_weeks must be positive")


DEFAULT = RobustConfig()


def _setting_map(cfg: RobustConfig, attr: str) -> Column:
    items = []
    for m in cfg.metrics:
        items += [F.lit(m.metric), F.lit(getattr(m, attr))]
    return F.create_map(*items)


def _base_weight(cfg: RobustConfig) -> Column:
    return _setting_map(cfg, "base_weight")[F.col("metric")]


def week_order_table(df: DataFrame, col: str) -> DataFrame:
    """1-based order of each distinct non-null value of ``col`` (a week key). The
    table is calendar-sized, so the ordering window is small."""
    d = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return d.withColumn("week_order", F.row_number().over(Window.orderBy(col)).cast("int"))


def scoring_input(facts: DataFrame) -> DataFrame:
    """Facts ready for robust scoring: entity id, week order by week label over the
    whole table, rows with a null key or value dropped."""
    order = week_order_table(facts, "week_label")
    f = facts.filter(F.col("vendor_code").isNotNull() & F.col("metric").isNotNull()
                     & F.col("week_label").isNotNull() & F.col("value").isNotNull())
    f = f.join(F.broadcast(order), "week_label", "inner")
    eid = F.when(F.col("asin").isNotNull(), F.concat_ws("_", "vendor_code", "asin")).otherwise(F.col("vendor_code"))
    return f.select(eid.alias("entity_id"), "vendor_code", "asin", "metric", "week_label",
                    "week_order", "value")


def robust_input(facts: DataFrame, cfg: RobustConfig = DEFAULT) -> DataFrame:
    """ASIN facts of the configured metrics with a value; week order by week start
    among these rows."""
    f = facts.filter(F.col("asin").isNotNull() & F.col("value").isNotNull()
                     & F.col("metric").isin(cfg.metric_names))
    order = week_order_table(f, "week_start")
    f = f.join(F.broadcast(order), "week_start", "inner")
    return f.select(F.concat_ws("_", "vendor_code", "asin").alias("entity_id"), "vendor_code", "metric",
                    "week_order", "value")


def rolling_features(inp: DataFrame, window: int = 8) -> DataFrame:
    """Per series row over the current and previous ``window - 1`` rows, given at
    least ``max(2, window // 2)`` values: sample deviation, least-squares slope on row
    position and |slope| / deviation."""
    s = Window.partitionBy(*SERIES).orderBy("week_order")
    frame = s.rowsBetween(1 - window, 0)
    need = max(2, window // 2)
    r = inp.withColumn("pos", F.row_number().over(s).cast("double"))
    n = F.count("value").over(frame)
    vol = F.stddev_samp("value").over(frame)
    slope = F.regr_slope("value", "pos").over(frame)
    r = r.select(*SERIES, "week_order", n.alias("n"), vol.alias("v"), slope.alias("b"))
    ok = F.col("n") >= need
    vol_c = F.when(ok, F.col("v"))
    slope_c = F.when(ok, F.col("b"))
    trend = F.when(ok & (F.col("v") != 0), F.abs(F.col("b")) / F.col("v"))
    return r.select(*SERIES, "week_order", vol_c.alias("volatility"), slope_c.alias("slope"),
                    trend.alias("trend_strength"))


def signal_quality(inp: DataFrame, lookback: int = 8) -> DataFrame:
    """On each series' last row, over the last ``lookback`` week slots up to it
    (absent weeks are empty slots): completeness, slots since the last value,
    sample variance and |slope| / deviation. Other rows get nulls."""
    s = Window.partitionBy(*SERIES).orderBy("week_order")
    frame = s.rangeBetween(1 - lookback, 0)
    whole = Window.partitionBy(*SERIES)
    w = F.col("week_order")
    r = inp.select(
        *SERIES, "week_order",
        F.count("value").over(frame).alias("n"),
        F.max(F.when(F.col("value").isNotNull(), w)).over(frame).alias("last_valued"),
        F.var_samp("value").over(frame).alias("var"),
        F.stddev_samp("value").over(frame).alias("sd"),
        F.regr_slope("value", F.col("week_order").cast("double")).over(frame).alias("b"),
        F.max(w).over(whole).alias("last_week"),
    )
    last = w == F.col("last_week")
    slots = F.least(F.lit(lookback), w)
    trend = F.when(F.col("sd") != 0, F.abs(F.col("b")) / F.col("sd"))
    return r.select(
        *SERIES, "week_order",
        F.when(last, F.col("n") / slots).cast("double").alias("completeness"),
        F.when(last, (w - F.col("last_valued")).cast("double")).alias("recency_weeks"),
        F.when(last, F.col("var")).alias("variance"),
        F.when(last, trend).alias("trend_quality"),
    )


def dynamic_weights(quality: DataFrame, cfg: RobustConfig = DEFAULT) -> DataFrame:
    """Base weight scaled by ``min + (max - min) x cbrt(c x r x t)`` from
    completeness, recency and trend quality (defaults 0.75, 0.75 and trend 1.0)."""
    n = float(cfg.rolling_weeks)
    c = F.coalesce(F.col("completeness"), F.lit(0.75))
    r = F.coalesce(1.0 / (1.0 + F.col("recency_weeks") / n), F.lit(0.75))
    t = F.least(F.coalesce(F.col("trend_quality"), F.lit(1.0)), F.lit(2.0)) / 2.0
    mult = cfg.min_multiplier + (cfg.max_multiplier - cfg.min_multiplier) * F.cbrt(c * r * t)
    base = _base_weight(cfg)
    return quality.select(*SERIES, "week_order", base.alias("base_weight"), mult.alias("multiplier"),
                          (base * mult).alias("weight"))


#: Where each transform stops telling values apart.
_LIMITS = {"log1p": (0.0, float("inf")), "logit": (1e-5, 1.0 - 1e-5)}


def _transform(x: Column, kind: str) -> Column:
    if kind == "log1p":
        return F.log1p(F.greatest(x, F.lit(0.0)))
    if kind == "logit":
        p = F.least(F.greatest(x, F.lit(_LIMITS[kind][0])), F.lit(_LIMITS[kind][1]))
        return F.log(p / (1.0 - p))
    return x


def _at(prob: float, change=lambda x: x) -> Column:
    """The quantile ``prob`` of a pool after ``change``, which keeps the order of values.

    Interpolates between the changed values at the two nearest ranks."""
    place = F.lit(prob) * (F.col("total") - 1)
    value = lambda rank: F.max(F.when((F.col("less") <= rank) & (rank < F.col("less") + F.col("n")), F.col("value")))
    low, high = change(value(F.floor(place))), change(value(F.ceil(place)))
    return low + (high - low) * F.max(place - F.floor(place))


def rolling_standardize(inp: DataFrame, cfg: RobustConfig = DEFAULT) -> DataFrame:
    """Standardise each value against all entities of its metric in the trailing
    ``rolling_weeks`` weeks: clip at the pool's quantiles, transform, negate where lower is
    better, then robust z or inverse-normal percentile.

    Clipping and transforms keep the order of values. Each distinct value of a pool is
    therefore counted and ranked once, as it is; bounds, medians and ranks of transformed
    values all follow from that, without sorting them again."""
    weeks = inp.agg(F.max("week_order")).first()[0] or 0
    counts = inp.where(F.col("value").isNotNull()).groupBy("metric", "week_order", "value").agg(F.count(F.lit(1)).alias("c"))
    pool = counts.withColumn("week_order", F.explode(F.sequence(
        F.col("week_order"), F.least(F.col("week_order") + cfg.rolling_weeks - 1, F.lit(weeks)))))
    ranks = value_ranks(pool, ["metric", "week_order"], "value", "c").checkpoint()
    out = []
    for m in cfg.metrics:
        own, rows = ranks.where(F.col("metric") == m.metric), inp.where(F.col("metric") == m.metric)
        sign = -1.0 if m.lower_is_better else 1.0
        # one row a week: the calendar bounds what is broadcast
        bounds = own.groupBy("week_order").agg(*[_at(p).alias(c) for p, c in zip(m.clip, ("lo", "hi"), strict=True)])
        clipped = clip_nonnull(F.col("value"), F.col("lo"), F.col("hi"))
        if m.method == "percentile":
            least, most = _LIMITS.get(m.transform, (float("-inf"), float("inf")))
            low, high = F.greatest("lo", F.lit(least)), F.least("hi", F.lit(most))
            below, above = F.max(F.when(F.col("value") <= low, F.col("less") + F.col("n"))), F.min(F.when(F.col("value") >= high, F.col("less")))
            ends = own.join(F.broadcast(bounds), "week_order").groupBy("week_order").agg(
                F.max("total").alias("total"), F.max(low).alias("low"), F.max(high).alias("high"), below.alias("below"), above.alias("above"))
            total = F.col("total")
            average = (F.when(F.col("low") >= F.col("high"), (total + 1) / 2.0)
                       .when(F.col("value") <= F.col("low"), (F.col("below") + 1) / 2.0)
                       .when(F.col("value") >= F.col("high"), (F.col("above") + total + 1) / 2.0)
                       .otherwise(F.col("less") + (F.col("n") + 1) / 2.0))
            if m.lower_is_better:
                average = total + 1 - average
            scored = rows.join(own.select("week_order", "value", "less", "n"), ["week_order", "value"], "left").join(
                F.broadcast(ends), "week_order", "left").withColumn("p", percentile_score(average, total))
            score = F.when(F.col("value").isNotNull(), inverse_normal_cdf(F.col("p")))
        else:
            change = lambda v, kind=m.transform: _transform(clip_nonnull(v, F.max("lo"), F.max("hi")), kind)
            spread = own.join(F.broadcast(bounds), "week_order").groupBy("week_order").agg(
                F.max("lo").alias("lo"), F.max("hi").alias("hi"), *[_at(p, change).alias(c) for p, c in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3"))])
            scored = rows.join(F.broadcast(spread), "week_order", "left")
            score = sign * (_transform(clipped, m.transform) - F.col("q2")) / F.greatest(F.col("q3") - F.col("q1"), F.lit(cfg.iqr_floor))
        out.append(scored.select(*SERIES, "week_order", F.col("value").alias("raw_value"), score.alias("std_value")))
    return reduce(DataFrame.unionByName, out)


def rolling_coverage(std: DataFrame, weeks: int = 8) -> DataFrame:
    """Share of the series' present rows with a standardised value over the trailing
    ``weeks`` week orders; absent weeks do not count."""
    frame = Window.partitionBy(*SERIES).orderBy("week_order").rangeBetween(1 - weeks, 0)
    cov = F.count("std_value").over(frame) / F.count(F.lit(1)).over(frame)
    return std.select(*SERIES, "week_order", cov.cast("double").alias("coverage"))


def contribution_matrix(std: DataFrame, weights: DataFrame, cfg: RobustConfig = DEFAULT) -> DataFrame:
    """Per metric row: weights, contribution (weight x standardised score, missing as
    0), the entity-week composite and the contribution's percent share of it."""
    w = weights.select(*SERIES, "week_order", "base_weight", "multiplier")
    j = std.join(w, SERIES + ["week_order"], "left")
    # a series week without a weight row takes the series' latest earlier weight
    prior = Window.partitionBy(*SERIES).orderBy("week_order").rowsBetween(Window.unboundedPreceding, 0)
    base = F.coalesce(F.last("base_weight", ignorenulls=True).over(prior), _base_weight(cfg))
    mult = F.coalesce(F.last("multiplier", ignorenulls=True).over(prior), F.lit(1.0))
    j = j.select(*SERIES, "week_order", "std_value", base.alias("base_weight"), mult.alias("multiplier"))
    j = j.withColumn("weight", F.col("base_weight") * F.col("multiplier"))
    j = j.withColumn("contribution", F.col("weight") * F.coalesce(F.col("std_value"), F.lit(0.0)))
    comp = F.sum("contribution").over(Window.partitionBy("entity_id", "week_order"))
    j = j.withColumn("composite", comp)
    pct = F.when(F.col("composite") == 0, F.lit(0.0)).otherwise(100.0 * F.col("contribution") / F.col("composite"))
    return j.select(*SERIES, "week_order", "std_value", "base_weight", "multiplier", "weight",
                    "contribution", "composite", pct.alias("pct_contrib"))


def contribution_wide(matrix: DataFrame, cfg: RobustConfig = DEFAULT) -> DataFrame:
    """The matrix pivoted to one row per entity-week with per-metric columns."""
    g = matrix.groupBy("entity_id", "week_order").pivot("metric", cfg.metric_names).agg(
        F.first("std_value").alias("std"), F.first("contribution").alias("contrib"),
        F.first("weight").alias("weight"), F.first("multiplier").alias("weightmul"),
        F.first("base_weight").alias("base_weight"), F.first("pct_contrib").alias("pct_contrib"))
    renames = {f"{m}_{s}": f"{s}_{m}" for m in cfg.metric_names
               for s in ("std", "contrib", "weight", "weightmul", "base_weight", "pct_contrib")}
    return g.withColumnsRenamed({k: v for k, v in renames.items() if k in g.columns})


def penalties(std: DataFrame, coverage: DataFrame, weights: DataFrame, vendors: DataFrame,
              cfg: RobustConfig = DEFAULT) -> DataFrame:
    """Rule hits per metric row summed per entity-week with a JSON breakdown (ordered by
    rule); final score = composite + penalty clipped to the caps. Rules are Spark SQL
    predicates; a null test is no hit."""
    j = std.join(coverage, SERIES + ["week_order"], "left").join(
        weights.select(*SERIES, "week_order", "weight"), SERIES + ["week_order"], "left")
    hits = []
    for name, pred, pts in cfg.penalty_rules:
        hit = F.coalesce(F.expr(pred), F.lit(False))
        hits.append(F.when(hit, F.struct(F.lit(name).alias("rule"), F.lit(float(pts)).alias("penalty"))))
    arr = F.filter(F.array(*hits), lambda h: h.isNotNull()) if hits else F.array()
    j = j.withColumn("row_hits", arr)
    g = j.groupBy("entity_id", "week_order").agg(
        F.sum(F.col("weight") * F.coalesce(F.col("std_value"), F.lit(0.0))).alias("score_composite"),
        F.array_sort(F.flatten(F.collect_list("row_hits"))).alias("hit_list"),
    )
    pen = F.aggregate("hit_list", F.lit(0.0), lambda acc, h: acc + h["penalty"])
    g = g.withColumn("penalty", pen)
    g = g.withColumn("hits", F.to_json(F.col("hit_list")))
    final = F.least(F.greatest(F.col("score_composite") + F.col("penalty"), F.lit(cfg.cap_low)), F.lit(cfg.cap_high))
    g = g.join(vendors, "entity_id", "left")
    return g.select("entity_id", "vendor_code", "week_order", "score_composite", "penalty", "hits",
                    final.alias("final_score"))


def score_reliability(std: DataFrame, coverage: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted coverage (each series' latest weight) over one plus the variance of the
    standardised scores across the entity-week's metrics."""
    latest = weights.groupBy(*SERIES).agg(F.max_by("weight", "week_order").alias("w"))
    j = std.join(coverage, SERIES + ["week_order"], "left").join(latest, SERIES, "left")
    g = j.groupBy("entity_id", "week_order").agg(
        safe_div(F.sum(F.col("w") * F.col("coverage")), F.sum(F.when(F.col("coverage").isNotNull(), F.col("w"))))
        .alias("weighted_coverage"),
        F.coalesce(F.var_samp("std_value"), F.lit(0.0)).alias("spread"),
    )
    return g.select("entity_id", "week_order", "weighted_coverage", "spread",
                    (F.least(F.col("weighted_coverage"), F.lit(1.0)) / (1.0 + F.col("spread"))).alias("reliability"))


def vendor_scoreboard(pen: DataFrame) -> DataFrame:
    """Per vendor and week: mean final and composite score, total penalty, entity
    count and rank by mean final score (ties share the lowest rank, with gaps)."""
    g = pen.groupBy("vendor_code", "week_order").agg(
        F.avg("final_score").alias("mean_final"), F.avg("score_composite").alias("mean_composite"),
        F.sum("penalty").alias("total_penalty"), F.count(F.lit(1)).alias("entities"))
    rk = F.rank().over(Window.partitionBy("week_order").orderBy(F.col("mean_final").desc()))
    return g.withColumn("rank", rk.cast("int"))


def latest_scores(board: DataFrame) -> DataFrame:
    """Each vendor's scoreboard row of its latest week."""
    g = board.groupBy("vendor_code").agg(
        F.max_by(F.struct("week_order", "mean_final", "rank"), "week_order").alias("r"))
    return g.select("vendor_code", "r.week_order", "r.mean_final", "r.rank")


def score_integrity(std: DataFrame, weights: DataFrame, quality: DataFrame, features: DataFrame,
                    matrix: DataFrame) -> DataFrame:
    """Rows breaking each published invariant of the robust scores."""
    key = SERIES + ["week_order"]
    j = (std.join(weights, key, "left").join(quality, key, "left").join(features, key, "left")
         .join(matrix.select(*key, "contribution"), key, "left"))
    checks = {
        "null_key": F.col("entity_id").isNull() | F.col("metric").isNull() | F.col("week_order").isNull(),
        "contribution": F.abs(F.col("weight") * F.col("std_value") - F.col("contribution")) > 1e-6,
        "completeness_range": (F.col("completeness") < 0) | (F.col("completeness") > 1),
        "negative_recency": F.col("recency_weeks") < 0,
        "negative_weight": F.col("weight") < 0,
        "trend_strength": F.abs(safe_div(F.abs(F.col("slope")), F.col("volatility")) - F.col("trend_strength")) > 1e-4,
    }
    agg = j.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', {n}" for n in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) as (check, violations)")
