"""Scoring jobs: all-history scorecard (model A), weekly dimension scorecard
(model B) with L4W features, and robust rolling scores (model C)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.operators import robust, scorecard, stats, weekly
from weeklens.operators.registry import alias_metrics as alias_op
from weeklens.operators.registry import bootstrap_registry as bootstrap_op
from weeklens.operators.registry import fuzzy_match_metrics as fuzzy_op
from weeklens.operators import ingest
from weeklens.plans.ingestion import facts_of
from weeklens.session import checkpoint_dir
from weeklens.sources.sinks import schema_fingerprint, write_partitioned, write_table
from weeklens.sources.tables import Exports

# ------------------------------------------------------------------ model A


def minmax_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Entity x metric scorecard over all history with composite and band."""
    return scorecard.minmax_scorecard(facts_of(spark, folder))


def metric_grid(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity and configured metric with its all-history mean."""
    return scorecard.metric_grid(facts_of(spark, folder))


def improvement_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up labels of weak scorecard metrics."""
    return scorecard.improvement_flags(minmax_scorecard(spark, folder))


def rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ranks of the scorecard overall, per metric, per category and by potential."""
    return scorecard.rankings(minmax_scorecard(spark, folder))


def top_bottom_entities(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Best and worst entities by composite."""
    return scorecard.top_bottom_entities(minmax_scorecard(spark, folder), n)


def contribution_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each metric in an entity's composite."""
    return scorecard.contribution_share(minmax_scorecard(spark, folder))


def write_scorecards(scores: DataFrame, out_dir: str) -> None:
    """Vendor and ASIN scorecards and the stacked audit with the entity level."""
    write_table(scores.filter(F.col("level") == "vendor"), f"{out_dir}/vendor_scorecard")
    write_table(scores.filter(F.col("level") == "asin"), f"{out_dir}/asin_scorecard")
    write_table(scores.withColumnRenamed("level", "entity_level"), f"{out_dir}/score_audit")

# ------------------------------------------------------------------ model B


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return Exports(spark, folder).registry


def weekly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean value per entity, recent week and metric."""
    return weekly.weekly_pivot(facts_of(spark, folder))


def zero_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Zero counts and exclusion of weak series over the recent weeks."""
    return weekly.zero_behavior(weekly_pivot(spark, folder))


def winsorized_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped, min-max normalised recent weekly metric scores."""
    return weekly.winsorized_minmax(weekly_pivot(spark, folder), _registry(spark, folder))


def dimension_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, margin, availability and traffic scores with the composite."""
    cells = weekly_pivot(spark, folder)
    return weekly.dimension_scores(weekly.winsorized_minmax(cells, _registry(spark, folder)),
                                   weekly.zero_behavior(cells))


def reliability_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability class of each entity's weekly score."""
    facts = facts_of(spark, folder)
    return weekly.reliability_flags(facts, weekly.weekly_pivot(facts))


def weekly_dimension_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and recent week: dimension scores, composite and reliability."""
    return weekly.weekly_dimension_scorecard(facts_of(spark, folder), _registry(spark, folder))


def score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which dimension moved each entity's composite since its previous scored week."""
    return weekly.score_changes(weekly_dimension_scorecard(spark, folder))


def score_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor and ASIN weekly scorecards stacked with the entity level."""
    return weekly.score_audit(weekly_dimension_scorecard(spark, folder))


def weekly_scorecards(facts: DataFrame, registry: DataFrame, out_dir: str) -> DataFrame:
    """Write the weekly scorecards of vendors and ASINs, the series left out of them and how
    zeros were treated; returns both scorecards as written."""
    spark = facts.sparkSession
    card = weekly.weekly_dimension_scorecard(facts, registry)
    zero = weekly.zero_behavior(weekly.weekly_pivot(facts))
    paths = [f"{out_dir}/{level}_weekly_scorecard" for level in ("vendor", "asin")]
    for level, path in zip(("vendor", "asin"), paths, strict=True):
        write_table(card.filter(F.col("level") == level), path)
    write_table(zero.filter("excluded"), f"{out_dir}/excluded_series")
    write_table(zero.groupBy("level", "metric").agg(
        F.count(F.lit(1)).alias("series"), F.count_if("excluded").alias("excluded"),
        F.sum("zeros").alias("zero_cells"), F.sum("nonzeros").alias("nonzero_cells")), f"{out_dir}/zero_summary")
    return spark.read.schema(card.schema).parquet(*paths)


def write_weekly_scorecards(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The weekly scorecards of a folder with all their outputs."""
    return weekly_scorecards(facts_of(spark, folder), _registry(spark, folder), out_dir)


def l4w_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty last-four-week features per ASIN with its vendor sales share."""
    return weekly.l4w_aggregates(facts_of(spark, folder))


def l4w_performance(spark: SparkSession, folder: str) -> DataFrame:
    """ASIN growth against the prior four weeks, conversion and vendor share."""
    return weekly.l4w_performance(facts_of(spark, folder))


def enriched_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly ASIN scores with growth KPIs and profitability / availability flags."""
    facts = facts_of(spark, folder)
    cells = weekly.weekly_pivot(facts)
    dims = weekly.dimension_scores(weekly.winsorized_minmax(cells, _registry(spark, folder)),
                                   weekly.zero_behavior(cells))
    return weekly.enriched_scores(dims, weekly.l4w_performance(facts), cells)


def growth_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Growth segment of each ASIN."""
    return weekly.growth_segments(l4w_aggregates(spark, folder))


def growth_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPIs per ASIN."""
    return weekly.growth_kpis(l4w_aggregates(spark, folder))

# ------------------------------------------------------------------ model C


class RobustRun:
    """The chained robust-scoring frames of one fact table, built once and shared."""

    def __init__(self, facts: DataFrame, cfg: robust.RobustConfig = robust.DEFAULT):
        cfg.validate()
        self.cfg = cfg
        self.inp = robust.robust_input(facts, cfg)
        self.features = robust.rolling_features(self.inp, cfg.feature_window)
        self.quality = robust.signal_quality(self.inp, cfg.rolling_weeks)
        self.weights = robust.dynamic_weights(self.quality, cfg)
        self.vendors = self.inp.select("entity_id", "vendor_code").distinct()

    @cached_property
    def std(self) -> DataFrame:
        """Standardised scores, checkpointed to the shared checkpoint folder on first
        use: penalties, coverage, reliability, the matrix and the integrity checks all
        read them, and the trailing-window quantiles behind them are the costliest
        part of the run, so they are computed once and their lineage is cut."""
        checkpoint_dir(self.inp.sparkSession)
        return robust.rolling_standardize(self.inp, self.cfg).checkpoint()

    @cached_property
    def coverage(self) -> DataFrame:
        return robust.rolling_coverage(self.std, self.cfg.rolling_weeks)

    def penalties(self) -> DataFrame:
        return robust.penalties(self.std, self.coverage, self.weights, self.vendors, self.cfg)

    def reliability(self) -> DataFrame:
        return robust.score_reliability(self.std, self.coverage, self.weights)

    def matrix(self) -> DataFrame:
        return robust.contribution_matrix(self.std, self.weights, self.cfg)

    def integrity(self) -> DataFrame:
        return robust.score_integrity(self.std, self.weights, self.quality, self.features, self.matrix())


def _run(spark: SparkSession, folder: str) -> RobustRun:
    return RobustRun(facts_of(spark, folder))


def scoring_input(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with entity id and week order, incomplete rows dropped."""
    return robust.scoring_input(facts_of(spark, folder))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling volatility and trend per series row."""
    return _run(spark, folder).features


def signal_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness, recency, variance and trend quality on each series' last row."""
    return _run(spark, folder).quality


def dynamic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Quality-adjusted metric weights."""
    return _run(spark, folder).weights


def rolling_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Values standardised against all entities of the trailing weeks."""
    return _run(spark, folder).std


def rolling_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scored rows in each series' trailing window."""
    return _run(spark, folder).coverage


def penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly entity composite with rule penalties and capped final score."""
    return _run(spark, folder).penalties()


def score_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability of each entity-week robust score."""
    return _run(spark, folder).reliability()


def vendor_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors ranked each week by mean final score."""
    return robust.vendor_scoreboard(penalties(spark, folder))


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's latest scoreboard row."""
    return robust.latest_scores(vendor_scoreboard(spark, folder))


def score_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the robust-score invariants."""
    return _run(spark, folder).integrity()


def contribution_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per-metric standardised scores, weights, contributions and shares."""
    return _run(spark, folder).matrix()


def write_contributions(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the contribution matrix, and a copy with columns for each metric."""
    run = _run(spark, folder)
    write_table(run.matrix(), f"{out_dir}/scores_long")
    matrix = spark.read.parquet(f"{out_dir}/scores_long")
    write_table(robust.contribution_wide(matrix, run.cfg), f"{out_dir}/scores_wide")
    return matrix


def robust_scores(run: RobustRun) -> DataFrame:
    """Published robust scores per entity and week with reliability and vendor rank."""
    pen = run.penalties()
    board = robust.vendor_scoreboard(pen).select("vendor_code", "week_order", F.col("rank").alias("vendor_rank"))
    rel = run.reliability().select("entity_id", "week_order", "reliability")
    out = pen.join(rel, ["entity_id", "week_order"], "left").join(board, ["vendor_code", "week_order"], "left")
    return out.select("entity_id", "vendor_code", "week_order", "score_composite", "penalty", "hits",
                      "final_score", "reliability", F.col("vendor_rank").cast("int"))


class IntegrityError(RuntimeError):
    """Robust scores broke a published invariant; nothing was released."""


def check_integrity(run: RobustRun) -> None:
    """Stop publishing when any invariant count is positive (one tiny aggregate)."""
    bad = [(r["check"], r["violations"]) for r in run.integrity().collect() if r["violations"]]
    if bad:
        raise IntegrityError("robust score invariants broken: " + ", ".join(f"{c}={n}" for c, n in bad))


def robust_vendor_scores(spark: SparkSession, folder: str, out_dir: str | None = None,
                         run_id: str = "run") -> DataFrame:
    """Whole robust scoring job: gate on integrity, then return (and with ``out_dir``
    write) the long and wide score tables, vendor copies, history and latest scores."""
    run = _run(spark, folder)
    check_integrity(run)
    scores = robust_scores(run)
    if out_dir is not None:
        publish_robust(spark, run, scores, out_dir, run_id)
    return scores


def publish_robust(spark: SparkSession, run: RobustRun, scores: DataFrame, out_dir: str, run_id: str) -> None:
    matrix = run.matrix()
    write_table(matrix, f"{out_dir}/scores_long")
    write_table(robust.contribution_wide(matrix, run.cfg), f"{out_dir}/scores_wide")
    write_table(scores, f"{out_dir}/scores")
    fps = [(n, schema_fingerprint(spark.read.parquet(f"{out_dir}/{n}"))) for n in ("scores_long", "scores_wide", "scores")]
    write_table(spark.createDataFrame(fps, "table string, fingerprint string"), f"{out_dir}/schema_fingerprints")
    publish_vendor_partitions(spark, scores, out_dir, run_id)
    write_table(robust.latest_scores(robust.vendor_scoreboard(run.penalties())), f"{out_dir}/latest_scores")


def publish_vendor_partitions(spark: SparkSession, scores: DataFrame, out_dir: str, run_id: str) -> DataFrame:
    """One folder per vendor and run, and the run's part of the history (run, vendor, rows).
    A rerun of a run id replaces both, folders of vendors that are gone included."""
    by_vendor = f"{out_dir}/by_vendor/run_id={run_id}"
    write_partitioned(scores, by_vendor, "vendor_code", sort_cols=("entity_id", "week_order"), keep_others=False)
    counts = spark.read.schema(scores.schema).parquet(by_vendor).groupBy("vendor_code").agg(F.count(F.lit(1)).alias("rows"))
    write_table(counts, f"{out_dir}/run_history/run_id={run_id}")
    history = spark.read.schema(f"vendor_code {scores.schema['vendor_code'].dataType.simpleString()}, rows long")
    return history.parquet(f"{out_dir}/run_history/run_id={run_id}").select(F.lit(run_id).alias("run_id"), "vendor_code", "rows")


def publish_by_vendor(spark: SparkSession, folder: str, out_dir: str | None = None,
                      run_id: str = "run") -> DataFrame:
    """Write penalty rows split by vendor and run; return the history rows this run adds."""
    from weeklens.session import new_run_folder

    pen = penalties(spark, folder)
    out = out_dir or new_run_folder(spark, "publish")
    return publish_vendor_partitions(spark, pen, out, run_id)


# ------------------------------------------------------------------ statistics


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """Facts clipped to their metric's 1st and 99th percentiles."""
    return stats.winsorize(facts_of(spark, folder))


def outlier_flags(spark: SparkSession, folder: str, method: str = "mad") -> DataFrame:
    """MAD (or IQR) outlier flag of each fact within its metric."""
    return stats.outlier_flags(facts_of(spark, folder), method)


def robust_z(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z of each scoring input value within its metric and week."""
    return stats.robust_z(robust.scoring_input(facts_of(spark, folder)))


def percentile_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse-normal percentile score within metric and week."""
    return stats.percentile_standardize(robust.scoring_input(facts_of(spark, folder)))


def impute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ASIN values filled by policy."""
    return stats.impute_values(facts_of(spark, folder))


def derived_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """ASP, CPPU, CP, CM and Net PPM derived where the exports lack them."""
    return stats.derived_metrics(facts_of(spark, folder))


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Value ranges, entity counts and history span per metric."""
    return stats.run_statistics(facts_of(spark, folder))



# ------------------------------------------------------------------ registry

FUZZY_TARGETS = ("GMS($)", "FillRate(%)", "SoROOS(%)", "ASP($)")


def bootstrap_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry completed with the built-in metric list."""
    return bootstrap_op(_registry(spark, folder))


def alias_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Observed metric texts renamed by alias or token."""
    x = Exports(spark, folder)
    return alias_op(x.rows, x.registry, x.aliases)


def fuzzy_match_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Configured metric names resolved to observed canonical names."""
    x = Exports(spark, folder)
    cands = ingest.canonicalize_metrics(x.rows.select(F.col("metric").alias("metric_text")), x.registry, x.aliases)
    return fuzzy_op(cands, x.aliases, FUZZY_TARGETS)
