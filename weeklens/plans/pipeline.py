"""End-to-end run: ingestion, scoring, commentary, forecasting, dashboard and
evaluation, in order and resumable by phase.

Each phase writes its outputs under ``<out_root>/<run_id>/<phase>`` and then a
completion record; a rerun skips phases whose record exists and restarts from the
first unfinished one. Later phases read the written fact table, which also cuts
the lineage between phases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.operators import forecast, insights, robust, scorecard, weekly
from weeklens.operators.levels import by_level
from weeklens.plans import ingestion
from weeklens.plans.scoring import RobustRun, check_integrity, publish_robust, robust_scores, weekly_scorecards, write_scorecards
from weeklens.session import output_root, path_exists
from weeklens.sources.sinks import schema_fingerprint, write_table
from weeklens.sources.tables import Exports
from weeklens.operators import ingest

PHASES = ("ingest", "score", "comment", "forecast", "dashboard", "evaluate")


def _validate(phases: Sequence[str]) -> list[str]:
    unknown = [p for p in phases if p not in PHASES]
    if unknown:
        raise ValueError(f"unknown phases: {', '.join(unknown)}")
    return [p for p in PHASES if p in phases]


def _count(spark: SparkSession, paths: Sequence[str]) -> int:
    return sum(spark.read.parquet(p).count() for p in paths)


def _run_phase(spark: SparkSession, folder: str, phase: str, base: str, run_id: str) -> list[str]:
    """Run one phase, writing its outputs; returns the paths of its listed outputs."""
    out = f"{base}/{phase}"
    x = Exports(spark, folder)
    if phase == "ingest":
        ingestion.ingest_exports(spark, folder, out, run_id)
        return [f"{out}/facts"]
    facts = spark.read.parquet(f"{base}/ingest/facts").select(*ingest.FACT_COLUMNS)
    if phase == "score":
        write_table(weekly_scorecards(facts, x.registry, out), f"{out}/weekly_scorecard")
        write_scorecards(scorecard.minmax_scorecard(facts), out)
        run = RobustRun(facts)
        check_integrity(run)
        publish_robust(spark, run, robust_scores(run), f"{out}/robust", run_id)
        return [f"{out}/weekly_scorecard", f"{out}/score_audit", f"{out}/robust/scores"]
    if phase == "comment":
        scores = spark.read.parquet(f"{base}/score/score_audit").withColumnRenamed("entity_level", "level")
        series = forecast.weekly_series(facts)
        write_table(insights.commentary(insights.week_over_week(series), scores), f"{out}/commentary")
        return [f"{out}/commentary"]
    if phase == "forecast":
        write_table(forecast.forecast_outlook(forecast.weekly_series(facts)), f"{out}/forecast_outlook")
        return [f"{out}/forecast_outlook"]
    if phase == "dashboard":
        outlook = spark.read.parquet(f"{base}/forecast/forecast_outlook")
        l4w = weekly.l4w_aggregates(facts)
        kpis = weekly.growth_kpis(l4w)
        best = insights.best_forecast(outlook)
        table = insights.dashboard_table(l4w, ingest.product_attributes(facts, x.product_master),
                                         weekly.growth_segments(l4w), kpis, best,
                                         insights.priority_score(kpis, l4w, best))
        write_table(table, f"{out}/asin_dashboard")
        scores = spark.read.parquet(f"{base}/score/score_audit").withColumnRenamed("entity_level", "level")
        write_table(insights.portfolio_summary(scores, outlook, facts), f"{out}/portfolio_summary")
        card = spark.read.parquet(f"{base}/score/weekly_scorecard")
        write_table(insights.latest_kpi_boards(card, by_level(facts), ingest.product_attributes(facts, x.product_master)),
                    f"{out}/kpi_boards")
        return [f"{out}/asin_dashboard"]
    if phase == "evaluate":
        series = forecast.weekly_series(facts)
        errors = insights.forecast_errors(forecast.drift_forecast(series, insights.evaluation_cutoff(facts)), series)
        write_table(errors, f"{out}/errors")
        write_table(insights.forecast_health(spark.read.parquet(f"{out}/errors")), f"{out}/health")
        return [f"{out}/health"]
    raise ValueError(phase)


def run_all_phases(spark: SparkSession, folder: str, run_id: str = "run",
                   phases: Sequence[str] = PHASES, out_root: str | None = None) -> DataFrame:
    """Run the selected phases in order; return one row per phase with its position
    and the row count of its listed outputs. Phases and scoring settings are checked before
    anything runs."""
    selected = _validate(phases)
    robust.DEFAULT.validate()
    base = f"{(out_root or output_root(spark)).rstrip('/')}/runs/{run_id}"
    rows = []
    for pos, phase in enumerate(selected, start=1):
        done = f"{base}/_phases/{phase}"
        if path_exists(spark, f"{done}/_SUCCESS"):
            rec = spark.read.parquet(done).first()
            rows.append((run_id, phase, pos, int(rec["rows"])))
            continue
        paths = _run_phase(spark, folder, phase, base, run_id)
        n = _count(spark, paths)
        fps = ";".join(f"{p.rsplit('/', 1)[-1]}={schema_fingerprint(spark.read.parquet(p))}" for p in paths)
        rec = spark.createDataFrame([(run_id, phase, n, fps)], "run_id string, phase string, rows long, schemas string")
        rec.write.mode("overwrite").parquet(done)
        rows.append((run_id, phase, pos, n))
    return spark.createDataFrame(rows, "run_id string, phase string, position int, rows long").withColumn(
        "rows", F.col("rows").cast("long"))
