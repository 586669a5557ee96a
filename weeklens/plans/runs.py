"""Jobs with all their written outputs.

Each call writes into a fresh folder under the session's output root, so repeated calls
never mix outputs, and returns the job's main table as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklens.plans import contract_load, deliveries, ingestion, outlook, scoring
from weeklens.plans.pipeline import run_all_phases
from weeklens.session import new_run_folder
from weeklens.sources.sinks import write_facts, write_table


def _written(rows: DataFrame, path: str) -> DataFrame:
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_all_phases_run(spark: SparkSession, folder: str) -> DataFrame:
    """All phases of one run (run id ``run``)."""
    return run_all_phases(spark, folder, run_id="run", out_root=new_run_folder(spark, "pipeline"))


def publish_by_vendor_run(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor-split publication of the penalty table for run ``run``."""
    return scoring.publish_by_vendor(spark, folder, out_dir=new_run_folder(spark, "publish"), run_id="run")


def clean_facts_run(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated fact table, partitioned by week and sorted by key."""
    path = new_run_folder(spark, "clean-facts")
    facts = ingestion.clean_facts(spark, folder)
    write_facts(facts, path)
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def ingest_exports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly ingestion with its reports and review queue."""
    return ingestion.ingest_exports(spark, folder, new_run_folder(spark, "ingest"))


def new_metrics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics that the registry lacks, queued for review."""
    return ingestion.queue_new_metrics(spark, folder, f"{new_run_folder(spark, 'review')}/pending_metrics", "run")


def validate_asins_run(spark: SparkSession, folder: str) -> DataFrame:
    """ASIN texts and their validity, with a report of the invalid ones."""
    out = new_run_folder(spark, "asins")
    asins = _written(ingestion.validate_asins(spark, folder), f"{out}/asins")
    write_table(asins.where("NOT is_valid_asin"), f"{out}/invalid_asins")
    return asins


def vendor_master_dim_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ASIN-to-vendor dimension, with a report of ASINs that several vendors claim."""
    out = new_run_folder(spark, "vendor-master")
    dim = _written(ingestion.vendor_master_dim(spark, folder), f"{out}/asin_vendors")
    write_table(dim.where("conflict"), f"{out}/vendor_conflicts")
    return dim


def week_synonym_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Week spellings in use, with the map of resolved ones and a list of the others."""
    return deliveries.week_synonym_audit(spark, folder, new_run_folder(spark, "week-audit"))


def load_contract_table_run(spark: SparkSession, folder: str) -> DataFrame:
    """The typed contract table with its validation report and quarantine."""
    return contract_load.load_contract_table(spark, folder, new_run_folder(spark, "contract"))


def minmax_scorecard_run(spark: SparkSession, folder: str) -> DataFrame:
    """The all-history scorecard, split by entity level, and its audit."""
    out = new_run_folder(spark, "scorecard")
    card = _written(scoring.minmax_scorecard(spark, folder), f"{out}/scorecard")
    scoring.write_scorecards(card, out)
    return card


def weekly_dimension_scorecard_run(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly scorecards with the series left out of them and how zeros were treated."""
    return scoring.write_weekly_scorecards(spark, folder, new_run_folder(spark, "weekly-scorecard"))


def contribution_matrix_run(spark: SparkSession, folder: str) -> DataFrame:
    """Score contributions by metric, with a copy that has a column for each metric."""
    return scoring.write_contributions(spark, folder, new_run_folder(spark, "contributions"))


def robust_vendor_scores_run(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scores, published with all tables of the release."""
    return scoring.robust_vendor_scores(spark, folder, new_run_folder(spark, "robust"))


def forecast_evaluation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast health, with the forecasts, actuals and errors behind it."""
    return outlook.forecast_evaluation(spark, folder, new_run_folder(spark, "evaluation"))


def build_dashboard_run(spark: SparkSession, folder: str) -> DataFrame:
    """All sheets of the dashboard."""
    return outlook.build_dashboard(spark, folder, new_run_folder(spark, "dashboard"))


def period_exports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly scores of the latest periods, a folder for each."""
    return outlook.period_exports(spark, folder, out_dir=new_run_folder(spark, "periods"))
