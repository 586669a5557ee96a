"""Jobs on what vendors delivered, over a folder of raw export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.operators import deliveries, headers, ingest
from weeklens.plans.ingestion import facts_of
from weeklens.session import new_run_folder
from weeklens.sources.sinks import write_table
from weeklens.sources.tables import Exports


def weekly_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The Sunday-to-Saturday weeks that the facts span, for joining reports by period."""
    return deliveries.weekly_calendar(facts_of(spark, folder))


def vendor_week_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each vendor's ASINs and metrics delivered per week, to spot silent vendors."""
    return deliveries.vendor_week_coverage(facts_of(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late each export file arrived and how many facts it added or restated."""
    x = Exports(spark, folder)
    return deliveries.late_arrivals(x.files, ingest.fact_candidates(
        x.rows, x.cells, x.vendor_master, x.registry, x.aliases))


def week_synonym_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Week spellings in use and the weeks they are taken for; with ``out_dir`` also writes
    the resolved spellings as a map and the others as issues."""
    x = Exports(spark, folder)
    audit = deliveries.week_synonym_audit(x.rows, x.cells)
    if out_dir is not None:
        known = F.col("week_start").isNotNull()
        write_table(audit.filter(known).select("week_text", "week_label", "week_start"), f"{out_dir}/week_synonyms")
        write_table(audit.filter(~known), f"{out_dir}/week_issues")
    return audit


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported vendor totals against the sum of ASINs, to find gaps and double counting."""
    return deliveries.total_reconciliation(facts_of(spark, folder))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter and column names of every export file, from its raw header line."""
    return headers.file_headers(Exports(spark, folder).files)


def week_synonyms(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The dictionary of week spellings, written to ``out_dir`` or a new folder."""
    path = out_dir or new_run_folder(spark, "week-synonyms")
    write_table(deliveries.week_synonyms(weekly_calendar(spark, folder)), path)
    return spark.read.parquet(path)


def sales_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """What changed each vendor's weekly sales since last year: new and lost products, volume or price."""
    return deliveries.sales_bridge(facts_of(spark, folder))
