"""Ingestion jobs over a folder of raw export tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame; jobs that must
persist results take an output folder as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.operators import ingest
from weeklens.sources.sinks import append_run, write_facts, write_table
from weeklens.sources.tables import Exports


# DuckDB SQL over the raw tables (registered as views under their names) stating
# what some of these jobs return; the tests compare the jobs with it.

# Canonical ASIN per distinct text with its validity and row count.
VALIDATE_ASINS_SQL = """
WITH t AS (
  SELECT asin AS asin_text, regexp_replace(upper(asin), '[^A-Z0-9]', '', 'g') AS c, count(*) AS rows
  FROM export_rows WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin_text, c AS asin_canonical, length(c) = 10 AS is_valid_asin,
       CASE WHEN length(c) = 10 THEN NULL WHEN length(c) = 0 THEN 'empty'
            ELSE 'length_' || CAST(length(c) AS VARCHAR) END AS invalid_reason,
       rows
FROM t
"""

# Load order of files with no priority tokens: by lower-cased name, then id.
SOURCE_PRIORITY_SQL = """
SELECT file_id, file_name, 0 AS priority,
       row_number() OVER (ORDER BY lower(file_name), file_id) AS load_order
FROM export_files
"""

# ASIN-to-vendor dimension: last master row per canonical key, with conflict counts.
VENDOR_MASTER_DIM_SQL = """
WITH v AS (
  SELECT regexp_replace(upper(asin), '[^A-Z0-9]', '', 'g') AS asin_key,
         regexp_replace(vendor_code, '^\\s+|\\s+$', '', 'g') AS code,
         regexp_replace(vendor_name, '^\\s+|\\s+$', '', 'g') AS name, row_no, master_row
  FROM vendor_master WHERE asin IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY asin_key ORDER BY row_no DESC, master_row DESC) AS rn
  FROM v WHERE asin_key <> '')
SELECT asin_key,
       max(CASE WHEN rn = 1 THEN nullif(code, '') END) AS vendor_code,
       max(CASE WHEN rn = 1 THEN nullif(name, '') END) AS vendor_name,
       count(*) AS n_rows,
       count(DISTINCT {'c': code, 'n': name}) AS n_assignments,
       count(DISTINCT code) > 1 AS conflict
FROM r GROUP BY asin_key
"""

# Year-week spellings rewritten to YYYYWnn, without a calendar lookup.
NORMALIZE_WEEK_LABELS_SQL = """
WITH t AS (SELECT DISTINCT week AS week_text FROM export_rows WHERE week IS NOT NULL),
p AS (
  SELECT week_text, lower(regexp_replace(week_text, '^\\s+|\\s+$', '', 'g')) AS s FROM t),
m AS (
  SELECT week_text,
         CASE WHEN regexp_matches(s, '^(\\d{4})(\\s+|-)?w\\s*(\\d{1,2})$')
                THEN regexp_extract(s, '^(\\d{4})', 1)
              WHEN regexp_matches(s, '^\\d{6}$') THEN substr(s, 1, 4) END AS y,
         CASE WHEN regexp_matches(s, '^(\\d{4})(\\s+|-)?w\\s*(\\d{1,2})$')
                THEN CAST(regexp_extract(s, 'w\\s*(\\d{1,2})$', 1) AS INTEGER)
              WHEN regexp_matches(s, '^\\d{6}$') THEN CAST(substr(s, 5, 2) AS INTEGER) END AS n
  FROM p)
SELECT week_text, CASE WHEN n BETWEEN 1 AND 53 THEN y || 'W' || lpad(CAST(n AS VARCHAR), 2, '0') END AS week_label
FROM m
"""


FACT_INPUTS = ("export_files", "export_rows", "wide_cells", "vendor_master", "metric_registry", "metric_aliases")


def compute_facts(spark: SparkSession, folder: str, tokens: Sequence[str] = ()) -> DataFrame:
    """The clean weekly fact table of a delivery folder, as one lazy plan."""
    x = Exports(spark, folder)
    return ingest.clean_facts(x.files, x.rows, x.cells, x.vendor_master, x.registry, x.aliases, tokens)


def _inputs_signature(spark: SparkSession, folder: str, tokens: Sequence[str]) -> str:
    """Hash of the fact inputs' paths, sizes and modification times (and the options),
    so a materialised fact table is reused only while its inputs are unchanged."""
    import hashlib

    from weeklens import __version__

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [__version__, folder.rstrip("/"), "|".join(tokens)]
    for name in FACT_INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:"
                     f"{fs.getFileStatus(path).getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def facts_of(spark: SparkSession, folder: str, tokens: Sequence[str] = ()) -> DataFrame:
    """The clean fact table, materialised once in the shared checkpoint folder and
    read back. Downstream jobs reference the facts many times (both entity levels,
    several aggregates); reading a written table cuts that lineage, so the raw
    exports are parsed and deduplicated once instead of once per reference."""
    from weeklens.session import checkpoint_dir, path_exists

    Exports(spark, folder)  # fits the shuffles of the jobs that read the facts
    path = f"{checkpoint_dir(spark).rstrip('/')}/weeklens-facts/{_inputs_signature(spark, folder, tokens)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        compute_facts(spark, folder, tokens).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ingest.FACT_COLUMNS)


def clean_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated weekly facts, one value per vendor, ASIN, metric and week."""
    return compute_facts(spark, folder)


def source_priority(spark: SparkSession, folder: str, tokens: Sequence[str] = ()) -> DataFrame:
    """Priority and load order of every delivered export file."""
    return ingest.source_priority(Exports(spark, folder).files, tokens)


def parse_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value text of every long row as a number with its missing/invalid flag."""
    return ingest.parse_values(Exports(spark, folder).rows)


def value_flags(spark: SparkSession, folder: str, allow_metrics: Sequence[str] = ()) -> DataFrame:
    """Missing, unparsable and source-zero flags of every long row."""
    x = Exports(spark, folder)
    return ingest.value_flags(x.rows, x.registry, x.aliases, allow_metrics)


def resolve_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Week of every distinct week spelling of the long exports."""
    rows = Exports(spark, folder).rows.select(F.col("week").alias("week_text"))
    return ingest.resolve_weeks(rows, "week_text").select(
        "week_text", "week_start", "week_end", "week_label", "fiscal_year", "fiscal_week")


def normalize_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical ``YYYYWnn`` label of every distinct year-week spelling."""
    from weeklens.functions.text import strip
    from weeklens.functions.weeks import normalize_week_label

    t = Exports(spark, folder).rows.select(F.col("week").alias("week_text")).filter(
        F.col("week_text").isNotNull()).distinct()
    return t.select("week_text", normalize_week_label(strip(F.col("week_text"))).alias("week_label"))


def canonicalize_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical name of every distinct metric spelling of the long exports."""
    x = Exports(spark, folder)
    return ingest.canonicalize_metrics(x.rows.select(F.col("metric").alias("metric_text")),
                                       x.registry, x.aliases)


def validate_asins(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical form and validity of every distinct ASIN text of the long exports."""
    return ingest.validate_asins(Exports(spark, folder).rows)


def parse_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Metric, unit and raw week of every distinct wide-export header."""
    return ingest.parse_headers(Exports(spark, folder).cells)


def detect_id_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor and ASIN column of every wide export file."""
    return ingest.detect_id_columns(Exports(spark, folder).cells)


def unpivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide export cells reshaped to one long row per non-empty metric-week cell."""
    return ingest.unpivot_wide(Exports(spark, folder).cells)


def vendor_master_dim(spark: SparkSession, folder: str) -> DataFrame:
    """ASIN-to-vendor dimension with conflict counts."""
    return ingest.vendor_master_dim(Exports(spark, folder).vendor_master)


def restated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts delivered by several files and which delivery won."""
    x = Exports(spark, folder)
    return ingest.restated_facts(x.files, x.rows, x.cells, x.vendor_master, x.registry, x.aliases)


def product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product attributes of every (vendor, ASIN) with facts."""
    return ingest.product_attributes(facts_of(spark, folder), Exports(spark, folder).product_master)


def ingestion_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Fact counts by file, metric, vendor, ASIN, week and overall."""
    return ingest.ingestion_summaries(facts_of(spark, folder))


def fact_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts over the long export before deduplication."""
    x = Exports(spark, folder)
    return ingest.fact_validation(x.rows, x.vendor_master, x.registry, x.aliases)


def new_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics seen in the exports that the registry lacks."""
    x = Exports(spark, folder)
    return ingest.new_metrics(x.rows, x.cells, x.registry, x.aliases)


def calendar_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and quarter grains of every fact."""
    return ingest.calendar_grains(facts_of(spark, folder))


def ingested_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean facts enriched with product name, brand and categories."""
    x = Exports(spark, folder)
    facts = facts_of(spark, folder)
    dim = ingest.product_dim(x.product_master).select(
        "vendor_code", "asin", "item_name_clean", "brand", "category", "sub_category")
    return facts.join(dim, ["vendor_code", "asin"], "left").select(
        *ingest.FACT_COLUMNS, "item_name_clean", "brand", "category", "sub_category")


def queue_new_metrics(spark: SparkSession, folder: str, queue: str, run_id: str) -> DataFrame:
    """Put metrics that the registry lacks into the review queue; returns this run's entries.

    A repeated run replaces its own entries and leaves those of other runs."""
    metrics = new_metrics(spark, folder)
    path = append_run(metrics.withColumn("queued_at", F.current_timestamp()), queue, run_id)
    return spark.read.parquet(path).select(*metrics.columns)


def ingest_exports(spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str = "run") -> DataFrame:
    """Whole weekly ingestion. Without ``out_dir`` returns the enriched fact table;
    with it, also writes the fact table (partitioned by week, reruns replace only the
    weeks they rewrite), the invalid-ASIN report, conflicting vendor assignments,
    unresolved-week issues, the pending-metrics queue and the summaries, and returns the
    table read back. A rerun of ``run_id`` leaves every output once."""
    facts = ingested_facts(spark, folder)
    if out_dir is None:
        return facts
    write_ingestion_outputs(spark, folder, facts, out_dir, run_id)
    return spark.read.schema(facts.schema).parquet(f"{out_dir}/facts").select(*facts.columns)


def write_ingestion_outputs(spark: SparkSession, folder: str, facts: DataFrame, out_dir: str, run_id: str) -> None:
    x = Exports(spark, folder)
    write_facts(facts, f"{out_dir}/facts")
    stored = spark.read.parquet(f"{out_dir}/facts")
    asins = ingest.validate_asins(x.rows)
    write_table(asins.filter(~F.col("is_valid_asin")), f"{out_dir}/invalid_asins")
    weeks = ingest.resolve_weeks(x.rows.select(F.col("week").alias("week_text")), "week_text")
    write_table(weeks.filter(F.col("week_start").isNull()).select("week_text"), f"{out_dir}/week_issues")
    write_table(vendor_master_dim(spark, folder).filter("conflict"), f"{out_dir}/vendor_conflicts")
    queue_new_metrics(spark, folder, f"{out_dir}/pending_metrics", run_id)
    write_table(ingest.ingestion_summaries(stored), f"{out_dir}/summaries")
