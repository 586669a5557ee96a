"""Keep the fact table current while long export rows stream in.

``readStream`` over the export-row files feeds ``foreachBatch``: each micro-batch
is keyed exactly like the batch fact table, reduced to one candidate per fact key,
and merged into a Parquet fact table partitioned by ``week_start``. Only the weeks a
batch touches are rewritten (dynamic partition overwrite), so rows arriving months
late replace old weeks without rewriting the table. The merge keeps the candidate
with the greatest (loaded_at, file_id, file_row); it is idempotent, so a batch that
is replayed after a failure from the checkpoint gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.operators import ingest
from weeklens.session import new_run_folder, path_exists, path_is_dir

UPSERT_KEY = ["vendor_code", "asin", "metric", "week_start"]
UPSERT_COLUMNS = UPSERT_KEY + ["value", "value_flag", "loaded_at", "file_id"]
UPSERT_SCHEMA = ("vendor_code string, asin string, metric string, week_start date, value double, "
                 "value_flag string, loaded_at timestamp, file_id bigint")


def reduce_candidates(keyed: DataFrame) -> DataFrame:
    """One row per fact key: the candidate with the greatest arrival order."""
    order = F.struct("loaded_at", "file_id", "file_row")
    g = keyed.groupBy(*UPSERT_KEY).agg(
        F.max_by(F.struct("value", "value_flag", "loaded_at", "file_id", "file_row"), order).alias("k"))
    return g.select(*UPSERT_KEY, "k.*")


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str, staging_path: str) -> None:
    """Merge reduced candidates into the table, rewriting only the touched weeks."""
    batch = batch.persist()
    try:
        if path_exists(spark, table_path):
            weeks = batch.select("week_start").distinct()
            current = spark.read.schema(batch.schema).parquet(table_path).join(F.broadcast(weeks), "week_start", "left_semi")
            merged = reduce_candidates(current.unionByName(batch))
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(staging_path)
        staged = spark.read.parquet(staging_path)
        (staged.repartition("week_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start").parquet(table_path))
    finally:
        batch.unpersist()


def start_upsert(spark: SparkSession, source_path: str, schema, vendor_master: DataFrame, registry: DataFrame,
                 aliases: DataFrame, dominant: DataFrame, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming upsert and return the ``StreamingQuery``.

    ``dominant`` (one row, ``dominant_year``) dates yearless week texts; it is fixed
    up front so a fact's key never depends on how rows are split into batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, source_path):
        stream = reader.parquet(source_path)
    else:
        parent, name = source_path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    dim = ingest.vendor_master_dim(vendor_master)
    dom = dominant.collect()
    dom_df = spark.createDataFrame(dom, "dominant_year int")
    staging_root = checkpoint.rstrip("/") + "/staging"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        keyed = ingest.resolve_candidates(ingest.long_candidates(df), dim, registry, aliases, dom_df)
        merge_batch(spark, reduce_candidates(keyed), table_path, f"{staging_root}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint + "/state")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_fact_upsert(spark: SparkSession, folder: str, table_path: str | None = None,
                       checkpoint: str | None = None, source_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the upsert stream over the folder's export rows until all available files
    are merged, then return the resulting fact table."""
    from weeklens.sources.tables import Exports

    x = Exports(spark, folder)
    src = source_path or f"{folder.rstrip('/')}/export_rows.parquet"
    run = new_run_folder(spark, "upsert")
    table_path = table_path or f"{run}/facts"
    checkpoint = checkpoint or f"{run}/checkpoint"
    static = spark.read.parquet(src)
    dominant = ingest.dominant_year(static.select(F.col("week").alias("week_text")))
    q = start_upsert(spark, src, static.schema, x.vendor_master, x.registry, x.aliases, dominant, table_path,
                     checkpoint, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], UPSERT_SCHEMA)
    return spark.read.schema(UPSERT_SCHEMA).parquet(table_path).select(*UPSERT_COLUMNS)


def batch_fact_upsert(rows: DataFrame, vendor_master: DataFrame, registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """The same result computed in one batch over the whole table."""
    dominant = ingest.dominant_year(rows.select(F.col("week").alias("week_text")))
    keyed = ingest.resolve_candidates(ingest.long_candidates(rows), ingest.vendor_master_dim(vendor_master),
                                      registry, aliases, dominant)
    return reduce_candidates(keyed).select(*UPSERT_COLUMNS)
