"""Writers of results: partitioned fact tables, score tables, append-only queues.

Writes go through Spark's job commit protocol; a rerun of a partitioned write
replaces only the partitions it rewrites (dynamic partition overwrite).
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_SORT = ("vendor_code", "asin", "metric", "week_start")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: tuple[str, ...] = (),
    rows_per_file: int = 5_000_000,
    mode: str = "overwrite",
    keep_others: bool = True,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, sorted by ``sort_cols``.

    Rows are dealt out by ranges of both, so the files of one partition value do not
    overlap and a reader of a few keys skips the others. A large partition value takes as
    many tasks and files as its rows need; small ones share a task. Existing partitions
    that are not rewritten are kept, unless ``keep_others`` is false."""
    order = [partition_col, *[c for c in sort_cols if c != partition_col]]
    (df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .option("maxRecordsPerFile", rows_per_file).partitionBy(partition_col).parquet(path))


def write_facts(df: DataFrame, path: str, partition_col: str = "week_label", rows_per_file: int = 5_000_000,
                mode: str = "overwrite") -> None:
    """Write the fact table partitioned by week, in the order of its keys."""
    write_partitioned(df, path, partition_col, FACT_SORT, rows_per_file, mode)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write a result table as Parquet (or CSV with a header)."""
    w = df.write.mode(mode)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)


def append_run(df: DataFrame, path: str, run_id: str) -> str:
    """Add one run's rows to a table that keeps those of all runs; a repeated run replaces its own.

    Returns the folder of the run."""
    out = f"{path}/run_id={run_id}"
    df.write.mode("overwrite").parquet(out)
    return out


def schema_fingerprint(df: DataFrame) -> str:
    """MD5 of the ``name:type`` list of a schema, to detect schema drift between runs."""
    spec = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    return hashlib.md5(json.dumps(spec).encode("utf-8")).hexdigest()
