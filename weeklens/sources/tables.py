"""Readers of the raw export tables.

A folder holds one Parquet data set per table (``<folder>/<name>.parquet``). Columns
are selected by the operators, so Spark prunes the scan to the columns a job needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weeklens.session import fit_partitions, stored_bytes

EXPORT_TABLES = (
    "export_files",
    "export_rows",
    "wide_cells",
    "vendor_master",
    "product_master",
    "contract_loads",
    "metric_registry",
    "metric_aliases",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stage table of ``folder`` as a DataFrame (Parquet)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Exports:
    """The raw tables of one delivery folder, read lazily.

    Shuffles of the session get as many partitions as the tables need."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        fit_partitions(self.spark, sum(stored_bytes(self.spark, f"{self.folder.rstrip('/')}/{t}.parquet") for t in EXPORT_TABLES))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def rows(self) -> DataFrame:
        return self.table("export_rows")

    @property
    def cells(self) -> DataFrame:
        return self.table("wide_cells")

    @property
    def vendor_master(self) -> DataFrame:
        return self.table("vendor_master")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    @property
    def contract(self) -> DataFrame:
        return self.table("contract_loads")

    @property
    def registry(self) -> DataFrame:
        return self.table("metric_registry")

    @property
    def aliases(self) -> DataFrame:
        return self.table("metric_aliases")
