"""Gapless row numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weeklens.llm.saved import saved

_TASK = 33  # monotonically_increasing_id keeps the task's number above this bit


def numbered(rows: DataFrame, group: str, order: Sequence[str] = (), number: str = "at", total: str = "total") -> DataFrame:
    """``rows`` with their ``number`` from 0 within each ``group`` and the ``total`` of the group.

    Numbers follow ``order``, nulls first; without one they follow the tasks that the rows
    come from, and no row is moved. A null group is a group of its own. Rows are written
    once to the shared folder, sorted task by task, and each task's counts give the numbers,
    so a group may be of any size."""
    if order:
        rows = rows.repartitionByRange(group, *order)
    table = saved(rows.sortWithinPartitions(group, *order).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_row", _TASK)
    parts = table.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("_group", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_n").over(whole).alias(total))
    return (table.join(begins, (task == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(number, F.col("_row") + F.col("_shift")).drop("_group", "_task", "_row", "_shift"))
