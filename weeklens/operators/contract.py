"""Typed weekly contract file: id normalisation, numeric casts, quality flags,
quarantine, validation report, schema checks and column profiles.

One wide frame passes through; invalid rows are flagged and kept, never dropped or
allowed to abort the load. Profiles unpivot the columns and aggregate per column, so
each statistic is one grouped aggregation over the whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.text import alnum_upper, collapse_spaces, strip, title_case
from weeklens.functions.values import parse_float_text
from weeklens.operators.stats import group_quantiles

# The contract: column name and type, in file order.
CONTRACT = [
    ("vendor_id", "string"), ("asin", "string"), ("week", "int"), ("category", "string"),
    ("subcategory", "string"), ("gms", "double"), ("ordered_units", "double"), ("shipped_units", "double"),
    ("asp", "double"), ("cp", "double"), ("cppu", "double"), ("gv", "double"), ("net_ppm", "double"),
]
CONTRACT_COLUMNS = [c for c, _ in CONTRACT]
NUMERIC = [c for c, t in CONTRACT if t == "double"]
TEXT_PROFILE = ["vendor_id", "asin", "category", "subcategory"]
NON_NEGATIVE = ["gms", "ordered_units", "shipped_units", "asp"]
FLAGS = ["dq_missing_required", "dq_invalid_format", "dq_invalid_numeric", "dq_out_of_range"]
ALLOWED_CATEGORIES = ("Frozen Food", "Baking Supplies", "Health Care", "Skin Care", "Snacks & Desserts")


def snake_headers(df: DataFrame) -> DataFrame:
    """Rename headers to lower snake case (trimmed, non-alphanumerics as ``_``)."""
    import re

    def snake(name: str) -> str:
        s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
        return s or name

    return df.toDF(*[snake(c) for c in df.columns])


def require_columns(df: DataFrame, required: Sequence[str] = CONTRACT_COLUMNS) -> None:
    """Fail before loading when a contract column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"contract columns missing: {', '.join(missing)}")


def id_columns(year_range: tuple[int, int] = (2020, 2099)) -> list[F.Column]:
    """ASIN: A-Z0-9, left-padded with 0 or cut to 10 (null if empty); vendor: A-Z0-9_;
    week: digits, valid ``YYYYWW`` in the year range with week 01-53 else null;
    category texts trimmed, single-spaced and title-cased."""
    a = alnum_upper(F.col("asin"))
    asin = F.when(a != "", F.when(F.length(a) >= 10, F.substring(a, 1, 10)).otherwise(F.lpad(a, 10, "0")))
    v = F.regexp_replace(F.upper(strip(F.col("vendor_id"))), r"[^A-Z0-9_]", "")
    vendor = F.when(v != "", v)
    digits = F.regexp_replace(F.col("week"), r"[^0-9]", "")
    y = F.substring(digits, 1, 4).try_cast("int")
    wk = F.substring(digits, 5, 2).try_cast("int")
    ok = (F.length(digits) == 6) & (y >= year_range[0]) & (y <= year_range[1]) & (wk >= 1) & (wk <= 53)
    week = F.when(ok, digits)

    def cat(c):
        t = title_case(collapse_spaces(F.col(c)))
        return F.when(t != "", t)

    return [vendor.alias("vendor_id"), asin.alias("asin"), week.alias("week"),
            cat("category").alias("category"), cat("subcategory").alias("subcategory")]


def number_columns() -> list[F.Column]:
    """Numeric contract columns read as doubles (``inf``/``nan`` accepted)."""
    return [parse_float_text(F.col(c)).alias(c) for c in NUMERIC]


def normalize_ids(df: DataFrame, year_range: tuple[int, int] = (2020, 2099)) -> DataFrame:
    """The normalised texts of each row (see :func:`id_columns`)."""
    return df.select("load_row", *id_columns(year_range))


def cast_values(df: DataFrame) -> DataFrame:
    """The numbers of each row (see :func:`number_columns`)."""
    return df.select("load_row", *number_columns())


def _is_bad_number(c: str) -> F.Column:
    x = F.col(c)
    return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))


def dq_flags(typed: DataFrame) -> DataFrame:
    """Four quality flags and ``is_valid_row`` over the typed contract columns."""
    missing = None
    for c in CONTRACT_COLUMNS:
        t = F.col(c).isNull()
        missing = t if missing is None else missing | t
    wk = F.col("week")
    fmt = (F.col("asin").isNull() | ~F.col("asin").rlike(r"^[A-Z0-9]{10}$")
           | F.col("vendor_id").isNull() | ~F.col("vendor_id").rlike(r"^[A-Z0-9_]+$")
           | wk.isNull() | (wk < 202001) | (wk > 209952) | (wk % 100 < 1) | (wk % 100 > 53))
    numeric = None
    for c in NUMERIC:
        t = _is_bad_number(c)
        numeric = t if numeric is None else numeric | t
    rng = None
    for c in NON_NEGATIVE:
        t = F.coalesce(F.col(c) < 0, F.lit(False))
        rng = t if rng is None else rng | t
    out = typed.withColumn("dq_missing_required", missing).withColumn(
        "dq_invalid_format", F.coalesce(fmt, F.lit(True))).withColumn(
        "dq_invalid_numeric", numeric).withColumn("dq_out_of_range", rng)
    return out.withColumn("is_valid_row", ~(F.col("dq_missing_required") | F.col("dq_invalid_format")
                                            | F.col("dq_invalid_numeric") | F.col("dq_out_of_range")))


def load_contract(raw: DataFrame) -> DataFrame:
    """The typed, normalised and flagged contract table (invalid rows kept)."""
    raw = snake_headers(raw)
    require_columns(raw)
    typed = raw.select("load_row", *id_columns(), *number_columns())
    return dq_flags(typed.withColumn("week", F.col("week").cast("int")))


def quarantine(table: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` invalid rows by load_row (a top-k, not a full sort)."""
    return table.filter(~F.col("is_valid_row")).orderBy("load_row").limit(n)


def _finite(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)) & (F.abs(F.col(c)) != float("inf")), F.col(c))


def quality_report(table: DataFrame) -> DataFrame:
    """Long report: row counts, flag totals, null percentages and 3-sigma outlier
    counts. Moments come from one aggregate broadcast into the second pass."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_valid_row")).alias("valid_rows")]
    aggs += [F.count_if(F.col(f)).alias(f"flag__{f}") for f in FLAGS]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in CONTRACT_COLUMNS]
    finite = _finite
    aggs += [F.avg(finite(c)).alias(f"mean__{c}") for c in NUMERIC]
    aggs += [F.stddev_samp(finite(c)).alias(f"sd__{c}") for c in NUMERIC]
    m = table.agg(*aggs)
    j = table.crossJoin(F.broadcast(m.select(*[f"mean__{c}" for c in NUMERIC], *[f"sd__{c}" for c in NUMERIC])))
    outl = j.agg(*[F.count_if(F.coalesce(
        (F.col(f"sd__{c}") > 0) & (F.abs(finite(c) - F.col(f"mean__{c}")) > 3 * F.col(f"sd__{c}")), F.lit(False)))
        .alias(f"out__{c}") for c in NUMERIC])
    r = m.crossJoin(outl)
    entries = [("rows", None, F.col("rows")), ("valid_rows", None, F.col("valid_rows")),
               ("invalid_rows", None, F.col("rows") - F.col("valid_rows"))]
    entries += [("flag_count", f, F.col(f"flag__{f}")) for f in FLAGS]
    entries += [("null_pct", c, F.when(F.col("rows") > 0, 100.0 * F.col(f"null__{c}") / F.col("rows")))
                for c in CONTRACT_COLUMNS]
    entries += [("outliers", c, F.col(f"out__{c}")) for c in NUMERIC]
    arr = F.array(*[F.struct(F.lit(a).alias("measure"), F.lit(b).cast("string").alias("column"),
                             v.cast("double").alias("value")) for a, b, v in entries])
    return r.select(F.inline(arr))


def contract_violations(raw: DataFrame, allowed: Sequence[str] = ALLOWED_CATEGORIES,
                        loaded: DataFrame | None = None) -> DataFrame:
    """Per contract column: presence after header normalisation, whether its type in the
    ``loaded`` table (by default ``load_contract`` of ``raw``) is the contract's, and
    category values outside the allowed set. A file that lacks a column can't be loaded,
    so no type matches then."""
    raw = snake_headers(raw)
    present = set(raw.columns)
    spark = raw.sparkSession
    if loaded is None and present >= set(CONTRACT_COLUMNS):
        loaded = load_contract(raw)
    loaded_types = dict(loaded.dtypes) if loaded is not None else {}
    rows = []
    if "category" in present:
        ids = normalize_ids(raw) if present >= {"load_row", "vendor_id", "asin", "week", "category", "subcategory"} \
            else raw.select(title_case(collapse_spaces(F.col("category"))).alias("category"))
        viol = ids.agg(F.count_if(F.col("category").isNotNull() & ~F.col("category").isin(list(allowed))).alias("v"))
    else:
        viol = spark.range(1).select(F.lit(0).cast("long").alias("v"))
    for c, t in CONTRACT:
        rows.append((c, c in present, loaded_types.get(c) == t))
    base = spark.createDataFrame(rows, "column string, present boolean, type_ok boolean")
    return base.crossJoin(viol).select(
        "column", "present", "type_ok",
        F.when(F.col("column") == "category", F.col("v")).otherwise(F.lit(0)).cast("long").alias("violations"))


def numeric_profile(nums: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles per numeric column over
    finite values."""
    long = nums.unpivot("load_row", NUMERIC, "column", "x").filter(
        F.col("x").isNotNull() & ~F.isnan("x") & (F.abs(F.col("x")) != float("inf")))
    g = long.groupBy("column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max")).join(
        group_quantiles(long, ["column"], "x", (0.25, 0.5, 0.75)), "column", "left")
    cols = nums.sparkSession.createDataFrame([(c,) for c in NUMERIC], "column string")
    return cols.join(g, "column", "left").select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"), "max")


def categorical_profile(ids: DataFrame, columns: Sequence[str] = TEXT_PROFILE, top: int = 10) -> DataFrame:
    """Distinct and null counts and the ``top`` most frequent values per text column."""
    long = ids.unpivot("load_row", list(columns), "column", "value")
    freq = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency"))
    stats = long.groupBy("column").agg(F.count_distinct("value").alias("distinct"),
                                       F.count_if(F.col("value").isNull()).alias("nulls"))
    w = Window.partitionBy("column").orderBy(F.col("frequency").desc(), F.col("value").asc())
    topk = freq.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return topk.join(stats, "column", "left").select(
        "column", F.col("distinct").cast("long"), F.col("nulls").cast("long"), F.col("rank").cast("int"),
        "value", F.col("frequency").cast("long"))
