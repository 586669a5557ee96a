"""Jobs over the typed weekly contract file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklens.operators import contract
from weeklens.sources.sinks import write_table
from weeklens.sources.tables import Exports

# DuckDB SQL over the raw tables (registered as views under their names) stating
# what some of these jobs return; the tests compare the jobs with it.

# Contract numbers read as doubles (decimal text, inf, infinity, nan).
CAST_CONTRACT_VALUES_SQL = """
SELECT load_row, {cols}
FROM contract_loads
""".format(cols=", ".join(
    "CASE WHEN regexp_matches(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), "
    "'^[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([e][+-]?[0-9]+)?|inf|infinity|nan)$') "
    "THEN CAST(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS DOUBLE) END AS {c}".format(c=c)
    for c in ["gms", "ordered_units", "shipped_units", "asp", "cp", "cppu", "gv", "net_ppm"]))


# Profile of the finite cast values per numeric column; a column without any gets
# a row with count 0 and null statistics. Quartiles interpolate linearly.
NUMERIC_PROFILE_SQL = """
WITH c AS ({cast}),
names AS (SELECT * FROM (VALUES {names}) AS t("column")),
l AS (UNPIVOT c ON {cols} INTO NAME "column" VALUE x),
g AS (
  SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS p75,
         max(x) AS max
  FROM l WHERE isfinite(x) GROUP BY "column")
SELECT n."column", coalesce(g.count, 0) AS count, g.mean, g.std, g.min, g.p25, g.median, g.p75, g.max
FROM names n LEFT JOIN g ON n."column" = g."column"
""".format(cast=CAST_CONTRACT_VALUES_SQL,
           names=", ".join(f"('{c}')" for c in ["gms", "ordered_units", "shipped_units", "asp", "cp", "cppu", "gv",
                                                 "net_ppm"]),
           cols=", ".join(["gms", "ordered_units", "shipped_units", "asp", "cp", "cppu", "gv", "net_ppm"]))

# Normalised vendor, ASIN, week and category text of every contract row, as the
# common table expressions ``t`` and ``n``; categories are title-cased by letter runs.
NORMALIZED_CONTRACT_IDS_CTE = """
WITH t AS (
  SELECT load_row,
         nullif(regexp_replace(upper(regexp_replace(vendor_id, '^\\s+|\\s+$', '', 'g')), '[^A-Z0-9_]', '', 'g'), '')
           AS vendor_id,
         regexp_replace(upper(asin), '[^A-Z0-9]', '', 'g') AS a,
         regexp_replace(week, '[^0-9]', '', 'g') AS w,
         regexp_replace(regexp_replace(category, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS c,
         regexp_replace(regexp_replace(subcategory, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS s
  FROM contract_loads),
n AS (
  SELECT load_row, vendor_id,
         CASE WHEN a IS NULL OR a = '' THEN NULL WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE substr(a, 1, 10) END
           AS asin,
         CASE WHEN regexp_matches(w, '^[0-9]{{6}}$') AND CAST(substr(w, 1, 4) AS INTEGER) BETWEEN 2020 AND 2099
                   AND CAST(substr(w, 5, 2) AS INTEGER) BETWEEN 1 AND 53 THEN w END AS week,
         {title_c} AS category,
         {title_s} AS subcategory
  FROM t)
""".format(**{k: (
    "CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE array_to_string(list_transform("
    "regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
    "lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END"
).format(x=x) for k, x in (("title_c", "c"), ("title_s", "s"))})

# Top ten values of the normalised vendor, ASIN and category columns with distinct
# and null counts.
CATEGORICAL_PROFILE_SQL = NORMALIZED_CONTRACT_IDS_CTE + """,
l AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (value FOR "column" IN (vendor_id, asin, category, subcategory))),
stats AS (
  SELECT "column", count(DISTINCT value) AS "distinct", count(*) FILTER (WHERE value IS NULL) AS nulls
  FROM l GROUP BY "column"),
freq AS (SELECT "column", value, count(*) AS frequency FROM l WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value ASC) AS rank FROM freq)
SELECT r."column", s."distinct", s.nulls, CAST(r.rank AS INTEGER) AS rank, r.value, r.frequency
FROM r JOIN stats s ON r."column" = s."column"
WHERE r.rank <= 10
"""

# Quality flags of every contract row over its normalised ids and cast numbers.
CONTRACT_DQ_FLAGS_SQL = NORMALIZED_CONTRACT_IDS_CTE + """,
c AS ({cast}),
f AS (
  SELECT n.load_row,
         (n.vendor_id IS NULL OR n.asin IS NULL OR n.week IS NULL OR n.category IS NULL OR n.subcategory IS NULL
          OR {missing}) AS dq_missing_required,
         (n.asin IS NULL OR NOT regexp_matches(n.asin, '^[A-Z0-9]{{10}}$') OR n.vendor_id IS NULL
          OR NOT regexp_matches(n.vendor_id, '^[A-Z0-9_]+$') OR n.week IS NULL
          OR CAST(n.week AS INTEGER) NOT BETWEEN 202001 AND 209952
          OR CAST(n.week AS INTEGER) % 100 NOT BETWEEN 1 AND 53) AS dq_invalid_format,
         ({bad}) AS dq_invalid_numeric,
         ({neg}) AS dq_out_of_range
  FROM n JOIN c ON n.load_row = c.load_row)
SELECT *, NOT (dq_missing_required OR dq_invalid_format OR dq_invalid_numeric OR dq_out_of_range) AS is_valid_row
FROM f
""".format(cast=CAST_CONTRACT_VALUES_SQL,
           missing=" OR ".join(f"c.{x} IS NULL" for x in ['gms', 'ordered_units', 'shipped_units', 'asp', 'cp', 'cppu', 'gv', 'net_ppm']),
           bad=" OR ".join(f"c.{x} IS NULL OR NOT isfinite(c.{x})" for x in ['gms', 'ordered_units', 'shipped_units', 'asp', 'cp', 'cppu', 'gv', 'net_ppm']),
           neg=" OR ".join(f"coalesce(c.{x} < 0, false)" for x in ["gms", "ordered_units", "shipped_units", "asp"]))

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Exports(spark, folder).contract


def normalize_contract_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised vendor, ASIN, week and category text of every contract row."""
    return contract.normalize_ids(contract.snake_headers(_raw(spark, folder)))


def cast_contract_values(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric contract text cast to doubles."""
    return contract.cast_values(contract.snake_headers(_raw(spark, folder)))


def contract_dq_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Quality flags of every contract row."""
    return load_contract_table(spark, folder).select("load_row", *contract.FLAGS, "is_valid_row")


def load_contract_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed, normalised, flagged contract table; with ``out_dir`` also writes the
    table, the validation report and a quarantine of at most 1000 invalid rows."""
    table = contract.load_contract(_raw(spark, folder))
    if out_dir is None:
        return table
    write_table(table, f"{out_dir}/contract_table")
    stored = spark.read.parquet(f"{out_dir}/contract_table")
    write_table(contract.quality_report(stored), f"{out_dir}/validation_report")
    write_table(contract.quarantine(stored), f"{out_dir}/quarantine")
    return stored


def quarantine_rows(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first invalid contract rows by load_row."""
    q = contract.quarantine(contract.load_contract(_raw(spark, folder)), n)
    return q.select("load_row", "vendor_id", "asin", "week", *contract.FLAGS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, flag, null and outlier summary of the loaded contract table."""
    return contract.quality_report(contract.load_contract(_raw(spark, folder)))


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, type and allowed-value checks of the contract columns."""
    return contract.contract_violations(_raw(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution profile of each numeric contract column."""
    return contract.numeric_profile(cast_contract_values(spark, folder))


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top values and counts of the contract text columns."""
    return contract.categorical_profile(normalize_contract_ids(spark, folder))
