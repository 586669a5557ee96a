"""Ingestion operators: raw long rows and wide cells to one weekly fact table.

Parsing work that depends only on a label (headers, week texts, metric spellings) is
done once per distinct label and joined back; the label sets are small next to the
rows, so Spark's size-checked automatic broadcast picks them up without hints.
Deduplication is one hash aggregation keyed on the fact key with ``max_by``, which
combines map-side and never sorts or collects a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.text import (
    alnum_upper,
    blank_to_null,
    collapse_spaces,
    header_key,
    metric_key,
    strip,
    title_case,
    vendor_code_clean,
)
from weeklens.functions.values import with_parsed_value
from weeklens.functions.weeks import week_kind, week_struct, with_week
from weeklens.operators.levels import global_positions

# Header keys (lower-cased alphanumerics) that name the identifier columns of wide files.
VENDOR_HEADER_KEYS = ["vendor", "vendorcode", "suppliercode", "vendorid"]
ASIN_HEADER_KEYS = ["asin", "productasin"]

# Metrics whose key always carries the unit '$' in wide files.
DOLLAR_METRIC_KEYS = ["asp", "cppu"]

FACT_COLUMNS = [
    "entity_type", "entity_id", "vendor_code", "vendor_name", "asin", "metric",
    "week_label", "week_start", "week_end", "value", "value_flag", "is_valid_asin",
    "source_file",
]
FACT_KEY = ["vendor_code", "asin", "metric", "week_start"]


# --------------------------------------------------------------------------- files

def source_priority(files: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Priority and load order of export files.

    ``priority`` is ``len(tokens) - i`` for the first token ``i`` (in list order)
    contained in the lower-cased file name, else 0. ``load_order`` is the 1-based
    position by (priority, lower-cased name, file_id); later positions win
    restatements. Positions are numbered per range partition plus the partition's
    offset, so a long delivery history is never sorted in one task."""
    name = F.lower(F.col("file_name"))
    prio = F.lit(0)
    for i, tok in reversed(list(enumerate(tokens))):
        prio = F.when(name.contains(tok.lower()), F.lit(len(tokens) - i)).otherwise(prio)
    out = files.select("file_id", "file_name", prio.cast("int").alias("priority"),
                       name.alias("__name"))
    ranked = global_positions(out, ["priority", "__name", "file_id"], "load_order")
    return ranked.select("file_id", "file_name", "priority", "load_order")


def file_order_key(files: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Per file: ``struct(priority, lower name, file_id)``, the sort key whose order is
    the load order, plus the file name. Used by deduplication so no global window
    over facts is needed."""
    name = F.lower(F.col("file_name"))
    prio = F.lit(0)
    for i, tok in reversed(list(enumerate(tokens))):
        prio = F.when(name.contains(tok.lower()), F.lit(len(tokens) - i)).otherwise(prio)
    return files.select(
        "file_id",
        F.col("file_name").alias("source_file"),
        F.struct(prio.alias("p"), name.alias("n"), F.col("file_id").alias("f")).alias("file_rank"),
    )


def file_positions(files: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Per file: its position in load order (``file_rank``) and its name (``source_file``).

    Orders files as :func:`file_order_key` does, by a number: rows that are compared by it
    don't have to carry file names."""
    return source_priority(files, tokens).select(
        "file_id", F.col("file_name").alias("source_file"), F.col("load_order").alias("file_rank"))


def with_file_rank(candidates: DataFrame, file_keys: DataFrame) -> DataFrame:
    """``candidates`` with the rank of their file. There is one number a file, few next to the
    rows, so the ranks go to every task and the rows stay where they are."""
    return candidates.join(F.broadcast(file_keys.select("file_id", "file_rank")), "file_id", "left")


# ------------------------------------------------------------------------- headers

_RANGE_IN = r"(?i)(\d{1,2}/\d{1,2}/\d{4}\s*-\s*\d{1,2}/\d{1,2}/\d{4})"
_YEAR_W_IN = r"(?i)(\d{4}-w\d{1,2})"
_W_YEAR_IN = r"(?i)((?<![a-z])(?:wk|w)\s*\d{1,2}\s+\d{4})"
_WEEK_N_IN = r"(?i)((?<![a-z])week\s*\d{1,2})"


def parse_header_columns(header: F.Column) -> list[F.Column]:
    """Split a wide header into ``metric_text``, ``unit``, ``week_raw``,
    ``is_metric_column`` (see :func:`parse_headers`)."""
    h = F.regexp_replace(header, r"\.\d+$", "")
    cands = [F.regexp_extract(h, p, 1) for p in (_RANGE_IN, _YEAR_W_IN, _W_YEAR_IN, _WEEK_N_IN)]
    week_raw = F.coalesce(*[F.when(c != "", c) for c in cands])
    rest = F.when(week_raw.isNotNull(), F.replace(h, week_raw, F.lit(""))).otherwise(h)
    unit = (
        F.when(rest.contains("%"), F.lit("%"))
        .when(rest.rlike(r"[$€£]"), F.lit("$"))
        .when(rest.rlike(r"(?i)\bunits?\b"), F.lit("units"))
    )
    m = F.regexp_replace(rest, r"(?i)\(\s*(\$|%|€|£|units?)\s*\)", " ")
    m = F.regexp_replace(m, r"[()\[\]]", " ")
    m = collapse_spaces(m)
    m = F.regexp_replace(m, r"^[\s\-–—]+|[\s\-–—]+$", "")
    return [
        m.alias("metric_text"),
        unit.alias("unit"),
        week_raw.alias("week_raw"),
        week_raw.isNotNull().alias("is_metric_column"),
    ]


def parse_headers(cells: DataFrame) -> DataFrame:
    """One row per distinct wide header: metric text, unit, raw week and whether the
    header is a metric column (it holds a week). A trailing ``.N`` repeat suffix is
    dropped first. Week forms, first match wins: a date range; ``YYYY-Wnn``;
    ``W``/``wk`` and a number followed by a year; ``Week`` and a number."""
    hdr = cells.groupBy("header").agg(F.count(F.lit(1)).alias("n"))
    # Parsing depends on the count, so filters on its results can't move below the grouping,
    # where every cell would be parsed instead of every distinct header.
    return hdr.select("header", *parse_header_columns(F.when(F.col("n") > 0, F.col("header"))))


# ---------------------------------------------------------------------- id columns

def detect_id_columns(cells: DataFrame) -> DataFrame:
    """Vendor and ASIN column of each wide file.

    By header name first (lowest position); the ASIN column falls back to content:
    the column where at least half of the non-null cells have 8 to 12 letters or
    digits with at least one of each (highest share, then lowest position), over all
    rows of the file. The vendor column falls back to position 0, or 1 if 0 is the
    ASIN column."""
    cols = (
        cells.groupBy("file_id", "col_no", "header")
        .agg(
            F.count("cell").alias("n"),
            F.count_if(
                F.col("cell").rlike(r"^[A-Za-z0-9]{8,12}$")
                & F.col("cell").rlike(r"[A-Za-z]")
                & F.col("cell").rlike(r"[0-9]")
            ).alias("hits"),
        )
        .groupBy("file_id", "col_no")
        .agg(F.first("header").alias("header"), F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .withColumn("key", header_key(F.col("header")))
    )
    share = F.try_divide(F.col("hits"), F.when(F.col("n") > 0, F.col("n")))
    per_file = cols.groupBy("file_id").agg(
        F.min(F.when(F.col("key").isin(VENDOR_HEADER_KEYS), F.col("col_no"))).alias("vendor_by_name"),
        F.min(F.when(F.col("key").isin(ASIN_HEADER_KEYS), F.col("col_no"))).alias("asin_by_name"),
        F.max_by(
            F.col("col_no"),
            F.when(share >= 0.5, F.struct(share.alias("s"), (-F.col("col_no")).alias("c"))),
        ).alias("asin_by_content"),
        F.max(F.when(share >= 0.5, F.lit(1))).alias("has_content"),
    )
    asin_col = F.coalesce(
        F.col("asin_by_name"), F.when(F.col("has_content") == 1, F.col("asin_by_content"))
    )
    vendor_col = F.coalesce(
        F.col("vendor_by_name"),
        F.when(asin_col.isNull() | (asin_col != 0), F.lit(0)).otherwise(F.lit(1)),
    )
    return per_file.select(
        "file_id", vendor_col.cast("int").alias("vendor_col"), asin_col.cast("int").alias("asin_col")
    )


def unpivot_wide(cells: DataFrame, id_columns: DataFrame | None = None,
                 headers: DataFrame | None = None) -> DataFrame:
    """One long row per non-null cell of a metric column of a wide file.

    Vendor and ASIN come from the same file row's identifier cells (trimmed); metric
    text, unit and raw week from the parsed header; the value text is unchanged.
    Wide cells are already one row per (file, row, column), so the identifier cells
    are attached with a window over (file, row) — one shuffle, no self-join."""
    if id_columns is None:
        id_columns = detect_id_columns(cells)
    if headers is None:
        headers = parse_headers(cells)
    c = cells.join(id_columns, "file_id", "left")
    row = Window.partitionBy("file_id", "file_row")
    c = c.select(
        "file_id", "file_row", "col_no", "header", "cell",
        F.max(F.when(F.col("col_no") == F.col("vendor_col"), strip(F.col("cell")))).over(row).alias("vendor"),
        F.max(F.when(F.col("col_no") == F.col("asin_col"), strip(F.col("cell")))).over(row).alias("asin"),
    )
    m = c.filter(F.col("cell").isNotNull()).join(
        headers.filter("is_metric_column"), "header", "inner"
    )
    unit = F.when(metric_key(F.col("metric_text")).isin(DOLLAR_METRIC_KEYS), F.lit("$")).otherwise(F.col("unit"))
    return m.select(
        "file_id", "file_row", "col_no", "vendor", "asin", "metric_text",
        unit.alias("unit"), "week_raw", F.col("cell").alias("value"),
    )


# -------------------------------------------------------------------------- ASINs

def validate_asins(rows: DataFrame) -> DataFrame:
    """Per distinct non-null ASIN text: canonical form (upper case, A-Z0-9 only),
    validity (exactly 10 characters), reason and the number of rows carrying it."""
    g = rows.filter(F.col("asin").isNotNull()).groupBy(F.col("asin").alias("asin_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    canon = alnum_upper(F.col("asin_text"))
    n = F.length(canon)
    return g.select(
        "asin_text",
        canon.alias("asin_canonical"),
        (n == 10).alias("is_valid_asin"),
        F.when(n == 10, F.lit(None).cast("string"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.concat(F.lit("length_"), n.cast("string"))).alias("invalid_reason"),
        "rows",
    )


def vendor_master_dim(vm: DataFrame) -> DataFrame:
    """ASIN-to-vendor dimension: one row per canonical ASIN key, from the master row
    with the greatest (row_no, master_row); counts rows, distinct assignments and
    flags keys whose rows name more than one vendor code."""
    key = alnum_upper(F.col("asin"))
    v = vm.select(
        key.alias("asin_key"),
        strip(F.col("vendor_code")).alias("code"),
        strip(F.col("vendor_name")).alias("name"),
        "row_no", "master_row",
    ).filter(F.col("asin_key").isNotNull() & (F.col("asin_key") != ""))
    g = v.groupBy("asin_key").agg(
        F.max_by(F.struct("code", "name"), F.struct("row_no", "master_row")).alias("last"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("code", "name")).alias("n_assignments"),
        F.count_distinct("code").alias("n_codes"),
    )
    return g.select(
        "asin_key",
        F.when(F.col("last.code") != "", F.col("last.code")).alias("vendor_code"),
        F.when(F.col("last.name") != "", F.col("last.name")).alias("vendor_name"),
        "n_rows",
        "n_assignments",
        (F.col("n_codes") > 1).alias("conflict"),
    )


# ------------------------------------------------------------------------ metrics

def metric_lookup(registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Key-to-canonical-name table, unique on key: registry names win over aliases;
    among several aliases with one key the alphabetically first name wins. Its size
    is bounded by the registry plus the alias list."""
    reg = registry.select(metric_key(F.col("metric_name")).alias("key"),
                          F.col("metric_name").alias("name"), F.lit(0).alias("src"))
    ali = aliases.select(metric_key(F.col("alias")).alias("key"),
                         F.col("metric_name").alias("name"), F.lit(1).alias("src"))
    both = reg.unionByName(ali)
    return both.groupBy("key").agg(
        F.min_by(F.col("name"), F.struct("src", "name")).alias("canonical")
    )


def canonicalize_metrics(texts: DataFrame, registry: DataFrame, aliases: DataFrame,
                         text_col: str = "metric_text") -> DataFrame:
    """Canonical metric for each distinct text of ``texts[text_col]``: the registry or
    alias name with the same key, else the trimmed text (``known`` false)."""
    t = texts.select(F.col(text_col).alias("metric_text")).filter(
        F.col("metric_text").isNotNull()).distinct()
    t = t.withColumn("key", metric_key(F.col("metric_text")))
    j = t.join(F.broadcast(metric_lookup(registry, aliases)), "key", "left")
    return j.select(
        "metric_text",
        F.coalesce(F.col("canonical"), strip(F.col("metric_text"))).alias("metric"),
        F.col("canonical").isNotNull().alias("known"),
    )


# -------------------------------------------------------------------------- weeks

def dominant_year(week_texts: DataFrame, text_col: str = "week_text") -> DataFrame:
    """One-row table with the dominant year: the most frequent year among the weeks
    of distinct date-range texts, ties to the later year; when there is no range
    text, the most frequent year among all resolvable dated texts."""
    t = week_texts.select(F.col(text_col).alias("w")).filter(F.col("w").isNotNull()).distinct()
    t = with_week(t.withColumn("kind", week_kind(strip(F.col("w")))), "w").select(
        "kind", F.col("fiscal_year").alias("y"))
    by_year = t.groupBy("y").agg(
        F.count_if(F.col("kind") == "range").alias("n_range"),
        F.count_if(F.col("kind") != "week_only").alias("n_all"),
    )
    known = F.col("y").isNotNull()
    return by_year.agg(
        F.coalesce(
            F.max_by("y", F.when(known & (F.col("n_range") > 0), F.struct("n_range", "y"))),
            F.max_by("y", F.when(known & (F.col("n_all") > 0), F.struct("n_all", "y"))),
        ).alias("dominant_year")
    )


def resolve_weeks(week_texts: DataFrame, text_col: str = "week_text",
                  dominant: DataFrame | None = None) -> DataFrame:
    """Week of each distinct non-null week text (trimmed, case-insensitive):
    ``week_start``, ``week_end``, ``week_label``, ``fiscal_year``, ``fiscal_week``;
    nulls when the text does not denote an existing week. ``dominant`` (one row,
    ``dominant_year``) dates the yearless ``Week n`` texts."""
    t = week_texts.select(F.col(text_col).alias("week_text")).filter(
        F.col("week_text").isNotNull()).distinct()
    if dominant is None:
        dominant = dominant_year(t)
    t = t.crossJoin(F.broadcast(dominant))  # one row
    # The lookup has one row per distinct spelling. Persisting it keeps the optimizer
    # from pushing null tests on its outputs back into the resolver expressions,
    # which would copy the whole rule set into one oversized generated method.
    return with_week(t, "week_text", "dominant_year").select(
        "week_text", "week_start", "week_end", "week_label", "fiscal_year", "fiscal_week").persist()


# ------------------------------------------------------------------------- values

def parse_values(rows: DataFrame, places: int | None = 4) -> DataFrame:
    """Per export row: the value text as a number and why it is missing or invalid."""
    return with_parsed_value(rows.select("file_id", "file_row", "value"), "value", "number", "value_flag", places)


def value_flags(rows: DataFrame, registry: DataFrame, aliases: DataFrame,
                allow_metrics: Sequence[str] = ()) -> DataFrame:
    """Per export row: ``missing`` / ``invalid_cast`` as parsed, else
    ``zero_from_source`` when every row of its file is missing, null or zero and its
    canonical metric is not allow-listed. The per-file test is an aggregation joined
    back (one row per file), so a huge file never lands in one task."""
    r = with_parsed_value(rows.select("file_id", "file_row", "metric", "value"), "value", "number", "flag")
    zero_like = (F.col("flag") == "missing") | (F.col("number") == 0)
    per_file = r.groupBy("file_id").agg(F.bool_and(F.coalesce(zero_like, F.lit(False))).alias("all_zero"))
    cm = canonicalize_metrics(rows.select(F.col("metric").alias("metric_text")), registry, aliases)
    r = r.join(per_file, "file_id", "left").join(
        cm.select(F.col("metric_text").alias("metric"), F.col("metric").alias("canonical")), "metric", "left")
    allowed = F.col("canonical").isin(list(allow_metrics)) if allow_metrics else F.lit(False)
    flag = F.coalesce(
        F.col("flag"),
        F.when(F.col("all_zero") & ~F.coalesce(allowed, F.lit(False)), F.lit("zero_from_source")),
    )
    return r.select("file_id", "file_row", flag.alias("value_flag"))


# --------------------------------------------------------------------- candidates

def long_candidates(rows: DataFrame) -> DataFrame:
    """Long rows in the common candidate shape (column position 0)."""
    return rows.select(
        "file_id", "file_row", F.lit(0).alias("col_no"), "vendor", "asin",
        F.col("metric").alias("metric_text"), F.col("week").alias("week_text"), "value",
        F.col("loaded_at"),
    )


def wide_candidates(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Wide cells unpivoted into the common candidate shape."""
    u = unpivot_wide(cells, headers=headers)
    return u.select(
        "file_id", "file_row", "col_no", "vendor", "asin", "metric_text",
        F.col("week_raw").alias("week_text"), "value", F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def resolve_candidates(cands: DataFrame, vendor_dim: DataFrame, registry: DataFrame,
                       aliases: DataFrame, dominant: DataFrame, metric_texts: DataFrame | None = None,
                       week_texts: DataFrame | None = None) -> DataFrame:
    """Attach keys and parsed values to candidates and drop those without a vendor,
    metric or week.

    ``vendor_code`` is the master's code for the canonical ASIN when present, else
    the cleaned export vendor; ``asin`` is the canonical ASIN (null when blank);
    metric and week come from the distinct-label lookups, built from
    ``metric_texts`` / ``week_texts`` when given (any superset of the candidates'
    texts), else from the candidates themselves."""
    metrics = canonicalize_metrics(cands if metric_texts is None else metric_texts, registry, aliases).select(
        "metric_text", F.col("metric").alias("metric"))
    weeks = resolve_weeks(cands if week_texts is None else week_texts, "week_text", dominant).select(
        "week_text", "week_start", "week_end", "week_label")
    canon = alnum_upper(F.col("asin"))
    # Values are parsed before the joins: one stage with both compiles to methods too long for the JVM to optimise.
    c = with_parsed_value(cands.withColumn("asin_c", F.when(canon != "", canon)), "value", "number", "value_flag")
    dim = vendor_dim.select(F.col("asin_key").alias("asin_c"), F.col("vendor_code").alias("m_code"),
                            F.col("vendor_name").alias("m_name"))
    c = (c.join(dim, "asin_c", "left")
          .join(F.broadcast(metrics), "metric_text", "left")  # one row per distinct spelling
          .join(F.broadcast(weeks), "week_text", "left"))
    out = c.select(
        "file_id", "file_row", "col_no", "loaded_at",
        F.coalesce(F.col("m_code"), vendor_code_clean(F.col("vendor"))).alias("vendor_code"),
        F.col("m_name").alias("vendor_name"),
        F.col("asin_c").alias("asin"),
        "metric", "week_label", "week_start", "week_end",
        F.col("number").alias("value"), "value_flag",
    )
    return out.filter(F.col("vendor_code").isNotNull() & F.col("metric").isNotNull()
                      & F.col("week_start").isNotNull())


def with_entity(df: DataFrame) -> DataFrame:
    """Add ``entity_type`` and ``entity_id`` from vendor code and ASIN."""
    return df.withColumn(
        "entity_type", F.when(F.col("asin").isNotNull(), F.lit("asin")).otherwise(F.lit("vendor"))
    ).withColumn(
        "entity_id",
        F.when(F.col("asin").isNotNull(), F.concat_ws("_", "vendor_code", "asin")).otherwise(F.col("vendor_code")),
    )


def by_fact(candidates: DataFrame) -> GroupedData:
    """``candidates`` grouped by fact key.

    Rows are dealt out before they are grouped, so each is sorted once, and by a hash of its
    key, which tells facts of one large vendor apart at the first comparison."""
    keyed = candidates.withColumn("fact_hash", F.xxhash64(*FACT_KEY))
    return keyed.repartition("fact_hash").groupBy("fact_hash", *FACT_KEY)


def deduplicate_facts(resolved: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Keep, per (vendor_code, asin, metric, week_start), the candidate of the latest
    load order, then column, then file row. ``asin`` null is a key value (vendor
    rows) since grouping treats nulls as equal. ``file_keys`` names the source files,
    unless the candidates do."""
    r = with_file_rank(resolved, file_keys)
    order = F.struct(F.col("file_rank"), F.col("col_no"), F.col("file_row"))
    payload = F.struct("vendor_name", "value", "value_flag", "file_id")
    g = by_fact(r).agg(F.max_by(payload, order).alias("k")).select(*FACT_KEY, "k.*")
    week = week_struct(F.col("week_start"))
    names = file_keys if "source_file" in file_keys.columns else resolved.select("file_id", "source_file").distinct()
    out = g.join(names.select("file_id", "source_file"), "file_id", "left").withColumns(
        {"week_label": week["week_label"], "week_end": week["week_end"]})
    out = with_entity(out).withColumn("is_valid_asin", F.length("asin") == 10)
    return out


def clean_facts(files: DataFrame, rows: DataFrame, cells: DataFrame, vendor_master: DataFrame,
                registry: DataFrame, aliases: DataFrame, tokens: Sequence[str] = (),
                keep_file_id: bool = False) -> DataFrame:
    """The deduplicated weekly fact table from long rows and wide cells."""
    resolved = fact_candidates(rows, cells, vendor_master, registry, aliases)
    facts = deduplicate_facts(resolved, file_positions(files, tokens))
    cols = FACT_COLUMNS + (["file_id"] if keep_file_id else [])
    return facts.select(*cols)


def fact_candidates(rows: DataFrame, cells: DataFrame, vendor_master: DataFrame,
                    registry: DataFrame, aliases: DataFrame, dominant: DataFrame | None = None) -> DataFrame:
    """All resolved candidates (long and wide), repeats included. ``dominant`` dates
    yearless week texts; by default it is taken from ``rows``.

    Wide candidates take their metric and week text from their column header, so
    the distinct-text lookups are built from the long rows' texts and the parsed
    headers (one row per distinct header) rather than from the unpivoted cells:
    the unpivot then runs once, for the candidates themselves."""
    headers = parse_headers(cells)
    cands = long_candidates(rows).unionByName(wide_candidates(cells, headers))
    if dominant is None:
        dominant = dominant_year(rows.select(F.col("week").alias("week_text")))
    metric_cols = headers.filter("is_metric_column")
    metric_texts = rows.select(F.col("metric").alias("metric_text")).unionByName(metric_cols.select("metric_text"))
    week_texts = rows.select(F.col("week").alias("week_text")).unionByName(
        metric_cols.select(F.col("week_raw").alias("week_text")))
    return resolve_candidates(cands, vendor_master_dim(vendor_master), registry, aliases, dominant,
                              metric_texts, week_texts)


def restated_facts(files: DataFrame, rows: DataFrame, cells: DataFrame, vendor_master: DataFrame,
                   registry: DataFrame, aliases: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Fact keys delivered by two or more files: counts of rows, files and distinct
    values, the first delivered value and the kept one with its file.

    Most facts come from one file. They are left out first, and the rest is counted where
    it lies: distinct counts in one aggregation would copy and shuffle every row three times."""
    r = with_file_rank(fact_candidates(rows, cells, vendor_master, registry, aliases), file_positions(files, tokens))
    r = r.select(*FACT_KEY, "file_id", "file_rank", "col_no", "file_row", "value", F.xxhash64(*FACT_KEY).alias("fact_hash"))
    fact = Window.partitionBy("fact_hash", *FACT_KEY)
    r = r.repartition("fact_hash").withColumns({"least": F.min("file_id").over(fact), "most": F.max("file_id").over(fact)})
    order = F.struct(F.col("file_rank"), F.col("col_no"), F.col("file_row"))
    g = r.where("least < most").groupBy("fact_hash", *FACT_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("file_id")).cast("long").alias("n_files"),
        F.size(F.collect_set("value")).cast("long").alias("n_values"),
        F.min_by(F.col("value"), order).alias("first_value"),
        F.max_by(F.struct("value", "file_id"), order).alias("kept"),
    )
    return g.select(
        *FACT_KEY, "n_rows", "n_files", "n_values", "first_value",
        F.col("kept.value").alias("kept_value"), F.col("kept.file_id").alias("kept_file_id"),
    )


# ----------------------------------------------------------------- product master

def product_dim(product_master: DataFrame) -> DataFrame:
    """Cleaned product attributes, one row per (vendor_code, asin) key; on a repeated
    key the row with the greatest product_row wins."""
    pm = product_master.select(
        F.upper(strip(F.col("vendor_code"))).alias("vendor_code"),
        alnum_upper(F.col("asin")).alias("asin"),
        "product_row",
        F.struct(
            blank_to_null(title_case(collapse_spaces(F.col("item_name")))).alias("item_name_clean"),
            blank_to_null(F.col("brand")).alias("brand"),
            blank_to_null(title_case(strip(F.col("category")))).alias("category"),
            blank_to_null(title_case(strip(F.col("sub_category")))).alias("sub_category"),
            blank_to_null(F.col("pack_size")).alias("pack_size"),
            blank_to_null(F.col("pack_unit")).alias("pack_unit"),
        ).alias("a"),
    )
    g = pm.groupBy("vendor_code", "asin").agg(F.max_by("a", "product_row").alias("a"))
    return g.select("vendor_code", "asin", "a.*")


PRODUCT_COLUMNS = ["item_name_clean", "brand", "category", "sub_category", "pack_size", "pack_unit"]


def product_attributes(facts: DataFrame, product_master: DataFrame) -> DataFrame:
    """Product attributes of every (vendor_code, asin) of the facts; nulls when the
    master lacks the key."""
    keys = facts.filter(F.col("asin").isNotNull()).select("vendor_code", "asin").distinct()
    return keys.join(product_dim(product_master), ["vendor_code", "asin"], "left").select(
        "vendor_code", "asin", *PRODUCT_COLUMNS)


# ---------------------------------------------------------------------- summaries

def ingestion_summaries(facts: DataFrame) -> DataFrame:
    """Row and distinct counts of the fact table by file, metric, vendor, ASIN, week and overall.

    Facts are first reduced to the distinct pairs of file, metric, entity and week, in one scan.
    Distinct counts only need these, which are few next to the facts: counted from the facts
    themselves, every fact would be copied once for each group and count."""
    entity, week = ["vendor_code", "asin"], ["week_label", "week_start"]
    parts = [["source_file"], ["metric"], entity, week]
    pairs = facts.groupingSets([one + other for one, other in combinations(parts, 2)], *sum(parts, [])).agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.grouping(part[0]) == 0).alias(f"has_{name}") for name, part in zip(("file", "metric", "entity", "week"), parts)])
    has_file, has_metric, has_entity, has_week = (F.col(f"has_{name}") for name in ("file", "metric", "entity", "week"))
    # All pairs of one kind hold each fact once, so rows are summed over one kind for each grain.
    grains = [
        ("file", has_file, F.col("source_file"), has_week),
        ("metric", has_metric, F.col("metric"), has_week),
        ("vendor", has_entity, F.col("vendor_code"), has_week),
        ("asin", has_entity & F.col("asin").isNotNull(), F.concat_ws("_", "vendor_code", "asin"), has_week),
        ("week", has_week, F.col("week_label"), has_entity),
        ("overall", has_week & ~has_file, F.lit(None).cast("string"), has_entity),
    ]
    of = F.explode(F.array(*[
        F.when(member, F.struct(F.lit(grain).alias("grain"), group.alias("group"), F.when(counts, F.col("n")).alias("rows")))
        for grain, member, group, counts in grains]))
    return pairs.select(of.alias("of"), *entity, "week_start", "metric").where("of IS NOT NULL").groupBy(
        F.col("of.grain").alias("grain"), F.col("of.group").alias("group")).agg(
        F.sum("of.rows").alias("rows"),
        F.count_distinct("vendor_code").alias("vendors"),
        F.count_distinct("asin").alias("asins"),
        F.count_distinct("week_start").alias("weeks"),
        F.count_distinct("metric").alias("metrics"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )


def fact_validation(rows: DataFrame, vendor_master: DataFrame, registry: DataFrame,
                    aliases: DataFrame) -> DataFrame:
    """One row of quality counts over the long export before deduplication."""
    dominant = dominant_year(rows.select(F.col("week").alias("week_text")))
    weeks = resolve_weeks(rows.select(F.col("week").alias("week_text")), "week_text", dominant)
    r = rows.join(weeks.select(F.col("week_text").alias("week"), "week_start"), "week", "left")
    base = with_parsed_value(r, "value", "number", "flag")
    counts = base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("metric").isNull() | (strip(F.col("metric")) == "")).alias("null_metric"),
        F.count_if(F.col("asin").isNull() | (strip(F.col("asin")) == "")).alias("missing_asin"),
        F.count_if(F.col("week_start").isNull()).alias("unmapped_week"),
        F.count_if(F.col("flag").isNotNull()).alias("bad_value"),
    )
    keyed = resolve_candidates(long_candidates(rows), vendor_master_dim(vendor_master), registry,
                               aliases, dominant)
    dup = (keyed.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("duplicate_rows")))
    distinct_rows = rows.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    out = counts.crossJoin(dup).crossJoin(distinct_rows)  # one-row tables
    return out.select(
        "rows", "null_metric", "missing_asin", "unmapped_week", "bad_value",
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
    )


def new_metrics(rows: DataFrame, cells: DataFrame, registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical metrics seen in long or wide exports that the registry lacks, with
    the rows carrying them and the alphabetically least raw text."""
    long_t = rows.select(F.col("metric").alias("metric_text")).filter(F.col("metric_text").isNotNull())
    wide_t = unpivot_wide(cells).select("metric_text")
    texts = long_t.unionByName(wide_t)
    per_text = texts.groupBy("metric_text").agg(F.count(F.lit(1)).alias("n"))
    cm = canonicalize_metrics(per_text, registry, aliases)
    j = per_text.join(cm, "metric_text", "inner")
    j = j.join(registry.select(F.col("metric_name").alias("metric")), "metric", "left_anti")
    return j.groupBy("metric").agg(
        F.sum("n").cast("long").alias("rows"), F.min("metric_text").alias("example_text"))


def calendar_grains(facts: DataFrame) -> DataFrame:
    """Year, month and quarter grains of each fact's week start."""
    ws = F.col("week_start")
    return facts.select(
        *FACT_KEY,
        F.year(ws).alias("year"),
        F.month(ws).alias("month"),
        F.date_format(ws, "yyyy-MM").alias("year_month"),
        F.when(ws.isNotNull(), F.concat(F.lit("Q"), F.quarter(ws).cast("string"))).alias("quarter"),
        F.when(ws.isNotNull(), F.concat(F.year(ws).cast("string"), F.lit("-Q"),
                                        F.quarter(ws).cast("string"))).alias("year_quarter"),
    )
