"""Week calendar expressions.

Weeks run Sunday to Saturday. Week ``n`` of year ``Y`` starts ``n - 1`` weeks after
the Sunday on or before 1 January ``Y`` and exists only if that start lies in year
``Y``; its label is ``YYYYWnn`` with the start's year. All arithmetic is on dates,
so resolving a week is a pure column expression (no calendar table, no join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Week spellings accepted by the resolver (all matched on trimmed, lower-cased text).
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
DATE_RANGE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s*-\s*(\d{1,2})/(\d{1,2})/(\d{4})$"
YEAR_W_NUM = r"^(\d{4})-?w(\d{1,2})$"  # 2024W05, 2024-W05
W_NUM_YEAR = r"^(?:wk|w)\s*(\d{1,2})\s+(\d{4})$"  # W05 2024, wk5 2024
SIX_DIGITS = r"^(\d{4})(\d{2})$"  # 202405
WEEK_ONLY = r"^week\s*(\d{1,2})$"  # Week 5 (no year)


def sunday_on_or_before(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def year_first_sunday(year: Column) -> Column:
    """The Sunday on or before 1 January of ``year`` (null for a year outside 1-9999)."""
    jan1 = F.try_to_date(F.format_string("%04d-01-01", year), "yyyy-MM-dd")
    return sunday_on_or_before(jan1)


def week_struct(start: Column) -> Column:
    """``struct(week_start, week_end, week_label, fiscal_year, fiscal_week)`` of the
    week starting on the Sunday ``start`` (all null when ``start`` is null)."""
    year = F.year(start)
    num = (F.datediff(start, year_first_sunday(year)) / 7 + 1).cast("int")
    label = F.concat(year.cast("string"), F.lit("W"), F.lpad(num.cast("string"), 2, "0"))
    return F.struct(
        start.alias("week_start"),
        F.date_add(start, 6).alias("week_end"),
        F.when(start.isNotNull(), label).alias("week_label"),
        F.when(start.isNotNull(), year).alias("fiscal_year"),
        F.when(start.isNotNull(), num).alias("fiscal_week"),
    )


def week_start_of_date(d: Column) -> Column:
    return sunday_on_or_before(d)


def week_start_of_year_num(year: Column, num: Column) -> Column:
    """Start of week ``num`` of ``year``, null when that week does not exist."""
    start = F.date_add(year_first_sunday(year), (num - 1) * 7)
    return F.when((num >= 1) & (F.year(start) == year), start)


def _date_from_parts(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(
        F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int")), "yyyy-MM-dd"
    )


def week_kind(text: Column) -> Column:
    """Which spelling rule a trimmed week text matches first (null if none)."""
    t = F.lower(text)
    return (
        F.when(t.rlike(ISO_DATE), F.lit("iso_date"))
        .when(t.rlike(DATE_RANGE), F.lit("range"))
        .when(t.rlike(YEAR_W_NUM) | t.rlike(W_NUM_YEAR) | t.rlike(SIX_DIGITS), F.lit("year_week"))
        .when(t.rlike(WEEK_ONLY), F.lit("week_only"))
    )


def week_start_of_text(text: Column, dominant_year: Column) -> Column:
    """Sunday start of the week a trimmed week text denotes; null if unresolvable.

    Rules in order: ISO date ``YYYY-MM-DD`` (the week holding it); range
    ``M/D/YYYY-M/D/YYYY`` (the week holding its first date); year and number
    (``YYYYWnn``, ``YYYY-Wnn``, ``Wnn YYYY``, ``wknn YYYY``, ``YYYYnn``);
    ``Week n`` with ``dominant_year``. A week number the year lacks gives null."""
    t = F.lower(text)
    iso = week_start_of_date(
        _date_from_parts(F.regexp_extract(t, ISO_DATE, 1), F.regexp_extract(t, ISO_DATE, 2),
                         F.regexp_extract(t, ISO_DATE, 3))
    )
    rng = week_start_of_date(
        _date_from_parts(F.regexp_extract(t, DATE_RANGE, 3), F.regexp_extract(t, DATE_RANGE, 1),
                         F.regexp_extract(t, DATE_RANGE, 2))
    )
    yw = (
        F.when(t.rlike(YEAR_W_NUM), F.struct(F.regexp_extract(t, YEAR_W_NUM, 1).alias("y"),
                                              F.regexp_extract(t, YEAR_W_NUM, 2).alias("n")))
        .when(t.rlike(W_NUM_YEAR), F.struct(F.regexp_extract(t, W_NUM_YEAR, 2).alias("y"),
                                             F.regexp_extract(t, W_NUM_YEAR, 1).alias("n")))
        .when(t.rlike(SIX_DIGITS), F.struct(F.regexp_extract(t, SIX_DIGITS, 1).alias("y"),
                                             F.regexp_extract(t, SIX_DIGITS, 2).alias("n")))
    )
    year_week = week_start_of_year_num(yw["y"].cast("int"), yw["n"].cast("int"))
    week_only = week_start_of_year_num(dominant_year.cast("int"),
                                       F.regexp_extract(t, WEEK_ONLY, 1).cast("int"))
    kind = week_kind(text)
    return (
        F.when(kind == "iso_date", iso)
        .when(kind == "range", rng)
        .when(kind == "year_week", year_week)
        .when(kind == "week_only", week_only)
    )


def normalize_week_label(text: Column) -> Column:
    """Rewrite ``YYYY W n``, ``YYYY-Wn``, ``YYYYWn`` (one or two digits, any case) or
    ``YYYYnn`` to ``YYYYWnn``; week numbers outside 1-53 and other forms give null.
    No calendar lookup is made."""
    t = F.lower(text)
    pat = r"^(\d{4})(?:\s+|-)?w\s*(\d{1,2})$"
    year = F.when(t.rlike(pat), F.regexp_extract(t, pat, 1)).when(
        t.rlike(SIX_DIGITS), F.regexp_extract(t, SIX_DIGITS, 1))
    num = F.when(t.rlike(pat), F.regexp_extract(t, pat, 2)).when(
        t.rlike(SIX_DIGITS), F.regexp_extract(t, SIX_DIGITS, 2)).cast("int")
    return F.when((num >= 1) & (num <= 53),
                  F.concat(year, F.lit("W"), F.lpad(num.cast("string"), 2, "0")))


def with_week(df: DataFrame, text: str, dominant_year: str | None = None, prefix: str = "") -> DataFrame:
    """Add ``week_start``, ``week_end``, ``week_label``, ``fiscal_year`` and
    ``fiscal_week`` (prefixed by ``prefix``) resolved from the week text column
    ``text`` by the rules of :func:`week_start_of_text`.

    Each step (normalised text, matched rule, date or year and number, start, label
    parts) is its own flat projection, so generated code stays small and compiles."""
    tmp = ["__wk_t", "__wk_kind", "__wk_d", "__wk_y", "__wk_n", "__wk_s", "__wk_fy", "__wk_fn"]
    t, kind, d, y, n, st, fy, fn = tmp
    dom = F.col(dominant_year).cast("int") if dominant_year else F.lit(None).cast("int")
    out = df.withColumn(t, F.lower(F.regexp_replace(F.col(text), r"(?U)^\s+|\s+$", "")))
    out = out.withColumn(kind, week_kind(F.col(t)))
    tc, kc = F.col(t), F.col(kind)
    out = out.withColumn(d, F.when(kc == "iso_date", F.try_to_date(tc, "yyyy-MM-dd")).when(
        kc == "range", F.try_to_date(F.regexp_extract(tc, r"^(\d{1,2}/\d{1,2}/\d{4})", 1), "M/d/yyyy")))
    yw_y = (F.when(tc.rlike(YEAR_W_NUM), F.regexp_extract(tc, YEAR_W_NUM, 1))
            .when(tc.rlike(W_NUM_YEAR), F.regexp_extract(tc, W_NUM_YEAR, 2))
            .when(tc.rlike(SIX_DIGITS), F.regexp_extract(tc, SIX_DIGITS, 1)))
    yw_n = (F.when(tc.rlike(YEAR_W_NUM), F.regexp_extract(tc, YEAR_W_NUM, 2))
            .when(tc.rlike(W_NUM_YEAR), F.regexp_extract(tc, W_NUM_YEAR, 1))
            .when(tc.rlike(SIX_DIGITS), F.regexp_extract(tc, SIX_DIGITS, 2)))
    out = out.withColumn(y, F.when(kc == "year_week", yw_y.try_cast("int")).when(kc == "week_only", dom))
    out = out.withColumn(n, F.when(kc == "year_week", yw_n.try_cast("int")).when(
        kc == "week_only", F.regexp_extract(tc, WEEK_ONLY, 1).try_cast("int")))
    out = out.withColumn(st, F.when(F.col(d).isNotNull(), sunday_on_or_before(F.col(d))).otherwise(
        week_start_of_year_num(F.col(y), F.col(n))))
    out = out.withColumn(fy, F.year(F.col(st)))
    out = out.withColumn(fn, (F.datediff(F.col(st), year_first_sunday(F.col(fy))) / 7 + 1).cast("int"))
    out = out.withColumn(prefix + "week_start", F.col(st))
    out = out.withColumn(prefix + "week_end", F.date_add(F.col(st), 6))
    out = out.withColumn(prefix + "week_label", F.when(F.col(st).isNotNull(), F.concat(
        F.col(fy).cast("string"), F.lit("W"), F.lpad(F.col(fn).cast("string"), 2, "0"))))
    out = out.withColumn(prefix + "fiscal_year", F.col(fy))
    out = out.withColumn(prefix + "fiscal_week", F.col(fn))
    return out.drop(*tmp)
