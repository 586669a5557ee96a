"""What was delivered when: the week calendar, coverage per vendor and week, late files,
week spellings and reported totals against the sum of the ASINs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.text import strip
from weeklens.functions.values import round_half_even, safe_div
from weeklens.functions.weeks import sunday_on_or_before, week_kind, week_struct
from weeklens.operators.ingest import FACT_KEY, dominant_year, file_order_key, parse_headers, resolve_weeks

# Metrics whose vendor total is the sum over the vendor's ASINs.
ADDITIVE_METRICS = ("Product_GMS", "Net_Ordered_Units", "GV", "Deal_GMS", "CP", "Customer_Returns",
                    "Total_Inventory_Units")


def weekly_calendar(facts: DataFrame) -> DataFrame:
    """Every week from the first to the last fact, weeks without facts included, with its
    label, fiscal year and number, and the month and quarter of its Sunday."""
    span = facts.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    start = F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS")))
    w = span.select(start.alias("s")).select(week_struct(F.col("s")).alias("w")).select("w.*")
    return w.select("week_label", "week_start", "week_end", "fiscal_year", "fiscal_week",
                    F.month("week_start").alias("month"),
                    F.concat(F.lit("Q"), F.quarter("week_start").cast("string")).alias("quarter"))


def vendor_week_coverage(facts: DataFrame) -> DataFrame:
    """Per vendor and week, the share of the vendor's ASINs and metrics with a value, and
    for how many weeks the vendor has been silent.

    Facts are first reduced to one row per vendor, week and ASIN (or metric), so a large
    vendor is spread by its ASINs. Vendors meet every week of the table: the weeks are one
    array, as long as the calendar."""
    weeks = facts.agg(F.collect_set("week_start").alias("weeks"))
    out = facts.select("vendor_code").distinct().crossJoin(F.broadcast(weeks)).select(
        "vendor_code", F.explode("weeks").alias("week_start"))
    for col, name in (("asin", "asins"), ("metric", "metrics")):
        seen = facts.filter(F.col(col).isNotNull()).groupBy("vendor_code", col, "week_start").agg(
            F.bool_or(F.col("value").isNotNull()).alias("usable"))
        total = seen.groupBy("vendor_code").agg(F.count_distinct(col).alias(name))
        week = seen.filter("usable").groupBy("vendor_code", "week_start").agg(
            F.count(F.lit(1)).alias(f"{name}_delivered"))
        out = out.join(total, "vendor_code", "left").join(week, ["vendor_code", "week_start"], "left")
    out = out.fillna(0, ["asins", "asins_delivered", "metrics", "metrics_delivered"])
    so_far = Window.partitionBy("vendor_code").orderBy("week_start")
    latest = F.max(F.when(F.col("metrics_delivered") > 0, F.col("week_start"))).over(so_far)
    return out.select(
        "vendor_code", "week_start", "asins", "asins_delivered",
        safe_div(F.col("asins_delivered"), F.col("asins")).alias("asin_share"), "metrics", "metrics_delivered",
        safe_div(F.col("metrics_delivered"), F.col("metrics")).alias("metric_share"),
        (F.datediff("week_start", latest) / 7).cast("int").alias("silent_weeks"))


def late_arrivals(files: DataFrame, candidates: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Per export file: how many weeks after its newest week it arrived, and how many facts
    it added or changed on arrival.

    Each file's rows for a fact are reduced to the file's last one. Files are then replayed
    per fact in order of arrival; the fact changes when a file outranks all earlier ones
    and brings another value."""
    arrival = files.select("file_id", "received_at").join(file_order_key(files, tokens), "file_id")
    own = candidates.groupBy("file_id", *FACT_KEY).agg(
        F.max_by("value", F.struct("col_no", "file_row")).alias("value")).join(arrival, "file_id")
    earlier = (Window.partitionBy(*FACT_KEY).orderBy("received_at", "file_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    own = own.withColumn("held", F.max(F.struct("file_rank", "value")).over(earlier))
    changed = (F.col("file_rank") > F.col("held.file_rank")) & ~F.col("value").eqNullSafe(F.col("held.value"))
    per_file = own.groupBy("file_id").agg(
        F.max("week_start").alias("newest_week"), F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("held").isNull()).alias("new_facts"), F.count_if(changed).alias("changed_facts"))
    arrived = sunday_on_or_before(F.to_date("received_at"))
    return files.select("file_id", "file_name", "received_at").join(per_file, "file_id", "left").fillna(
        0, ["facts", "new_facts", "changed_facts"]).select(
        "file_id", "file_name", "newest_week", (F.datediff(arrived, "newest_week") / 7).cast("int").alias("weeks_late"),
        "facts", "new_facts", "changed_facts")


def week_synonym_audit(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Every week spelling of long rows and wide headers, the week it is taken for, and how
    often and in how many files it occurs."""
    headers = parse_headers(cells).filter("is_metric_column").select("header", F.col("week_raw").alias("week_text"))
    long_use = rows.filter(F.col("week").isNotNull()).groupBy(F.col("week").alias("week_text"), "file_id").agg(
        F.count(F.lit(1)).alias("rows"))
    wide_use = cells.select("file_id", "header").distinct().join(headers, "header").select(
        "week_text", "file_id", F.lit(0).cast("long").alias("rows"))
    use = long_use.unionByName(wide_use).groupBy("week_text").agg(
        F.sum("rows").alias("long_rows"), F.count_distinct("file_id").alias("files"))
    wide = headers.groupBy("week_text").agg(F.count(F.lit(1)).alias("wide_headers"))
    weeks = resolve_weeks(use, "week_text", dominant_year(rows.select(F.col("week").alias("week_text"))))
    same = weeks.filter(F.col("week_start").isNotNull()).groupBy("week_start").agg(F.count(F.lit(1)).alias("spellings"))
    inferred = F.col("week_start").isNotNull() & F.coalesce(
        week_kind(strip(F.col("week_text"))) == "week_only", F.lit(False))
    return use.join(weeks, "week_text").join(wide, "week_text", "left").join(same, "week_start", "left").select(
        "week_text", "week_label", "week_start", inferred.alias("year_inferred"), "long_rows",
        F.coalesce("wide_headers", F.lit(0).cast("long")).alias("wide_headers"), "files", "spellings")


def week_synonyms(calendar: DataFrame) -> DataFrame:
    """Every usual spelling of the weeks of ``calendar`` and the week it stands for.

    A spelling without a year fits several weeks; the earliest one owns it, and ``weeks``
    says how many share it."""
    day = lambda c: F.date_format(c, "MM/dd/yyyy")
    year, n = F.col("fiscal_year").cast("string"), F.col("fiscal_week").cast("string")
    nn = F.lpad(n, 2, "0")
    text = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    first, last = day("week_start"), day("week_end")
    spellings = F.array(
        text(first, "-", last), text(first, " - ", last), text(first, " \u2013 ", last), text("W", nn, " ", year), text(year, "-W", nn),
        text(year, "W", nn), text("Week ", nn), text("Week ", nn, " ", year), text("Week ", n, " ", year),
        text("Week ", nn, " ", year, " ", F.col("quarter")))
    each = calendar.select(F.explode(F.array_distinct(spellings)).alias("week_text"), "week_label", "week_start", "week_end")
    return each.groupBy("week_text").agg(F.min_by(F.struct("week_label", "week_start", "week_end"), "week_start").alias("w"),
                                         F.count(F.lit(1)).alias("weeks")).select("week_text", "w.*", "weeks")


def resolve_with_synonyms(week_texts: DataFrame, synonyms: DataFrame, dominant: DataFrame) -> DataFrame:
    """``week_text``, ``week_start`` and ``listed`` of each distinct text: looked up in ``synonyms``, and only
    texts that are missing there, or shared by several weeks, are resolved by rules."""
    texts = week_texts.select("week_text").where("week_text IS NOT NULL").distinct()
    listed = synonyms.where("weeks = 1").select("week_text", "week_start")
    found = texts.join(listed, "week_text").withColumn("listed", F.lit(True))
    rest = resolve_weeks(texts.join(listed, "week_text", "left_anti"), "week_text", dominant)
    return found.unionByName(rest.select("week_text", "week_start", F.lit(False).alias("listed")))


def sales_bridge(facts: DataFrame, sales: str = "Product_GMS", units: str = "Net_Ordered_Units") -> DataFrame:
    """Each vendor's weekly sales change against the same week a year (364 days) before, by its causes.

    An ASIN without sales in the earlier week is new, one without sales now is lost. Where
    units are known for both weeks, their change at the earlier price is volume, and the rest
    is price. What remains is other. Both weeks of an ASIN meet in one aggregation, so a
    large vendor is spread by its ASINs."""
    value = lambda m: F.max(F.when(F.col("metric") == m, F.col("value")))
    week = facts.where(F.col("asin").isNotNull() & F.col("value").isNotNull() & F.col("metric").isin(sales, units)).groupBy(
        "vendor_code", "asin", "week_start").agg(value(sales).alias("g"), value(units).alias("u"))
    both = F.explode(F.array(F.struct(F.col("week_start").alias("week"), F.struct("g", "u").alias("now"), F.lit(None).cast(
        "struct<g:double,u:double>").alias("then")), F.struct(F.date_add("week_start", 364).alias("week"), F.lit(None).cast(
            "struct<g:double,u:double>").alias("now"), F.struct("g", "u").alias("then"))))
    pair = week.select("vendor_code", "asin", both.alias("w")).groupBy("vendor_code", "asin", F.col("w.week").alias("week_start")).agg(
        *[F.max(f"w.{at}.{c}").alias(f"{c}{k}") for k, at in enumerate(("then", "now")) for c in ("g", "u")])
    g0, g1, u0, u1 = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("g0", "g1", "u0", "u1"))
    change = g1 - g0
    volume = (u1 - u0) * safe_div(g0, u0)
    cause = F.when(g0 == 0, "new").when(g1 == 0, "lost").when((u0 > 0) & (u1 > 0), "both").otherwise("other")
    parts = pair.select("vendor_code", "week_start", "g0", "g1", change.alias("change"), volume.alias("volume"), cause.alias("cause"))
    total = lambda amount, *causes: F.sum(F.when(F.col("cause").isin(*causes), amount).otherwise(0.0)) if causes else F.sum(F.coalesce(amount, F.lit(0.0)))
    amounts = {
        "gms": total(F.col("g1")), "gms_before": total(F.col("g0")), "change": total(F.col("change")),
        "new_part": total(F.col("change"), "new"), "lost_part": total(F.col("change"), "lost"), "volume_part": total(F.col("volume"), "both"),
        "price_part": total(F.col("change") - F.col("volume"), "both"), "other_part": total(F.col("change"), "other")}
    out = parts.groupBy("vendor_code", "week_start").agg(F.count("g0").alias("n0"), F.count("g1").alias("n1"), *[a.alias(c) for c, a in amounts.items()])
    return out.where("n0 > 0 AND n1 > 0").select("vendor_code", "week_start", *[round_half_even(F.col(c), 4).alias(c) for c in amounts])


def total_reconciliation(facts: DataFrame, metrics: Sequence[str] = ADDITIVE_METRICS) -> DataFrame:
    """Reported vendor totals (facts without an ASIN) against the sum of the vendor's ASINs."""
    asin = F.col("asin")
    g = facts.filter(F.col("value").isNotNull() & F.col("metric").isin(list(metrics))).groupBy(
        "vendor_code", "metric", "week_start").agg(
        F.max(F.when(asin.isNull(), F.col("value"))).alias("reported_total"),
        F.sum(F.when(asin.isNotNull(), F.col("value"))).alias("asin_total"), F.count("asin").alias("asins"))
    g = g.withColumn("gap", round_half_even(F.col("reported_total") - F.col("asin_total"), 4))
    return g.select("vendor_code", "metric", "week_start", "reported_total", "asin_total", "asins", "gap",
                    safe_div(F.col("gap"), F.abs("reported_total")).alias("gap_share"))
