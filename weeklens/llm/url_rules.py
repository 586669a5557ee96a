"""Allow and block rules for web addresses, applied by one sorted sweep.

A host read backwards turns "this host and all its subdomains" into a key prefix, so
each rule covers an interval of keys. Addresses and the ends of these intervals are
sorted together; since intervals nest, the rule on top of the stack after an interval
opens is that rule, and after it closes the one around it. The last such entry before an
address is its rule. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklens.sources.tables import read_table

RULE_SCHEMA = "host string, path string, verdict string"
#: The site rules of the page crawl: host, start of the path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_SLICE_ROWS = 250_000


def _backwards(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; an empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _turns(rules: DataFrame) -> DataFrame:
    """(key, turn, top): where each rule's interval opens and closes, and the rule on top after it."""
    # '?' ends the path part of a key, as no path has one; '/' and '@' are the next characters after '.' and '?'
    rules = rules.dropDuplicates(["host", "path"]).select(
        F.concat("path", F.lit("?"), _backwards(F.col("host"))).alias("key"), "path", _backwards(F.col("host")).alias("back"),
        F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("top"))
    labels = F.split("back", r"\.")
    around = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                                   lambda n: F.concat("path", F.lit("?"), F.array_join(F.slice(labels, 1, n - 1), "."), F.when(n > 1, ".").otherwise(""))))
    outer = (rules.where("back <> ''").select("key", around.alias("_outer"))
             .join(rules.select(F.col("key").alias("_outer"), F.col("top").alias("outer")), "_outer")
             .groupBy("key").agg(F.max("outer").alias("outer")))
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.when(F.col("back") == "", "@").otherwise("/"))
    closed = rules.join(outer, "key", "left").select(after.alias("key"), F.lit(0).alias("turn"), F.length("back").alias("depth"),
                                                     F.struct(F.col("outer").alias("rule")).alias("top"))
    opened = rules.select("key", F.lit(1).alias("turn"), F.length("back").alias("depth"), F.struct(F.col("top").alias("rule")).alias("top"))
    return opened.unionByName(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of each row of ``pages`` (page_id, url).

    A rule (host, path, verdict) fits its host and all subdomains if the address's path
    starts with its path. The longest that fits decides, by the length of host and path
    together, then of the host; without one the verdict is ``otherwise`` and the rule null.
    A null address, or one without ``://``, has an empty host and path and fits no rule that
    names a path. Repeated rows are judged one by one.

    Addresses are dealt out evenly over slices, whatever their host; each slice holds the
    two ends of every rule. The list of rules is configuration, small beside the pages."""
    slices = 16 + pages.count() // _SLICE_ROWS
    sizes = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    fitting = F.filter(F.array(*[F.lit(n) for n in sizes]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.transform(fitting, lambda n: F.concat(F.substring("path", F.lit(1), n), F.lit("?"), _backwards(F.col("host"))))
    urls = urls.select("*", F.pmod(F.hash("row"), F.lit(slices)).alias("slice"), F.explode_outer(keys).alias("key"),
                       F.lit(2).alias("turn"))
    turns = _turns(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    order = Window.partitionBy("slice").orderBy("key", "turn", F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(turns, allowMissingColumns=True).withColumn("active", F.last("top", ignorenulls=True).over(order))
    best = F.max("active.rule")
    return (swept.where("turn = 2").groupBy("slice", "row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl's site rules applied to the address of every page."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA))


PAGE_VERDICTS_SQL = """
WITH rules(h, p, v) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
     urls AS (SELECT page_id, row_number() OVER () AS n,
        translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path FROM pages),
     fits AS (SELECT n, h || p AS rule, v, row_number() OVER (PARTITION BY n ORDER BY length(h || p) DESC, length(h) DESC) AS k
        FROM urls JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p))
SELECT page_id, host, path, rule, coalesce(v, 'allow') AS verdict FROM urls LEFT JOIN fits ON urls.n = fits.n AND k = 1
"""
