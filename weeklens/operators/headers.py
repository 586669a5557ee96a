"""Raw header lines of export files: their delimiter and clean, unique column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.functions.text import strip

#: Delimiters by preference.
DELIMITERS = (",", "\t", ";", "|")
_ESCAPE, _KEPT, _CUT = "\u0001", "\u0001a", "\u0001b"


def _outside_quotes(line: Column, change: Column | None = None) -> Column:
    """``line`` with what stands outside double quotes replaced by ``change``, or that part alone."""
    parts = F.split(line, '"')
    if change is None:
        return F.array_join(F.filter(parts, lambda _, i: i % 2 == 0), '"')
    return F.array_join(F.transform(parts, lambda p, i: F.when(i % 2 == 0, F.replace(p, change, F.lit(_CUT))).otherwise(p)), '"')


def delimiter_of(line: Column) -> Column:
    """Of comma, tab, semicolon and pipe the one that occurs most often outside double quotes; comma if none does."""
    bare = _outside_quotes(line)
    scores = [F.struct((F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit("")))).alias("n"), F.lit(-i).alias("i"), F.lit(d).alias("d"))
              for i, d in enumerate(DELIMITERS)]
    return F.array_max(F.array(*scores))["d"]


def _unquoted(piece: Column) -> Column:
    text = strip(piece)
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, strip(inner)).otherwise(text)


def file_headers(files: DataFrame) -> DataFrame:
    """One row for each column of each file's ``header_line``: its 0-based position, the delimiter and the name.

    Names lose outer white space and quotes. Empty ones become ``Unnamed: N``. Where a name
    stands several times in a file, the later ones get the suffixes ``.1``, ``.2`` and so on,
    without those that other columns already have."""
    lines = files.select("file_id", F.replace("header_line", F.lit(_ESCAPE), F.lit(_KEPT)).alias("line"))
    lines = lines.withColumn("delimiter", delimiter_of(F.col("line")))
    pieces = F.split(_outside_quotes(F.col("line"), F.col("delimiter")), _CUT)
    cols = lines.select("file_id", "delimiter", F.posexplode(pieces).alias("position", "piece"))
    name = _unquoted(F.replace("piece", F.lit(_KEPT), F.lit(_ESCAPE)))
    cols = cols.select("file_id", "position", "delimiter", name.alias("name")).withColumn(
        "name", F.when(F.col("name") == "", F.concat(F.lit("Unnamed: "), F.col("position").cast("string"))).otherwise(F.col("name")))
    cols = cols.withColumn("nth", F.row_number().over(Window.partitionBy("file_id", "name").orderBy("position")) - 1)
    # names that look like another one with a suffix, by that name
    suffix = F.regexp_extract("name", r"\.([1-9][0-9]*)$", 1)
    taken = cols.where(suffix != "").select(
        "file_id", F.expr(r"left(name, length(name) - length(regexp_extract(name, '\\.([1-9][0-9]*)$', 1)) - 1)").alias("name"),
        suffix.try_cast("long").alias("n")).groupBy("file_id", "name").agg(F.array_sort(F.collect_set("n")).alias("taken"))
    free = F.aggregate(F.coalesce("taken", F.array().cast("array<bigint>")), F.col("nth").cast("long"), lambda n, t: F.when(t <= n, n + 1).otherwise(n))
    return cols.join(taken, ["file_id", "name"], "left").select(
        "file_id", F.col("position").cast("int").alias("position"), "delimiter",
        F.when(F.col("nth") > 0, F.concat("name", F.lit("."), free.cast("string"))).otherwise(F.col("name")).alias("header"))
