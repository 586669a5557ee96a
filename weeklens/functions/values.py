"""Export value text to numbers, and shared numeric helpers.

The parser is an expression over the raw column, so it runs in whole-stage code
generation on every executor; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklens.functions.text import strip

# Value tokens that mean "no value" in vendor exports (compared case-insensitively
# after trimming).
MISSING_TOKENS = ["", "n/a", "na", "-", "#div/0!", "null", "none"]

# A plain decimal number: optional sign, ASCII digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The same with nothing behind it, not even a line end.
ONLY_NUMBER = PLAIN_NUMBER[:-1] + r"\z"

# Contract numbers may also spell the IEEE specials.
FLOAT_TEXT = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|infinity|nan)$"


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals the way NumPy does: scale, round half to even, unscale.
    From 1e15 on a double is a multiple of 1/8, so three places or more change nothing there."""
    scale = float(10**places)
    return F.when(F.abs(c) < 1e15, F.rint(c * scale) / scale).otherwise(c)


def with_parsed_value(df: DataFrame, raw: str, number: str = "number", flag: str = "value_flag",
                      places: int | None = 4) -> DataFrame:
    """Add ``number`` and ``flag`` columns parsed from the export value text ``raw``.

    Blank, null and the missing tokens give flag ``missing``. Otherwise commas, the
    currency symbols ``$ € £`` and white space are removed; a text wholly in
    parentheses is negated; a trailing ``%`` divides by 100; what remains must be a
    plain decimal number, else flag ``invalid_cast``. Numbers are rounded to
    ``places`` decimals (half to even). Each step is its own projection, so the
    expression tree stays linear in the number of steps. Texts that are plain numbers
    already, most of an export, skip the clean-up: it sees null for them."""
    tmp = [f"__pv{i}" for i in range(6)]
    t, s0, s1, s2, s3, plain = tmp
    out = df.withColumn(plain, F.coalesce(F.col(raw).rlike(ONLY_NUMBER), F.lit(False)))
    out = out.withColumn(t, strip(F.when(~F.col(plain), F.col(raw))))
    out = out.withColumn(s0, F.regexp_replace(F.col(t), r"(?U)[,$€£\s]", ""))
    out = out.withColumn(s1, F.struct(F.col(s0).endswith("%").alias("pct"),
                                      F.regexp_replace(F.col(s0), r"%$", "").alias("s")))
    out = out.withColumn(s2, F.struct(
        F.col(s1)["pct"].alias("pct"), F.col(s1)["s"].rlike(r"^\(.*\)$").alias("neg"),
        F.regexp_replace(F.col(s1)["s"], r"^\((.*)\)$", "$1").alias("s")))
    out = out.withColumn(s3, F.struct(
        (F.col(s2)["pct"] | F.col(s2)["s"].endswith("%")).alias("pct"), F.col(s2)["neg"].alias("neg"),
        F.regexp_replace(F.col(s2)["s"], r"%$", "").alias("s")))
    v = F.col(s3)
    missing = F.col(raw).isNull() | F.lower(F.col(t)).isin(MISSING_TOKENS)
    ok = v["s"].rlike(PLAIN_NUMBER)
    num = v["s"].try_cast("double")
    num = F.when(v["neg"], -num).otherwise(num)
    num = F.when(v["pct"], num / 100.0).otherwise(num)
    out = out.withColumn(flag, F.when(missing, F.lit("missing")).when(~ok, F.lit("invalid_cast")))
    out = out.withColumn(number, F.when(F.col(plain), F.col(raw).try_cast("double")).when(F.col(flag).isNull(), num))
    if places is not None:
        out = out.withColumn(number, round_half_even(F.col(number), places))
    return out.drop(*tmp)


def parse_float_text(raw: Column) -> Column:
    """Trimmed text read as a double: decimal numbers, and ``inf``, ``infinity``,
    ``nan`` in any case. Numbers too large for a double become signed infinity.
    Anything else, empty or null gives null."""
    t = F.lower(strip(raw))
    ok = t.rlike(FLOAT_TEXT)
    sign = F.when(t.startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    body = F.regexp_replace(t, r"^[+-]", "")
    special = (
        F.when(body.isin("inf", "infinity"), sign * F.lit(float("inf")))
        .when(body == "nan", F.lit(float("nan")))
    )
    return F.when(ok, F.coalesce(special, t.try_cast("double")))


def clip_nonnull(c: Column, lo: Column, hi: Column) -> Column:
    """Clip ``c`` to ``[lo, hi]`` keeping nulls null (``least``/``greatest`` skip nulls)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo), hi))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null on a zero or null divisor (never raises under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def inverse_normal_cdf(p: Column) -> Column:
    """Inverse standard normal CDF by Wichura's algorithm AS 241 (PPND16), as a Spark
    expression. Accurate to about 1e-16 for p in (0, 1); null outside."""
    # Coefficients of AS 241 (Applied Statistics 37(3), 1988), in published order.
    a = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
         13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
         33430.575583588128105, 2509.0809287301226727]
    b = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
         21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
         5226.495278852545925]
    c = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
         3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
         0.0227238449892691845833, 7.7454501427834140764e-4]
    d = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
         0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
         1.05075007164441684324e-9]
    e = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
         0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
         2.71155556874348757815e-5, 2.01033439929228813265e-7]
    f = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
         7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
         2.04426310338993978564e-15]

    def poly(coef, x):
        acc = F.lit(coef[-1])
        for k in reversed(coef[:-1]):
            acc = acc * x + F.lit(k)
        return acc

    q = p - 0.5
    r_central = 0.180625 - q * q
    central = q * poly(a, r_central) / poly(b, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    r1 = r_tail - 1.6
    r2 = r_tail - 5.0
    tail_mag = F.when(r_tail <= 5.0, poly(c, r1) / poly(d, r1)).otherwise(poly(e, r2) / poly(f, r2))
    tail = F.when(q < 0, -tail_mag).otherwise(tail_mag)
    valid = (p > 0) & (p < 1)
    return F.when(valid, F.when(F.abs(q) <= 0.425, central).otherwise(tail))
