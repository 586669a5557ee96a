"""Column functions against plain-Python statements of the same rules."""

import datetime as dt
import math
import re
import statistics

from pyspark.sql import functions as F

from weeklens.functions.text import metric_key, title_case
from weeklens.functions.values import inverse_normal_cdf, parse_float_text, with_parsed_value
from weeklens.functions.weeks import normalize_week_label, with_week

MISSING = {"", "n/a", "na", "-", "#div/0!", "null", "none"}


def py_parse(v):
    if v is None or v.strip().lower() in MISSING:
        return None, "missing"
    s = re.sub(r"[,$€£\s]", "", v.strip())
    pct = s.endswith("%")
    if pct:
        s = s[:-1]
    neg = bool(re.fullmatch(r"\(.*\)", s))
    if neg:
        s = s[1:-1]
    if not pct and s.endswith("%"):
        pct, s = True, s[:-1]
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return None, "invalid_cast"
    x = float(s)
    x = -x if neg else x
    x = x / 100 if pct else x
    return round(x * 1e4) / 1e4, None


VALUES = ["1234.56", "1,234.56", "$1,234.56", "(12.30)", "45.6%", "45.60 %", "0.456", "n/a", "-", "#DIV/0!",
          "null", "", "  ", None, "abc", "1e3", "9e", "99..9", "($9.99)", "-9.9%", " 12 ", "N/A", "NA", "None",
          "١٢٣", "0x1F", "+5", "5.", ".5", "(5)%", "€12", "£3.5"]


def test_parse_values_match_python(spark):
    # made-up export value texts, including junk and non-ASCII digits
    df = spark.createDataFrame([(v,) for v in VALUES], "value string")
    got = {r["value"]: (r["number"], r["value_flag"]) for r in with_parsed_value(df, "value").collect()}
    for v in VALUES:
        exp = py_parse(v)
        g = got[v]
        assert g[1] == exp[1], v
        if exp[0] is None:
            assert g[0] is None, v
        else:
            assert math.isclose(g[0], exp[0], rel_tol=1e-12, abs_tol=1e-12), v


def test_float_text(spark):
    rows = [("inf",), ("-Infinity",), ("nan",), ("1e400",), ("-2.5",), ("abc",), ("",), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "x string").select(parse_float_text(F.col("x"))).collect()]
    assert out[0] == float("inf") and out[1] == float("-inf") and math.isnan(out[2])
    assert out[3] == float("inf") and out[4] == -2.5 and out[5:] == [None, None, None]


def first_sunday(y):
    d = dt.date(y, 1, 1)
    return d - dt.timedelta(days=(d.weekday() + 1) % 7)


def py_week(d):
    start = d - dt.timedelta(days=(d.weekday() + 1) % 7)
    n = (start - first_sunday(start.year)).days // 7 + 1
    return start, f"{start.year}W{n:02d}"


def test_weeks_of_dates_match_calendar(spark):
    days = [dt.date(2022, 12, 20) + dt.timedelta(days=i) for i in range(0, 1300, 3)]
    df = spark.createDataFrame([(d.isoformat(),) for d in days], "t string")
    got = {r["t"]: (r["week_start"], r["week_label"]) for r in with_week(df, "t").collect()}
    for d in days:
        assert got[d.isoformat()] == py_week(d)


def test_week_spellings(spark):
    texts = ["2024W05", "2024-W05", "W05 2024", "wk5 2024", "202405", "01/28/2024-02/03/2024",
             "01/29/2024-02/04/2024", "Week 5", "TBD", "2024W01", "2023W53", "2025W01", "2024W54", " 2024w05 "]
    df = spark.createDataFrame([(t, 2024) for t in texts], "t string, dom int")
    got = {r["t"]: (r["week_start"], r["week_label"]) for r in with_week(df, "t", "dom").collect()}
    w5 = (dt.date(2024, 1, 28), "2024W05")
    for t in ["2024W05", "2024-W05", "W05 2024", "wk5 2024", "202405", "01/28/2024-02/03/2024",
              "01/29/2024-02/04/2024", "Week 5", " 2024w05 "]:
        assert got[t] == w5, t
    # 2024 starts on the Sunday in 2023, so its week 1 does not exist; 2023 has 53 weeks
    assert got["2024W01"] == (None, None)
    assert got["2023W53"] == (dt.date(2023, 12, 31), "2023W53")
    assert got["2025W01"] == (None, None)
    assert got["TBD"] == (None, None) and got["2024W54"] == (None, None)


def test_reference_headers_weeks(spark):
    df = spark.createDataFrame([("09/01/2025-09/07/2025",), ("09/22/2026-09/28/2026",), ("W36 2026",)], "t string")
    got = {r["t"]: (r["week_label"], r["week_start"]) for r in with_week(df, "t").collect()}
    assert got["09/01/2025-09/07/2025"] == ("2025W36", dt.date(2025, 8, 31))
    assert got["09/22/2026-09/28/2026"] == ("2026W39", dt.date(2026, 9, 20))
    assert got["W36 2026"] == ("2026W36", dt.date(2026, 8, 30))


def test_normalize_week_label(spark):
    rows = [("2025W4",), ("2025-W04",), ("202504",), ("2025 W 4",), ("2025W54",), ("W04 2025",), ("2025W00",)]
    out = [r[0] for r in spark.createDataFrame(rows, "t string").select(normalize_week_label(F.col("t"))).collect()]
    assert out == ["2025W04", "2025W04", "2025W04", "2025W04", None, None, None]


def py_title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def test_title_case(spark):
    names = ["O'NEIL 3d-kit", "naïve CAFÉ crème", "FROZEN FOOD", "snacks & desserts", "x", ""]
    out = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(
        title_case(F.col("n"))).collect()]
    assert out == [py_title(n) for n in names]
    assert out[0] == "O'Neil 3D-Kit"


def test_metric_key(spark):
    rows = [("Product GMS($)",), ("  product_gms ",), ("Fill Rate - Sourceable",), ("Net PPM (%)",), ("CP's",)]
    out = [r[0] for r in spark.createDataFrame(rows, "m string").select(metric_key(F.col("m"))).collect()]
    assert out == ["product_gms", "product_gms", "fill_rate_sourceable", "net_ppm", "cps"]


def test_inverse_normal_cdf(spark):
    ps = [0.001, 0.01, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.9, 0.975, 0.999, 1e-10]
    out = [r[0] for r in spark.createDataFrame([(p,) for p in ps], "p double").select(
        inverse_normal_cdf(F.col("p"))).collect()]
    nd = statistics.NormalDist()
    for p, z in zip(ps, out):
        assert math.isclose(z, nd.inv_cdf(p), rel_tol=1e-9, abs_tol=1e-9)
