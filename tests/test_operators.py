"""Operators on small inputs built here, checked against values worked out by hand."""

import datetime as dt
import math

from pyspark.sql import functions as F

from weeklens.operators import forecast, robust, stats

FACT_SCHEMA = ("vendor_code string, vendor_name string, asin string, metric string, week_start date, "
               "value double")


def facts(spark, rows):
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    return df.withColumn("week_label", F.lit("2024W05"))


def series(spark, values, start=dt.date(2024, 1, 7)):
    rows = [("asin", "V1", "A1", "GMS", start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "level string, vendor_code string, asin string, metric string, "
                                       "week_start date, value double")


def test_drift_and_smoothing(spark):
    s = series(spark, [10, 12, 11, 15])
    d = {r["horizon"]: r["forecast"] for r in forecast.drift_forecast(s).collect()}
    m = {r["horizon"]: r["forecast"] for r in forecast.smoothing_forecast(s).collect()}
    assert math.isclose(d[4], 21.666666666, rel_tol=1e-8)
    assert math.isclose(m[4], 12.004 + 4 * 5 / 3, rel_tol=1e-9)
    wk = forecast.drift_forecast(s).filter("horizon = 4").first()["forecast_week"]
    assert wk == dt.date(2024, 1, 28) + dt.timedelta(days=28)


def test_backtest_brute_force(spark):
    vals = [5.0, 7.0, 6.0, 9.0, 8.0, 12.0, 11.0]
    bt = {r["method"]: r["mae"] for r in forecast.backtest_mae(series(spark, vals)).collect()}

    def drift(h):
        return h[-1] + (h[-1] - h[0]) / (len(h) - 1)

    def smooth(h):
        lv = h[0]
        for x in h[1:]:
            lv = 0.3 * x + 0.7 * lv
        k = min(4, len(h) - 1)
        return lv + (h[-1] - h[-1 - k]) / k

    n = len(vals)
    exp_d = sum(abs(vals[t] - drift(vals[:t])) for t in range(n - 4, n)) / 4
    exp_s = sum(abs(vals[t] - smooth(vals[:t])) for t in range(n - 4, n)) / 4
    assert math.isclose(bt["fallback"], exp_d, rel_tol=1e-9)
    assert math.isclose(bt["smoothing"], exp_s, rel_tol=1e-9)
    assert forecast.backtest_mae(series(spark, vals[:5])).count() == 0


def test_dynamic_weight_multipliers(spark):
    q = spark.createDataFrame([("E", "Product_GMS", 1, 1.0, 0.0, 1.0, 1.5), ("E", "SoROOS", 1, 0.2, 8.0, 5.0, 0.1)],
                              "entity_id string, metric string, week_order int, completeness double, "
                              "recency_weeks double, variance double, trend_quality double")
    m = {r["metric"]: r["multiplier"] for r in robust.dynamic_weights(q).collect()}
    assert round(m["Product_GMS"], 4) == 1.1814 and round(m["SoROOS"], 4) == 0.6282


def test_penalty_rules(spark):
    std = spark.createDataFrame(
        [("E1", "RegRate%", 1, 0.0, -2.0), ("E1", "SoROOS", 1, 0.0, 2.0), ("E2", "SoROOS", 1, 0.0, 0.5)],
        "entity_id string, metric string, week_order int, raw_value double, std_value double")
    cov = std.select("entity_id", "metric", "week_order", F.lit(0.5).alias("coverage"))
    w = std.select("entity_id", "metric", "week_order", F.lit(1.0).alias("weight"))
    v = spark.createDataFrame([("E1", "V1"), ("E2", "V1")], "entity_id string, vendor_code string")
    p = {r["entity_id"]: r for r in robust.penalties(std, cov, w, v).collect()}
    assert p["E1"]["penalty"] == -55.0 and p["E2"]["penalty"] == 0.0 and p["E2"]["hits"] == "[]"
    assert p["E1"]["hits"].index("chronic-oos") < p["E1"]["hits"].index("low-registration")


def test_winsorize_and_outliers(spark):
    d = dt.date(2024, 1, 7)
    rows = [("V", None, f"A{i}", "M", d, float(i)) for i in range(1, 11)]
    w = stats.winsorize(facts(spark, rows), 0.1, 0.9).first()
    assert math.isclose(w["lo"], 1.9) and math.isclose(w["hi"], 9.1)
    rows = [("V", None, f"A{i}", "M", d, 1.0) for i in range(5)] + [("V", None, "A9", "M", d, 100.0)]
    o = {r["asin"]: r["is_outlier"] for r in stats.outlier_flags(facts(spark, rows)).collect()}
    assert o["A9"] and not o["A0"]


def test_robust_z_and_percentile(spark):
    rows = [("E1", "M", 1, 1.0), ("E2", "M", 1, 2.0), ("E3", "M", 1, 3.0), ("E4", "C", 1, 5.0), ("E5", "C", 1, 5.0)]
    inp = spark.createDataFrame(rows, "entity_id string, metric string, week_order int, value double")
    z = {r["entity_id"]: r["z"] for r in stats.robust_z(inp).collect()}
    assert z["E4"] == 0.0 and math.isclose(z["E3"], 1.0)
    p = {r["entity_id"]: r["p"] for r in stats.percentile_standardize(inp).collect()}
    assert math.isclose(p["E2"], 2 / 3) and math.isclose(p["E4"], 0.75)


def test_group_quantiles_match_percentile(spark):
    import random

    rng = random.Random(7)
    # one dominant group, ties, nulls, a single-value group and a null key
    rows = [("big", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("small", float(rng.random())) for _ in range(37)] + [("one", 4.0), ("small", None), (None, 2.0),
                                                                    (None, 8.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = (0.0, 0.01, 0.25, 0.5, 0.75, 0.98, 1.0)
    got = {r["g"]: r["q"] for r in stats.group_quantiles(df, ["g"], "x", probs).collect()}
    want = {r["g"]: r["q"] for r in df.filter(F.col("x").isNotNull()).groupBy("g").agg(
        F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert set(got) == set(want) == {"big", "small", "one", None}
    for g, q in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got[g], q)), g


def test_source_priority_positions_brute_force(spark):
    from weeklens.operators import ingest

    # made-up file names: tokens in any case, repeated names, names differing only in case
    names = ["a_final.csv", "B_FINAL.csv", "c_revised.tsv", "a_final.csv", "z.csv", "Z.csv", "m_v2_final.xlsx",
             "x_Revised_final.csv", "plain.txt"] * 7
    files = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "file_id long, file_name string")
    tokens = ("_revised", "_final")
    got = {r["file_id"]: (r["priority"], r["load_order"])
           for r in ingest.source_priority(files.repartition(4), tokens).collect()}

    def prio(n):
        for i, t in enumerate(tokens):
            if t in n.lower():
                return len(tokens) - i
        return 0

    rows = sorted(((prio(n), n.lower(), i + 1) for i, n in enumerate(names)))
    want = {fid: (p, pos) for pos, (p, _, fid) in enumerate(rows, start=1)}
    assert got == want
