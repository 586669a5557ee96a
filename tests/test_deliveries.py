"""Delivery jobs, score changes and per-series models on rows worked out by hand."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from weeklens.operators import contract, deliveries, forecast, headers, ingest, weekly

SUNDAY = dt.date(2023, 12, 24)
FACTS = "vendor_code string, asin string, metric string, week_start date, value double"


def week(n):
    return SUNDAY + dt.timedelta(days=7 * n)


def rows_of(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_calendar_fills_gaps_and_crosses_the_year(spark):
    facts = spark.createDataFrame([("V", "A", "GV", week(0), 1.0), ("V", "A", "GV", week(3), None)], FACTS)
    found = rows_of(deliveries.weekly_calendar(facts), "week_label", "week_start", "week_end", "month", "quarter")
    assert found == {("2023W52", week(0), dt.date(2023, 12, 30), 12, "Q4"), ("2023W53", week(1), dt.date(2024, 1, 6), 12, "Q4"),
                     ("2024W02", week(2), dt.date(2024, 1, 13), 1, "Q1"), ("2024W03", week(3), dt.date(2024, 1, 20), 1, "Q1")}
    assert deliveries.weekly_calendar(facts.limit(0)).count() == 0


def test_coverage_counts_silent_weeks(spark):
    facts = spark.createDataFrame([
        ("V", "A", "GV", week(0), 0.0), ("V", "B", "GV", week(0), None), ("V", None, "CP", week(0), 2.0),
        ("V", "A", "GV", week(3), None), ("W", None, "GV", week(3), 1.0)], FACTS)
    found = rows_of(deliveries.vendor_week_coverage(facts), "vendor_code", "week_start", "asins", "asins_delivered",
                    "asin_share", "metrics", "metrics_delivered", "metric_share", "silent_weeks")
    assert found == {("V", week(0), 2, 1, 0.5, 2, 2, 1.0, 0), ("V", week(3), 2, 0, 0.0, 2, 0, 0.0, 3),
                     ("W", week(0), 0, 0, None, 1, 0, 0.0, None), ("W", week(3), 0, 0, None, 1, 1, 1.0, 0)}


def test_late_file_changes_only_what_it_outranks(spark):
    at = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * n)
    files = spark.createDataFrame([(1, "b.csv", at(0)), (2, "a.csv", at(1)), (3, "c.csv", at(4)), (4, "d.csv", at(5))],
                                  "file_id long, file_name string, received_at timestamp")
    cands = spark.createDataFrame([
        (1, 1, "A", 1.0), (1, 2, "A", 5.0), (2, 1, "A", 7.0), (2, 2, "B", 1.0), (3, 1, "A", 6.0), (3, 2, "B", 1.0), (3, 3, "C", None)],
        "file_id long, file_row int, asin string, value double").selectExpr(
        "*", "0 AS col_no", "'V' AS vendor_code", "'GV' AS metric", "DATE'2023-12-24' AS week_start")
    found = rows_of(deliveries.late_arrivals(files, cands), "file_id", "weeks_late", "facts", "new_facts", "changed_facts")
    assert found == {(1, 1, 1, 1, 0), (2, 2, 2, 1, 0), (3, 5, 3, 1, 1), (4, None, 0, 0, 0)}


def test_week_spellings_of_both_layouts(spark):
    rows = spark.createDataFrame([(1, "2024W05"), (1, "2024W05"), (2, "202405"), (2, "Week 5"), (2, "soon"), (2, None),
                                  (1, "01/28/2024-02/03/2024")], "file_id long, week string")
    cells = spark.createDataFrame([(3, "GV Week 5"), (3, "CP Week 5"), (3, "ASIN")], "file_id long, header string")
    found = rows_of(deliveries.week_synonym_audit(rows, cells), "week_text", "week_label", "year_inferred", "long_rows",
                    "wide_headers", "files", "spellings")
    assert found == {("2024W05", "2024W05", False, 2, 0, 1, 4), ("202405", "2024W05", False, 1, 0, 1, 4),
                     ("Week 5", "2024W05", True, 1, 2, 2, 4), ("01/28/2024-02/03/2024", "2024W05", False, 1, 0, 1, 4),
                     ("soon", None, False, 1, 0, 1, None)}


def test_totals_against_asins(spark):
    facts = spark.createDataFrame([
        ("V", None, "GV", week(0), 10.0), ("V", "A", "GV", week(0), 4.0), ("V", "B", "GV", week(0), 5.0),
        ("V", None, "GV", week(1), 0.0), ("V", "A", "GV", week(1), 1.0), ("V", "A", "GV", week(2), 3.0),
        ("V", None, "ASP", week(0), 1.0), ("V", None, "CP", week(0), None)], FACTS)
    found = rows_of(deliveries.total_reconciliation(facts), "week_start", "reported_total", "asin_total", "asins", "gap", "gap_share")
    assert found == {(week(0), 10.0, 9.0, 2, 1.0, 0.1), (week(1), 0.0, 1.0, 1, -1.0, None), (week(2), None, 3.0, 1, None, None)}


def test_score_change_names_its_driver(spark):
    card = spark.createDataFrame([
        ("vendor", "V", None, week(0), 0.5, 0.5, 0.5, 0.5, 500.0), ("vendor", "V", None, week(2), 0.6, 0.5, 0.1, 0.5, 450.0),
        ("vendor", "V", None, week(3), 0.6, 0.5, 0.1, 0.5, 450.0), ("asin", "V", "A", week(0), 1.0, 1.0, 1.0, 1.0, 1000.0)],
        "level string, vendor_code string, asin string, week_start date, sales_score double, margin_score double, "
        "availability_score double, traffic_score double, composite_score double")
    found = rows_of(weekly.score_changes(card), "week_start", "previous_week", "change", "sales_part", "availability_part", "driver")
    assert found == {(week(2), week(0), -50.0, 30.0, -80.0, "availability"), (week(3), week(2), 0.0, 0.0, 0.0, None)}


def series(spark, name, values):
    return spark.createDataFrame([("vendor", name, None, "GV", week(i), float(v)) for i, v in enumerate(values)],
                                 "level string, " + FACTS)


def test_models_serve_every_length(spark):
    t = np.arange(130)
    shape = lambda k: 100 + 0.5 * k + 20 * np.sin(2 * np.pi * k / 52.1775)
    s = series(spark, "long", shape(t)).unionByName(series(spark, "one", [7])).unionByName(series(spark, "few", [5, 5, 5]))
    seasonal = {(r["vendor_code"], r["horizon"]): r["forecast"] for r in forecast.seasonal_forecast(s).collect()}
    sequence = {(r["vendor_code"], r["horizon"]): r["forecast"] for r in forecast.sequence_forecast(s).collect()}
    for h in (4, 6, 12):
        assert seasonal["long", h] == pytest.approx(shape(129 + h), abs=3)
        assert sequence["long", h] is not None
        for made in (seasonal, sequence):
            assert made["one", h] == pytest.approx(7) and made["few", h] == pytest.approx(5)
    united = forecast.union_forecasts(s)
    assert united.count() == 45 == united.select("vendor_code", "horizon", "method").distinct().count()
    assert united.filter("forecast IS NULL").count() == 0


def test_contract_check_finds_wrong_type_and_missing_column(spark):
    raw = spark.createDataFrame([[1] + ["1"] * 13], "load_row long, " + ", ".join(f"{c} string" for c in contract.CONTRACT_COLUMNS))
    assert rows_of(contract.contract_violations(raw), "present", "type_ok") == {(True, True)}
    wrong = contract.load_contract(raw).withColumn("gms", contract.F.col("gms").cast("string"))
    assert rows_of(contract.contract_violations(raw, loaded=wrong).filter("NOT type_ok"), "column") == {("gms",)}
    assert rows_of(contract.contract_violations(raw.drop("asp")).filter("NOT present"), "column") == {("asp",)}


HEADERS = {
    "Vendor,ASIN,Week": (",", ["Vendor", "ASIN", "Week"]),
    'a;b;"c,d,e,f";g': (";", ["a", "b", "c,d,e,f", "g"]),
    "x|x|x.1|X|x|x.03": ("|", ["x", "x.2", "x.1", "X", "x.3", "x.03"]),
    ' "say ""hi""" ,, " " ,\u0001,\u0001': (",", ['say "hi"', "Unnamed: 1", "Unnamed: 2", "\u0001", "\u0001.1"]),
    'a\tb\tc,"d\te': ("\t", ["a", "b", 'c,"d\te']),
    'a\tb,"c\td': (",", ["a\tb", '"c\td']),
    "": (",", ["Unnamed: 0"]),
    "a.1,a.1,a,a,a.2": (",", ["a.1", "a.1.1", "a", "a.3", "a.2"]),
    ";,": (",", [";", "Unnamed: 1"]),
}


def test_header_lines_of_all_dialects(spark):
    files = spark.createDataFrame(list(enumerate(HEADERS)), "file_id long, header_line string")
    found = {}
    for r in headers.file_headers(files).orderBy("file_id", "position").collect():
        found.setdefault(r["file_id"], (r["delimiter"], []))[1].append(r["header"])
    assert list(found.values()) == list(HEADERS.values())


def test_week_dictionary_names_the_earliest_week(spark):
    facts = spark.createDataFrame([("V", "A", "GV", week(0), 1.0), ("V", "A", "GV", week(60), None)], FACTS)
    words = deliveries.week_synonyms(deliveries.weekly_calendar(facts)).cache()
    found = {r["week_text"]: (r["week_label"], r["weeks"]) for r in words.collect()}
    assert len(found) == words.count()
    for text in ("01/28/2024-02/03/2024", "01/28/2024 - 02/03/2024", "01/28/2024 – 02/03/2024", "W05 2024", "2024-W05", "2024W05",
                 "Week 05 2024", "Week 5 2024", "Week 05 2024 Q1"):
        assert found[text] == ("2024W05", 1)
    assert found["Week 05"] == ("2024W05", 2) and found["Week 12 2024"] == ("2024W12", 1) and "Week 5" not in found
    texts = spark.createDataFrame([(t,) for t in ("W05 2024", "w05 2024", "Week 05", "soon", None)], "week_text string")
    year = spark.createDataFrame([(2025,)], "dominant_year int")
    resolved = {r["week_text"]: (r["week_start"], r["listed"]) for r in deliveries.resolve_with_synonyms(texts, words, year).collect()}
    assert resolved == {"W05 2024": (dt.date(2024, 1, 28), True), "w05 2024": (dt.date(2024, 1, 28), False),
                        "Week 05": (dt.date(2025, 1, 26), False), "soon": (None, False)}


def test_sales_change_by_cause(spark):
    last, now = week(0), week(52)
    sales = [("new", now, 5.0, 1.0), ("gone", last, 7.0, 2.0), ("both", last, 10.0, 5.0), ("both", now, 18.0, 6.0),
             ("units?", last, 3.0, None), ("units?", now, 4.0, 2.0), ("zero", last, 0.0, 1.0), ("zero", now, 2.0, 1.0)]
    rows = [("V", a, m, w, v) for a, w, g, u in sales for m, v in (("Product_GMS", g), ("Net_Ordered_Units", u))]
    rows += [("V", None, "Product_GMS", now, 99.0), ("W", "x", "Product_GMS", now, 1.0), ("V", "both", "GV", now, 50.0)]
    [row] = deliveries.sales_bridge(spark.createDataFrame(rows, FACTS)).collect()
    # volume: one more unit at 2.0; price: the rest of the 8.0
    assert tuple(row) == ("V", now, 29.0, 20.0, 9.0, 7.0, -7.0, 2.0, 6.0, 1.0)


def test_replayed_forecasts_equal_new_fits_at_every_point(spark):
    rng = np.random.default_rng(2)
    weeks = [week(n) for n in range(70) if n not in (5, 6, 30)]
    rows = [("asin", "V", "A", "GV", w, 1e6 + 50 * k + float(rng.normal(0, 30))) for k, w in enumerate(weeks)]
    rows += [("vendor", "V", None, "GV", week(0), 3.0), ("vendor", "V", None, "GV", week(4), 4.0), ("vendor", "V", None, "GV", week(8), 6.0)]
    series = spark.createDataFrame(rows, "level string, vendor_code string, asin string, metric string, week_start date, value double")
    found = {(r["level"], r["horizon"]): r for r in forecast.forecast_backtest(series).collect()}
    assert set(found) == {("asin", 4), ("asin", 6), ("asin", 12), ("vendor", 4)}
    # one forecast of the short series counts: from 4.0, a week's change of 1.0 for each of four weeks, against 6.0
    short = found["vendor", 4]
    assert (short["pairs"], short["fallback_mae"], short["smoothing_mae"], short["asin"]) == (1, 2.0, 1.3, None)
    points = series.where("level = 'asin'").toPandas()
    actual = dict(zip(points["week_start"], points["value"], strict=True))
    errors = {}
    for n in range(2, len(points) + 1):
        for r in forecast._fit_seasonal(points.iloc[:n], (4, 6, 12), 3, 1.0).itertuples():
            if r.forecast_week in actual:
                errors.setdefault(r.horizon, []).append(abs(r.forecast - actual[r.forecast_week]))
    for horizon, own in errors.items():
        row = found["asin", horizon]
        assert row["pairs"] == len(own) and row["seasonal_mae"] == pytest.approx(np.mean(own), abs=2e-6)
        maes = {m: row[f"{m}_mae"] for m in ("fallback", "smoothing", "seasonal")}
        assert row["best_method"] == min(maes, key=maes.get)


def points_of(series_values):
    return pd.DataFrame([("vendor", name, None, "GV", week(i), float(v)) for name, values in series_values.items() for i, v in enumerate(values)],
                        columns=["level", "vendor_code", "asin", "metric", "week_start", "value"])


def test_many_series_are_replayed_in_one_frame():
    rng = np.random.default_rng(5)
    both = {"A": rng.normal(1e6, 10, 40), "B": rng.normal(0.5, 0.1, 9)}
    together = forecast._replay(points_of(both), (4, 6), 0.3, 3)
    alone = pd.concat([forecast._replay(points_of({k: v}), (4, 6), 0.3, 3) for k, v in both.items()])
    order = ["vendor_code", "horizon"]
    pd.testing.assert_frame_equal(together.sort_values(order, ignore_index=True), alone.sort_values(order, ignore_index=True))
    assert len(together) == 4


def test_many_series_are_fitted_in_one_frame_wherever_frames_are_cut(spark):
    values = {name: [k * 10 + i * k for i in range(5 + k)] for k, name in enumerate("ABCDEF")}
    found = forecast._fit_seasonal(points_of(values), (4,), 3, 1.0)
    expected = {name: forecast._fit_seasonal(points_of({name: v}), (4,), 3, 1.0)["forecast"][0] for name, v in values.items()}
    assert dict(zip(found["vendor_code"], found["forecast"], strict=True)) == pytest.approx(expected)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        points = spark.createDataFrame(points_of(values), "level string, vendor_code string, asin string, metric string, week_start date, value double")
        assert {r["vendor_code"]: r["forecast"] for r in forecast.seasonal_forecast(points, horizons=(4,)).collect()} == pytest.approx(expected)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_networks_of_one_frame_do_not_influence_each_other():
    values = {"A": [1, 4, 2, 5, 3, 6, 4, 7], "B": [900, 100, 800], "C": [5.5] * 20}
    found = forecast._fit_sequence(points_of(values), (1, 4), 6, 4, 20)
    for name, v in values.items():
        own = forecast._fit_sequence(points_of({name: v}), (1, 4), 6, 4, 20)["forecast"].tolist()
        assert found[found["vendor_code"] == name]["forecast"].tolist() == pytest.approx(own, rel=1e-4)


def test_headers_are_parsed_once_each_not_once_a_cell(spark):
    cells = spark.createDataFrame([("GV 2024-W05",), ("GV 2024-W05",), ("vendor",)], "header string")
    metrics = ingest.parse_headers(cells).filter("is_metric_column")
    assert [(r["metric_text"], r["week_raw"]) for r in metrics.collect()] == [("GV", "2024-W05")]
    below_grouping = metrics._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1]
    assert "regexp" not in below_grouping.partition("\n")[2]
