"""Thresholds, signs and precedence of business rules, against values worked out by hand."""

import datetime as dt

import pytest

from weeklens.operators import forecast, ingest, weekly

CELLS = "file_id long, file_row long, col_no int, header string, cell string"


def wide_file(file_id, headers, rows):
    return [(file_id, r, c, h, v) for r, row in enumerate(rows) for c, (h, v) in enumerate(zip(headers, row, strict=True))]


def test_identifier_columns_by_name_then_by_content(spark):
    cells = (wide_file(1, ["x", "ASIN", "y"], [["V1", "short", "B00ABC1234"]])
             + wide_file(2, ["B", "C", "D"], [["B00ABC1234", "V1", "B00ABC1234"], ["B00ABC1235", "V2", "none"]])
             + wide_file(3, ["B", "C"], [["V1", "ABCDEFGHIJ"], ["V2", "1234567890"]]))
    found = {r["file_id"]: (r["vendor_col"], r["asin_col"]) for r in ingest.detect_id_columns(spark.createDataFrame(cells, CELLS)).collect()}
    assert found == {1: (0, 1), 2: (1, 0), 3: (0, None)}


def test_unpivoted_cells_keep_their_row_and_text(spark):
    headers = ["Vendor", "ASIN", "Fill Rate 2024-W05", "Comment"]
    cells = wide_file(1, headers, [[" V1 ", "B00ABC1234", " 5% ", "fine"], ["V2", None, None, "x"], ["V3", None, "7", None]])
    found = ingest.unpivot_wide(spark.createDataFrame(cells, CELLS)).collect()
    assert {(r["file_row"], r["col_no"], r["vendor"], r["asin"], r["metric_text"], r["value"]) for r in found} == {
        (0, 2, "V1", "B00ABC1234", "Fill Rate", " 5% "), (2, 2, "V3", None, "Fill Rate", "7")}


def test_the_latest_delivery_wins_then_column_then_row(spark):
    week = dt.date(2024, 1, 29)
    schema = ("vendor_code string, asin string, metric string, week_start date, vendor_name string, week_label string, week_end date, "
              "value double, value_flag string, source_file string, file_id long, col_no int, file_row long")

    def row(asin, file, col, at, value):
        return ("V1", asin, "m", week, "n", "2024W05", week, value, None if value else "missing", f"f{file}", file, col, at)

    resolved = [row("A", 1, 9, 9, 1.0), row("A", 2, 0, 0, None), row("B", 1, 1, 9, 2.0), row("B", 1, 2, 0, 3.0),
                row(None, 2, 1, 1, 4.0), row(None, 2, 1, 2, 5.0)]
    ranks = spark.createDataFrame([(1, 10), (2, 20)], "file_id long, file_rank long")
    found = ingest.deduplicate_facts(spark.createDataFrame(resolved, schema), ranks).collect()
    # a later file's missing value replaces an earlier number
    assert {r["asin"]: (r["value"], r["value_flag"], r["entity_id"]) for r in found} == {
        "A": (None, "missing", "V1_A"), "B": (3.0, None, "V1_B"), None: (5.0, None, "V1")}


def test_summaries_count_distinct_members_of_each_group(spark):
    schema = "source_file string, metric string, vendor_code string, asin string, week_label string, week_start date"
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    rows = [(f"f{i % 3}", f"m{i % 2}", f"V{i % 4}", None if i % 5 == 0 else f"A{i % 3}", f"W{i % 2}", days[i % 2]) for i in range(40)]
    members = {"file": lambda r: r[0], "metric": lambda r: r[1], "vendor": lambda r: r[2],
               "asin": lambda r: r[3] and f"{r[2]}_{r[3]}", "week": lambda r: r[4], "overall": lambda r: ""}
    expected = {}
    for grain, key in members.items():
        for k in {key(r) for r in rows} - {None}:
            own = [r for r in rows if key(r) == k]
            expected[grain, k or None] = (len(own), *(len({r[c] for r in own} - {None}) for c in (2, 3, 5, 1)))
    found = ingest.ingestion_summaries(spark.createDataFrame(rows, schema)).collect()
    assert {(r["grain"], r["group"]): (r["rows"], r["vendors"], r["asins"], r["weeks"], r["metrics"]) for r in found} == expected


@pytest.mark.parametrize(("now", "before", "units", "share", "segment"), [
    (999.0, 10.0, 50.0, 0.5, "Low_Data"), (5000.0, 10.0, 9.0, 0.5, "Low_Data"), (1250.0, 1000.0, 10.0, 0.03, "Breakout"),
    (1250.0, 1000.0, 10.0, 0.029, "Emerging"), (1900.0, 2000.0, 10.0, 0.02, "Sunset"), (1800.0, 2000.0, 10.0, 0.03, "Squeezed"),
    (1950.0, 2000.0, 10.0, 0.03, "Core"), (5000.0, 0.0, 10.0, 0.03, "Core")])
def test_growth_segments(spark, now, before, units, share, segment):
    row = spark.createDataFrame([("V", "A", now, before, units, share)], "vendor_code string, asin string, product_gms_l4w double, "
                                "product_gms_p4w double, net_ordered_units_l4w double, gms_share double")
    assert weekly.growth_segments(row).first()["segment"] == segment


def test_growth_without_a_base_and_its_cap(spark):
    pairs = [(0, 110.0, 100.0), (1, 0.0, None), (2, None, 0.0), (3, 0.02, 0.0), (4, 900.0, 1.0), (5, -1.0, 0.0), (6, 50.0, 100.0)]
    df = spark.createDataFrame(pairs, "k int, new double, base double")
    found = {r["k"]: r["g"] for r in df.select("k", weekly.growth_rate(df["new"], df["base"]).alias("g")).collect()}
    assert found == {0: pytest.approx(0.1), 1: 0.0, 2: 0.0, 3: pytest.approx(1.0), 4: 5.0, 5: None, 6: -0.5}


def test_reliability_needs_length_and_steadiness(spark):
    def series(name, n, swing):
        return [("vendor", name, None, "m", dt.date(2022, 1, 3) + dt.timedelta(weeks=i), 100.0 + (swing if i % 2 else -swing)) for i in range(n)]

    rows = series("a", 52, 20) + series("b", 52, 21) + series("c", 24, 35) + series("d", 23, 0) + series("e", 60, 36)
    df = spark.createDataFrame(rows, "level string, vendor_code string, asin string, metric string, week_start date, value double")
    found = {r["vendor_code"]: r["reliability"] for r in forecast.series_reliability(df).collect()}
    assert found == {"a": "high", "b": "medium", "c": "medium", "d": "low", "e": "low"}
