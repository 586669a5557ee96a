"""What keeps jobs from growing faster than their input."""

import datetime as dt

from weeklens import session
from weeklens.operators import forecast, ingest, stats
from weeklens.plans import outlook
from weeklens.sources.tables import Exports


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_shuffles_get_as_many_partitions_as_the_tables_need(spark, small, monkeypatch):
    Exports(spark, small)
    before, stored = session.shuffle_partitions(spark), session.stored_bytes(spark, f"{small}/export_rows.parquet")
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", stored // (2 * before))
    try:
        Exports(spark, small)
        assert session.shuffle_partitions(spark) >= 2 * before
        spread = spark.range(100_000).repartition("id").rdd.getNumPartitions()
        assert spread <= session.shuffle_partitions(spark)  # small ones are merged again
    finally:
        spark.conf.unset(session.PARTITIONS_CONF)
    assert session.stored_bytes(spark, f"{small}/no_such_table.parquet") == 0


def test_tasks_read_no_more_of_the_stored_rows_than_they_can_hold(spark, small):
    spark.conf.set(session.SPLIT_CONF, "128m")
    Exports(spark, small)
    assert int(spark.conf.get(session.SPLIT_CONF).removesuffix("b")) == session.BYTES_PER_SPLIT


def test_merged_partitions_are_no_larger_than_a_task_can_sort(spark, small):
    spark.conf.set(session.MERGED_CONF, "64m")
    Exports(spark, small)
    assert int(spark.conf.get(session.MERGED_CONF).removesuffix("b")) == session.BYTES_PER_MERGED


def test_summaries_copy_a_fact_once_for_each_pair_of_its_parts(spark):
    weeks = [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]
    rows = [(f"f{i % 3}", f"m{i % 4}" if i % 5 else None, f"V{i % 2}", f"A{i % 7}" if i % 7 else None, weeks[i % 2]) for i in range(60)]
    facts = spark.createDataFrame([(*r, f"W{r[4].day}") for r in rows],
                                  "source_file string, metric string, vendor_code string, asin string, week_start date, week_label string")
    summaries = ingest.ingestion_summaries(facts)
    copies = [line for line in _plan(summaries).splitlines() if "Expand [" in line][-1]
    assert copies.count("], [") <= 6  # six kinds of pairs, and the columns behind them
    group = {"file": lambda r: r[0], "metric": lambda r: r[1], "vendor": lambda r: r[2],
             "asin": lambda r: r[3] and f"{r[2]}_{r[3]}", "week": lambda r: f"W{r[4].day}", "overall": lambda r: None}
    expected = set()
    for grain, of in group.items():
        for key in {of(r) for r in rows} - ({None} if grain == "asin" else set()):
            own = [r for r in rows if of(r) == key]
            counts = [len({r[c] for r in own} - {None}) for c in (2, 3, 4, 1)]
            expected.add((grain, key, len(own), *counts, min(r[4] for r in own), max(r[4] for r in own)))
    found = [tuple(r) for r in summaries.collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_restated_facts_copies_no_rows_to_count_distinct_ones(spark, small):
    x = Exports(spark, small)
    found = ingest.restated_facts(x.files, x.rows, x.cells, x.vendor_master, x.registry, x.aliases)
    assert "Expand" not in _plan(found)
    assert found.where("n_files >= 2 AND n_rows >= n_files AND n_values <= n_rows").count() == found.count() > 0


def test_outlier_flags_leave_the_facts_where_they_are(spark):
    facts = spark.createDataFrame([("V", f"A{i}", "m", dt.date(2024, 1, 7), float(i if i < 40 else 9999)) for i in range(41)],
                                  "vendor_code string, asin string, metric string, week_start date, value double")
    flags = stats.outlier_flags(facts)
    assert _plan(flags).count("rightHint=(strategy=broadcast)") >= 2
    assert [r["asin"] for r in flags.where("is_outlier").collect()] == ["A40"]


def test_backtest_takes_each_series_apart_once(spark):
    rows = [("asin", "V1", "A1", "GMS", dt.date(2024, 1, 7) + dt.timedelta(days=7 * i), float(i * i % 7)) for i in range(9)]
    series = spark.createDataFrame(rows, "level string, vendor_code string, asin string, metric string, week_start date, value double")
    errors = forecast.backtest_mae(series)
    assert not [line for line in _plan(errors).splitlines() if "Filter" in line and "element_at" in line]
    assert {r["method"]: r["k"] for r in errors.collect()} == {"fallback": 4, "smoothing": 4}


def test_outlook_groups_the_series_once(spark, small):
    series = outlook.weekly_series(spark, small)
    assert _plan(forecast.forecast_outlook(series)).count("Aggregate [") == _plan(series).count("Aggregate [") + 1


def test_dashboard_table_reads_the_facts_once(spark, small):
    table = outlook.DashboardRun(spark, small).table()
    assert _plan(table).count("Relation [") == 2  # the facts, for their products, and the product master
