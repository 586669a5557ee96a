"""Jobs over the sample tables: DuckDB oracle comparisons, key uniqueness, and
invariants that must hold on any data."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weeklens.plans import contract_load, ingestion, outlook, scoring

TABLES = ["export_files", "export_rows", "wide_cells", "vendor_master", "product_master", "contract_loads",
          "metric_registry", "metric_aliases"]

JOBS = {
    "validate_asins": (ingestion.validate_asins, ingestion.VALIDATE_ASINS_SQL),
    "source_priority": (ingestion.source_priority, ingestion.SOURCE_PRIORITY_SQL),
    "vendor_master_dim": (ingestion.vendor_master_dim, ingestion.VENDOR_MASTER_DIM_SQL),
    "normalize_week_labels": (ingestion.normalize_week_labels, ingestion.NORMALIZE_WEEK_LABELS_SQL),
    "cast_contract_values": (contract_load.cast_contract_values, contract_load.CAST_CONTRACT_VALUES_SQL),
    "numeric_profile": (contract_load.numeric_profile, contract_load.NUMERIC_PROFILE_SQL),
    "categorical_profile": (contract_load.categorical_profile, contract_load.CATEGORICAL_PROFILE_SQL),
    "contract_dq_flags": (contract_load.contract_dq_flags, contract_load.CONTRACT_DQ_FLAGS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def rows_of(df_rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df_rows), key=repr)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_oracle(spark, data_root, sample, name):
    folder = os.path.join(data_root, sample)
    job, sql = JOBS[name]
    got = job(spark, folder)
    cols = got.columns
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    exp_rows = [dict(zip(names, r)) for r in cur.fetchall()]
    assert rows_of(got.collect(), cols) == rows_of(exp_rows, cols)


def test_clean_facts_key_and_columns(spark, small):
    f = ingestion.clean_facts(spark, small)
    assert f.columns == ["entity_type", "entity_id", "vendor_code", "vendor_name", "asin", "metric", "week_label",
                         "week_start", "week_end", "value", "value_flag", "is_valid_asin", "source_file"]
    n = f.count()
    assert n > 0
    assert f.select("vendor_code", "asin", "metric", "week_start").distinct().count() == n
    assert f.filter(F.col("vendor_code").isNull() | F.col("metric").isNull() | F.col("week_start").isNull()).count() == 0
    bad = f.filter(F.dayofweek("week_start") != 1).count()
    assert bad == 0


def test_clean_facts_invariant_under_repartition(spark, small):
    from weeklens.operators import ingest
    from weeklens.sources.tables import Exports

    x = Exports(spark, small)
    a = ingestion.clean_facts(spark, small)
    b = ingest.clean_facts(x.files, x.rows.repartition(7), x.cells.repartition(5), x.vendor_master,
                           x.registry, x.aliases)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_minmax_scorecard_shares_and_bands(spark, small):
    s = scoring.minmax_scorecard(spark, small)
    assert s.filter((F.col("composite") < 0) | (F.col("composite") > 1000)).count() == 0
    shares = scoring.contribution_share(spark, small).groupBy("level", "vendor_code", "asin").agg(
        F.sum("share_pct").alias("t")).collect()
    for r in shares:
        assert r["t"] == 0 or abs(r["t"] - 100) < 1e-6


def test_robust_scores_pass_gate(spark, small):
    ints = {r["check"]: r["violations"] for r in scoring.score_integrity(spark, small).collect()}
    assert set(ints) == {"null_key", "contribution", "completeness_range", "negative_recency", "negative_weight",
                         "trend_strength"}
    assert all(v == 0 for v in ints.values())
    pen = scoring.penalties(spark, small)
    assert pen.count() == pen.select("entity_id", "week_order").distinct().count()


def test_forecast_errors_pairs(spark, small):
    e = outlook.forecast_errors(spark, small)
    bad = e.filter(F.abs(F.col("error") - (F.col("actual") - F.col("forecast"))) > 1e-9).count()
    assert bad == 0
    assert e.filter((F.col("smape") < 0) | (F.col("smape") > 2)).count() == 0


def test_stream_upsert_equals_batch(spark, small, tmp_path):
    from weeklens.sources.tables import Exports
    from weeklens.streaming.upsert import batch_fact_upsert, stream_fact_upsert

    x = Exports(spark, small)
    src = str(tmp_path / "rows")
    # split the export rows into three arrival batches by load time
    rows = x.rows.withColumn("part", F.ntile(3).over(Window.orderBy("loaded_at")))
    for p in (1, 2, 3):
        rows.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(src)
    got = stream_fact_upsert(spark, small, table_path=str(tmp_path / "facts"), checkpoint=str(tmp_path / "ck"),
                             source_path=src, max_files_per_trigger=1)
    exp = batch_fact_upsert(x.rows, x.vendor_master, x.registry, x.aliases)
    got = got.select(*exp.columns)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_run_all_phases_resumes(spark, small, tmp_path):
    from weeklens.plans.pipeline import run_all_phases

    whole = {r["phase"]: (r["position"], r["rows"])
             for r in run_all_phases(spark, small, "whole", out_root=str(tmp_path / "a")).collect()}
    # a run stopped after two phases, then restarted with every phase selected
    root = str(tmp_path / "b")
    first = run_all_phases(spark, small, "stopped", phases=("ingest", "score"), out_root=root).collect()
    assert [r["phase"] for r in first] == ["ingest", "score"]
    resumed = {r["phase"]: (r["position"], r["rows"])
               for r in run_all_phases(spark, small, "stopped", out_root=root).collect()}
    assert resumed == whole
    assert [p for p, _ in sorted(whole.items(), key=lambda kv: kv[1][0])] == [
        "ingest", "score", "comment", "forecast", "dashboard", "evaluate"]
    with pytest.raises(ValueError):
        run_all_phases(spark, small, "bad", phases=("ingest", "publish"), out_root=root)
