"""Rolling scores against a direct calculation, and publishing the same run twice."""

from statistics import NormalDist

import numpy as np
import pytest

from weeklens.operators import stats
from weeklens.operators.robust import MetricSetting, RobustConfig, rolling_standardize
from weeklens.plans import scoring
from weeklens.sources.sinks import write_partitioned


def test_lower_is_better_is_negated_before_standardising(spark):
    rng = np.random.default_rng(4)
    rows = [(f"e{e}", m, w, float(rng.integers(0, 9))) for e in range(12) for m in ("Late", "Sales") for w in (1, 2, 3)]
    cfg = RobustConfig(rolling_weeks=2, metrics=(MetricSetting("Late", 0.5, (0.05, 0.9), "none", "percentile", True),
                                                 MetricSetting("Sales", 0.5, (0.0, 1.0), "none", "robust_z", True)))
    found = rolling_standardize(spark.createDataFrame(rows, "entity_id string, metric string, week_order int, value double"), cfg)
    seen = 0
    for r in found.collect():
        pool = np.array([v for _, m, w, v in rows if m == r["metric"] and r["week_order"] - 1 <= w <= r["week_order"]])
        low, high = np.quantile(pool, (0.05, 0.9) if r["metric"] == "Late" else (0, 1))
        pool, x = -np.clip(pool, low, high), -np.clip(r["raw_value"], low, high)
        if r["metric"] == "Late":
            rank = (pool < x).sum() + ((pool == x).sum() + 1) / 2
            expected = NormalDist().inv_cdf(min(max(rank / len(pool), 0.001), 0.999))
        else:
            q1, q2, q3 = np.quantile(pool, (0.25, 0.5, 0.75))
            expected = (x - q2) / max(q3 - q1, cfg.iqr_floor)
        assert r["std_value"] == pytest.approx(expected, abs=1e-6)
        seen += 1
    assert seen == len(rows)


def test_rerun_replaces_its_run_only(spark, tmp_path):
    schema = "entity_id string, vendor_code string, week_order int, final_score double"
    rows = [("a", "V1", 1, 1.0), ("b", "V1", 2, 1.0), ("c", "V2", 1, 1.0)]
    out = str(tmp_path)
    publish = lambda some, run: {tuple(r) for r in scoring.publish_vendor_partitions(spark, spark.createDataFrame(some, schema), out, run).collect()}
    assert publish(rows, "r1") == {("r1", "V1", 2), ("r1", "V2", 1)}
    assert publish(rows, "r2") == {("r2", "V1", 2), ("r2", "V2", 1)}
    assert publish(rows[:2], "r1") == {("r1", "V1", 2)}
    assert spark.read.parquet(f"{out}/run_history").count() == 3
    assert {(r["run_id"], r["vendor_code"]) for r in spark.read.parquet(f"{out}/by_vendor").collect()} == {("r1", "V1"), ("r2", "V1"), ("r2", "V2")}


def test_written_files_are_sorted_and_do_not_overlap(spark, tmp_path):
    rows = [("small" if k % 10 == 0 else "large", (k * 37) % 1009) for k in range(1000)]
    path = str(tmp_path / "sorted")
    write_partitioned(spark.createDataFrame(rows, "week string, n int").repartition(5), path, "week", ("n",), rows_per_file=100)
    files = {}
    for r in spark.read.parquet(path).select("week", "n", "_metadata.file_path", "_metadata.row_index").orderBy("row_index").collect():
        files.setdefault((r["week"], r["file_path"]), []).append(r["n"])
    assert all(values == sorted(values) for values in files.values())
    for week, least in (("small", 1), ("large", 9)):
        own = sorted(values for (w, _), values in files.items() if w == week)
        assert len(own) >= least and sum(own, []) == sorted(n for w, n in rows if w == week)


def test_ranks_with_many_ties_equal_a_sort(spark):
    rng = np.random.default_rng(8)
    rows = [(f"g{rng.integers(3)}" if k % 3 else "large", None if k % 50 == 0 else float(rng.integers(-4, 5)), int(rng.integers(1, 4))) for k in range(900)]
    df = spark.createDataFrame(rows, "g string, v double, c int").repartition(7)
    for count in (None, "c"):
        found = {(r["g"], r["v"]): (r["n"], r["less"], r["total"]) for r in stats.value_ranks(df, ["g"], "v", count).collect()}
        weight = lambda keep: sum(c if count else 1 for g, v, c in rows if v is not None and keep(g, v))
        assert found == {(g, v): (weight(lambda a, b: (a, b) == (g, v)), weight(lambda a, b: a == g and b < v), weight(lambda a, b: a == g))
                         for g, v, _ in rows if v is not None}


@pytest.mark.parametrize(("transform", "method"), [("log1p", "robust_z"), ("logit", "percentile"), ("log1p", "percentile"), ("none", "robust_z")])
def test_transformed_pools_equal_a_direct_calculation(spark, transform, method):
    rng = np.random.default_rng(11)
    rows = [(f"e{e}", "M", w, float(rng.choice([-0.5, 0.0, 0.25, rng.random(), 1.0, 3.0]))) for e in range(15) for w in (1, 2, 4)]
    cfg = RobustConfig(rolling_weeks=3, metrics=(MetricSetting("M", 1.0, (0.1, 0.95), transform, method),))
    change = {"none": lambda x: x, "log1p": lambda x: np.log1p(np.maximum(x, 0)),
              "logit": lambda x: np.log(np.clip(x, 1e-5, 1 - 1e-5) / (1 - np.clip(x, 1e-5, 1 - 1e-5)))}[transform]
    for r in rolling_standardize(spark.createDataFrame(rows, "entity_id string, metric string, week_order int, value double"), cfg).collect():
        pool = np.array([v for _, _, w, v in rows if r["week_order"] - 2 <= w <= r["week_order"]])
        low, high = np.quantile(pool, (0.1, 0.95))
        pool, x = change(np.clip(pool, low, high)), change(np.clip(r["raw_value"], low, high))
        if method == "percentile":
            same = np.isclose(pool, x, atol=1e-12)
            rank = ((pool < x) & ~same).sum() + (same.sum() + 1) / 2
            expected = NormalDist().inv_cdf(min(max(rank / len(pool), 0.001), 0.999))
        else:
            q1, q2, q3 = np.quantile(pool, (0.25, 0.5, 0.75))
            expected = (x - q2) / max(q3 - q1, cfg.iqr_floor)
        assert r["std_value"] == pytest.approx(expected, abs=1e-6)
