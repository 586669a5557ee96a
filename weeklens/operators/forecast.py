"""Weekly series and forecasts.

A series is one (level, entity, metric): the weekly sum of valued facts, weeks
without values absent. Both levels come from one scan with grouping sets. Drift,
smoothing and their backtests are closed-form aggregates over each series' points
(a series holds at most one point per calendar week, so its sorted point array is
bounded by the calendar); the seasonal and recurrent models fit one small NumPy
model per series, many series at a time, with the series spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklens.functions.values import round_half_even, safe_div
from weeklens.operators.levels import entity_id, nsjoin
from weeklens.session import shuffle_partitions

SERIES_KEY = ["level", "vendor_code", "asin", "metric"]
HORIZONS = (4, 6, 12)
METHODS = ("fallback", "smoothing", "seasonal", "sequence", "ensemble")
# Ridge penalties of the seasonal model, in units of squared years and of points.
TREND_PENALTY = 0.01
SEASON_PENALTY = 1.0
LOWER_IS_BETTER = ("SoROOS", "PCOGS", "Customer_Returns")


def weekly_series(facts: DataFrame) -> DataFrame:
    """One point per level, entity, metric and week: the sum of valued facts. Vendor
    totals include the vendor's rows without an ASIN."""
    f = facts.filter(F.col("value").isNotNull()).select("vendor_code", "asin", "metric", "week_start", "value")
    g = f.groupingSets(
        [["vendor_code", "asin", "metric", "week_start"], ["vendor_code", "metric", "week_start"]],
        "vendor_code", "asin", "metric", "week_start",
    ).agg(F.grouping("asin").alias("gid"), F.sum("value").alias("value"))
    level = F.when(F.col("gid") == 1, F.lit("vendor")).otherwise(F.lit("asin"))
    out = g.select(level.alias("level"), "vendor_code", "asin", "metric", "week_start", "value")
    return out.filter((F.col("level") == "vendor") | F.col("asin").isNotNull())


def _points(series: DataFrame, cutoff=None) -> DataFrame:
    """Points up to ``cutoff``: a date, or a one-row DataFrame with a ``cutoff`` column
    (a data-derived cut-off stays inside the plan as a broadcast one-row join)."""
    s = series
    if isinstance(cutoff, DataFrame):
        c = cutoff.select(F.col("cutoff").alias("__cutoff"))
        s = s.crossJoin(F.broadcast(c)).filter(F.col("week_start") <= F.col("__cutoff")).drop("__cutoff")
    elif cutoff is not None:
        s = s.filter(F.col("week_start") <= F.lit(cutoff).cast("date"))
    return s


def series_arrays(series: DataFrame, cutoff=None) -> DataFrame:
    """Per series: points sorted by week (``xs`` values, ``n``, first/last week)."""
    s = _points(series, cutoff)
    g = s.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("week_start", "value"))).alias("pts"),
        F.stddev_pop("value").alias("sd_pop"),
    )
    return g.select(*SERIES_KEY, F.transform("pts", lambda p: p["value"]).alias("xs"),
                    F.size("pts").alias("n"), F.element_at("pts", -1)["week_start"].alias("last_week"),
                    "sd_pop")


def _horizons(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    return df.withColumn("horizon", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))


def _drift(series: DataFrame, cutoff, horizons: Sequence[int]) -> DataFrame:
    """Per series and horizon the forecast of :func:`drift_forecast` beside the series' length
    (``n``), ``last`` value and week, and population deviation (``sd``)."""
    s = _points(series, cutoff)
    g = s.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min_by("value", "week_start").alias("first"),
        F.max_by("value", "week_start").alias("last"), F.max("week_start").alias("last_week"),
        F.stddev_pop("value").alias("sd"))
    fc = F.when(F.col("n") == 1, F.col("last")).otherwise(
        F.col("last") + F.col("horizon") * (F.col("last") - F.col("first")) / (F.col("n") - 1))
    return _horizons(g, horizons).withColumn("forecast", fc)


def drift_forecast(series: DataFrame, cutoff=None, horizons: Sequence[int] = HORIZONS,
                   buffer: float = 0.15) -> DataFrame:
    """last + h x mean weekly change, with bounds ± (population deviation + buffer x
    |forecast|); method ``fallback``."""
    band = F.col("sd") + buffer * F.abs(F.col("forecast"))
    return _drift(series, cutoff, horizons).select(
        *SERIES_KEY, F.col("horizon").cast("int"), F.date_add("last_week", F.col("horizon") * 7).alias("forecast_week"), "forecast",
        (F.col("forecast") - band).alias("lower"), (F.col("forecast") + band).alias("upper"), F.lit("fallback").alias("method"))


def _level_at(xs: F.Column, p, alpha: float) -> F.Column:
    """Exponentially smoothed level after the first ``p`` values of ``xs`` (seeded by
    the first value): a scalar fold, linear in ``p``."""
    return F.aggregate(F.slice(xs, 2, p - 1), F.element_at(xs, 1),
                       lambda acc, x: alpha * x + (1 - alpha) * acc)


def _step_expr(xs: F.Column, m: F.Column, k: int = 4) -> F.Column:
    """Mean of the last ``min(k, m - 1)`` consecutive differences of the first ``m``
    values, 0 when ``m`` is 1."""
    d = F.least(F.lit(k), m - 1)
    return F.when(m <= 1, F.lit(0.0)).otherwise(
        (F.element_at(xs, m) - F.element_at(xs, m - d)) / d)


def smoothing_forecast(series: DataFrame, cutoff=None, horizons: Sequence[int] = HORIZONS,
                       alpha: float = 0.3) -> DataFrame:
    """Smoothed level + h x the mean of the last four weekly changes; method ``smoothing``."""
    a = series_arrays(series, cutoff)
    a = a.withColumn("level_", _level_at(F.col("xs"), F.col("n"), alpha)).withColumn(
        "step", _step_expr(F.col("xs"), F.col("n")))
    a = _horizons(a, horizons)
    h = F.col("horizon")
    return a.select(*SERIES_KEY, F.col("horizon").cast("int"),
                    F.date_add("last_week", h * 7).alias("forecast_week"),
                    (F.col("level_") + h * F.col("step")).alias("forecast"), F.lit("smoothing").alias("method"))


def _last_levels(xs: F.Column, n: F.Column, k: F.Column, alpha: float) -> F.Column:
    """The smoothed levels after the first ``n - k`` to ``n - 1`` values of ``xs``: one pass over the
    series, which each further level continues."""
    return F.aggregate(F.slice(xs, n - k + 1, k - 1), F.array(_level_at(xs, n - k, alpha)),
                       lambda acc, x: F.concat(acc, F.array(alpha * x + (1 - alpha) * F.element_at(acc, -1))))


def _mean(arr: F.Column) -> F.Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + e) / F.size(arr)


def backtest_mae(series: DataFrame, cutoff=None, k_max: int = 4, alpha: float = 0.3) -> DataFrame:
    """Mean absolute one-step error of each method over the last ``k = min(4, n - 1)``
    points, refitting on all earlier points; series whose first fit has fewer than
    two points get no row."""
    a = series_arrays(series, cutoff)
    a = a.withColumn("k", F.least(F.lit(k_max), F.col("n") - 1)).filter(F.col("n") - F.col("k") >= 2)
    a = a.withColumn("levels", _last_levels(F.col("xs"), F.col("n"), F.col("k"), alpha))
    xs, n, k = F.col("xs"), F.col("n"), F.col("k")
    targets = F.sequence(n - k + 1, n)
    drift_err = F.transform(targets, lambda t: F.abs(
        F.element_at(xs, t) - (F.element_at(xs, t - 1)
                               + (F.element_at(xs, t - 1) - F.element_at(xs, 1)) / (t - 2))))
    smooth_err = F.transform(targets, lambda t: F.abs(
        F.element_at(xs, t) - (F.element_at("levels", t - n + k) + _step_expr(xs, t - 1))))
    # Expanded from plain columns: an array of both errors would be computed a second time, to test
    # that it isn't empty, with the series taken apart anew for every value read.
    a = a.select(*SERIES_KEY, F.col("k").cast("int").alias("k"), _mean(drift_err).alias("fallback"), _mean(smooth_err).alias("smoothing"))
    return a.unpivot([*SERIES_KEY, "k"], ["fallback", "smoothing"], "method", "mae").select(*SERIES_KEY, "method", "mae", "k")


def ensemble_forecast(series: DataFrame, cutoff=None, horizons: Sequence[int] = HORIZONS,
                      configured: tuple[float, float] = (1.0, 0.0)) -> DataFrame:
    """Drift and smoothing blended with weights 1 / (MAE + 1e-6) (0 without a
    backtest; the configured weights when neither method has one). Bounds come from
    the drift forecast."""
    d = drift_forecast(series, cutoff, horizons).select(
        *SERIES_KEY, "horizon", F.col("forecast").alias("f_d"), "lower", "upper")
    s = smoothing_forecast(series, cutoff, horizons).select(*SERIES_KEY, "horizon", F.col("forecast").alias("f_s"))
    bt = backtest_mae(series, cutoff).groupBy(*SERIES_KEY).agg(
        F.first(F.when(F.col("method") == "fallback", F.col("mae")), ignorenulls=True).alias("mae_d"),
        F.first(F.when(F.col("method") == "smoothing", F.col("mae")), ignorenulls=True).alias("mae_s"))
    j = nsjoin(nsjoin(d, s, SERIES_KEY + ["horizon"], "left"), bt, SERIES_KEY, "left")
    none = F.col("mae_d").isNull() & F.col("mae_s").isNull()
    wd = F.when(none, F.lit(configured[0])).otherwise(F.coalesce(1.0 / (F.col("mae_d") + 1e-6), F.lit(0.0)))
    ws = F.when(none, F.lit(configured[1])).otherwise(F.coalesce(1.0 / (F.col("mae_s") + 1e-6), F.lit(0.0)))
    j = j.withColumn("wd", wd).withColumn("ws", ws).withColumn("wt", F.col("wd") + F.col("ws"))
    fc = (F.col("wd") * F.col("f_d") + F.col("ws") * F.coalesce(F.col("f_s"), F.lit(0.0))) / F.col("wt")
    return j.select(*SERIES_KEY, "horizon", fc.alias("forecast"), "lower", "upper",
                    F.array(F.col("wd") / F.col("wt"), F.col("ws") / F.col("wt")).alias("weights"))


def forecast_outlook(series: DataFrame, cutoff=None, horizons: Sequence[int] = HORIZONS,
                     min_history: int = 3, lower_is_better: Sequence[str] = LOWER_IS_BETTER) -> DataFrame:
    """Expected change, gain and risk class of each drift forecast."""
    j = _drift(series, cutoff, horizons).withColumn("method", F.lit("fallback"))
    delta = round_half_even(F.col("forecast") - F.col("last"), 4)
    j = j.withColumn("delta", delta).withColumn("delta_pct", safe_div(F.col("delta"), F.col("last")))
    flip = F.col("metric").isin(list(lower_is_better))
    adj = F.when(flip, -F.col("delta")).otherwise(F.col("delta"))
    adj_pct = F.when(flip, -F.col("delta_pct")).otherwise(F.col("delta_pct"))
    gain = F.when(adj.isNotNull(), F.greatest(adj, F.lit(0.0)))
    risk = (F.when(adj_pct <= -0.05, F.lit("critical")).when(adj_pct <= -0.025, F.lit("at_risk"))
            .when(adj_pct >= 0.10, F.lit("high_performing")).when(adj_pct >= 0.05, F.lit("growing"))
            .when(adj <= 0, F.lit("at_risk")).when(adj > 0, F.lit("growing")).otherwise(F.lit("steady")))
    code = F.create_map(*[F.lit(x) for kv in (("critical", 0), ("at_risk", 1), ("steady", 2), ("growing", 3),
                                               ("high_performing", 4)) for x in kv])
    j = j.withColumn("risk", risk)
    eid = F.when(F.col("asin").isNotNull(), F.concat_ws("_", "vendor_code", "asin")).otherwise(F.col("vendor_code"))
    return j.select("level", eid.alias("entity_id"), "vendor_code", "asin", "metric", "horizon", "forecast",
                    "delta", "delta_pct", gain.alias("gain"), "risk", code[F.col("risk")].cast("int").alias("risk_code"),
                    (F.col("n") >= min_history).alias("history_ok"), "method")


def series_reliability(series: DataFrame) -> DataFrame:
    """Forecastability class of each series from its length and coefficient of variation."""
    g = series.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("value").alias("sd"),
                                        F.avg("value").alias("mean"))
    cv = F.when(F.col("mean") == 0, F.lit(1.0)).otherwise(F.col("sd") / F.col("mean"))
    g = g.withColumn("cv", cv)
    rel = (F.when((F.col("n") >= 52) & (F.col("cv") <= 0.2), F.lit("high"))
           .when((F.col("n") >= 24) & (F.col("cv") <= 0.35), F.lit("medium")).otherwise(F.lit("low")))
    return g.select(*SERIES_KEY, F.col("n").cast("long"), "cv", rel.alias("reliability"))


# ------------------------------------------------------------- per-series model fits

def _fit_series(points: DataFrame, fit: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fit`` to frames that hold the points of many whole series, in order of week.

    Points are hash-partitioned by series into a fixed number of partitions (those a shuffle
    starts with, at least twice the cores), as adaptive execution would merge
    partitions that are small by bytes but heavy to compute. A hash of the key leads the
    sort, which tells series apart at the first comparison."""
    spark = points.sparkSession
    n = max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    ordered = points.select(*SERIES_KEY, "week_start", "value", F.xxhash64(*SERIES_KEY).alias("series_hash")).repartition(
        n, "series_hash").sortWithinPartitions("series_hash", *SERIES_KEY, "week_start")

    def fit_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if len(frame):
                last = _starts(frame)[-1]  # more of this series may follow
                rest = frame.iloc[last:]
                if last:
                    yield fit(frame.iloc[:last])
        if rest is not None:
            yield fit(rest)

    return ordered.select(*SERIES_KEY, "week_start", "value").mapInPandas(fit_all, schema)


def _starts(points: pd.DataFrame) -> np.ndarray:
    """Where each series of a frame begins."""
    codes = np.column_stack([pd.factorize(points[c])[0] for c in SERIES_KEY])
    return np.concatenate([[0], np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1])


def _weeks(points: pd.DataFrame) -> np.ndarray:
    """The week number of each point, counted from 1970."""
    return points["week_start"].to_numpy("datetime64[D]").astype(np.int64) / 7.0


def _by_length(lengths: np.ndarray, points: int) -> Iterator[np.ndarray]:
    """Groups of series of similar length, with about ``points`` points each at most."""
    order = np.argsort(lengths, kind="stable")
    size = np.ceil(4 * np.log2(lengths[order])) * len(lengths) * lengths.max() + np.cumsum(lengths[order]) // points
    return iter(np.split(order, np.flatnonzero(np.diff(size)) + 1))


def _forecast_rows(points: pd.DataFrame, starts: np.ndarray, horizons: Sequence[int], forecast: np.ndarray, band: np.ndarray,
                   method: str) -> pd.DataFrame:
    """Rows of ``FIT_SCHEMA`` from forecasts (series x horizon) and the half width of their interval."""
    last = points["week_start"].to_numpy("datetime64[D]")[np.append(starts[1:], len(points)) - 1]
    out = points[SERIES_KEY].iloc[np.repeat(starts, len(horizons))].reset_index(drop=True)
    return out.assign(horizon=np.tile(np.array(horizons, np.int32), len(starts)),
                      forecast_week=(last[:, None] + 7 * np.array(horizons)).ravel().astype(object),
                      forecast=forecast.ravel(), lower=(forecast - band[:, None]).ravel(), upper=(forecast + band[:, None]).ravel(),
                      method=method)


FIT_SCHEMA = ("level string, vendor_code string, asin string, metric string, horizon int, "
              "forecast_week date, forecast double, lower double, upper double, method string")


def _design(t: np.ndarray, origin: np.ndarray, fourier: int) -> np.ndarray:
    """Trend in years since ``origin`` and yearly harmonics of the weeks ``t``, along a new last axis."""
    angles = 2 * np.pi * t[..., None] * np.arange(1, fourier + 1) / 52.1775
    return np.concatenate([((t - origin) / 52.0)[..., None], np.sin(angles), np.cos(angles)], axis=-1)


def _penalty(fourier: int) -> np.ndarray:
    return np.diag([TREND_PENALTY] + [SEASON_PENALTY] * (2 * fourier))


def _fit_seasonal(pdf: pd.DataFrame, horizons: Sequence[int], fourier: int, z: float) -> pd.DataFrame:
    """Ridge fits of a linear trend plus ``fourier`` yearly harmonics, the same for every
    length: the penalty outweighs a few points, so a short series is forecast near its
    mean, and fades as points accumulate. The interval is ± z x residual deviation.

    All series of a frame are fitted at once: their normal equations are sums over their points."""
    starts = _starts(pdf)
    n = np.diff(np.append(starts, len(pdf)))
    of = np.repeat(np.arange(len(starts)), n)
    t, y = _weeks(pdf), pdf["value"].to_numpy(float)
    middle, mean = np.add.reduceat(t, starts) / n, np.add.reduceat(y, starts) / n
    x = _design(t, middle[of], fourier)
    centre = np.add.reduceat(x, starts) / n[:, None]
    x, rest = x - centre[of], y - mean[of]
    products = np.add.reduceat(x[:, :, None] * x[:, None, :], starts)
    coef = np.linalg.solve(products + _penalty(fourier), np.add.reduceat(x * rest[:, None], starts)[:, :, None])[:, :, 0]
    sd = np.sqrt(np.add.reduceat((rest - (x * coef[of]).sum(axis=1)) ** 2, starts) / n)
    ahead = _design(t[starts + n - 1][:, None] + np.array(horizons, float), middle[:, None], fourier)
    forecast = mean[:, None] + np.einsum("shk,sk->sh", ahead - centre[:, None, :], coef)
    return _forecast_rows(pdf, starts, horizons, forecast, z * sd, "seasonal")


def seasonal_forecast(series: DataFrame, cutoff=None, horizons: Sequence[int] = HORIZONS,
                      fourier: int = 3, z: float = 1.2816) -> DataFrame:
    """Trend plus yearly seasonality fitted per series (series are distributed by Spark),
    with an interval of ± z residual deviations (80%)."""
    s = _points(series, cutoff)
    hs = tuple(int(h) for h in horizons)
    return _fit_series(s, lambda pdf: _fit_seasonal(pdf, hs, fourier, z), FIT_SCHEMA)


BACKTEST_SCHEMA = ("level string, vendor_code string, asin string, metric string, horizon int, pairs bigint, fallback_mae double, "
                   "smoothing_mae double, seasonal_mae double, best_method string")


def _seasonal_replay(t: np.ndarray, y: np.ndarray, used: np.ndarray, horizons: Sequence[int], fourier: int) -> np.ndarray:
    """Forecasts of the seasonal model (series x point x horizon), fitted anew to the points up
    to each one; zero where the point is not ``used``.

    The normal equations of a fit are sums over its points, so those of all fits are running
    sums, and small systems of equations are solved for all of them at once."""
    first = t[:, :1]
    x, shifted = _design(t, first, fourier), y - y[:, :1]
    n = np.arange(1, t.shape[1] + 1)[None, :, None]
    centre, mean = np.cumsum(x, axis=1) / n, np.cumsum(shifted, axis=1) / n[..., 0]
    target = (np.cumsum(x * shifted[..., None], axis=1) - n * centre * mean[..., None])[used]
    products = np.cumsum(x[..., :, None] * x[..., None, :], axis=1)[used]
    centre, n = centre[used], np.broadcast_to(n[..., 0], t.shape)[used]
    products -= n[:, None, None] * centre[:, :, None] * centre[:, None, :]
    coef = np.linalg.solve(products + _penalty(fourier), target[..., None])[..., 0]
    ahead = _design(t[used][:, None] + np.array(horizons, float), np.broadcast_to(first, t.shape)[used][:, None], fourier)
    made = np.zeros((*t.shape, len(horizons)))
    made[used] = (y[:, :1] + mean)[used][:, None] + np.einsum("nhk,nk->nh", ahead - centre[:, None, :], coef)
    return made


def _replay(pdf: pd.DataFrame, horizons: Sequence[int], alpha: float, fourier: int) -> pd.DataFrame:
    """The errors of all methods over every past forecast of each series of a frame."""
    starts = _starts(pdf)
    lengths = np.diff(np.append(starts, len(pdf)))
    weeks, values, h = _weeks(pdf).astype(np.int64), pdf["value"].to_numpy(float), np.array(horizons)
    place = np.repeat(np.arange(len(starts)), lengths) * (1 << 32) + weeks  # ascends over the whole frame
    parts = []
    for group in _by_length(lengths, 20_000):
        i = np.arange(lengths[group].max())
        at = starts[group][:, None] + np.minimum(i, lengths[group][:, None] - 1)  # shorter series repeat their last point
        t, y = weeks[at], values[at]
        wanted = place[at][..., None] + h
        target = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
        known = (place[target] == wanted) & ((i > 0) & (i < lengths[group][:, None]))[..., None]
        level = np.array(y)
        for k in i[1:]:
            level[:, k] = alpha * y[:, k] + (1 - alpha) * level[:, k - 1]
        back = np.minimum(i, 4)
        made = {"fallback": y[..., None] + h * ((y - y[:, :1]) / np.maximum(i, 1))[..., None],
                "smoothing": level[..., None] + h * ((y - y[:, i - back]) / np.maximum(back, 1))[..., None],
                "seasonal": _seasonal_replay(t.astype(float), y, known.any(axis=2), horizons, fourier)}
        pairs = known.sum(axis=1)
        s, j = np.nonzero(pairs)
        errors = {m: (np.where(known, np.abs(f - values[target]), 0.0).sum(axis=1)[s, j] / pairs[s, j]) for m, f in made.items()}
        rounded = {f"{m}_mae": [round(e, 6) for e in es.tolist()] for m, es in errors.items()}
        best = np.array(list(made))[np.argmin(np.array(list(rounded.values())), axis=0)]
        parts.append(pdf[SERIES_KEY].iloc[starts[group][s]].reset_index(drop=True).assign(
            horizon=h[j].astype(np.int32), pairs=pairs[s, j], **rounded, best_method=best.astype(object)))
    return pd.concat(parts, ignore_index=True)


def forecast_backtest(series: DataFrame, horizons: Sequence[int] = HORIZONS, alpha: float = 0.3, fourier: int = 3) -> DataFrame:
    """Mean absolute error of the drift, smoothing and seasonal forecasts made from every past
    point of a series, and the best method for each horizon.

    Forecasts use only the points up to theirs, beginning with the second, and count where the
    series has a value in the week they are for."""
    hs = tuple(int(h) for h in horizons)
    return _fit_series(series, lambda pdf: _replay(pdf, hs, alpha, fourier), BACKTEST_SCHEMA)


def _lstm_forecasts(y: np.ndarray, n: np.ndarray, mean: np.ndarray, scale: np.ndarray, ahead: int, window: int, units: int,
                    epochs: int, seeds: Sequence[int]) -> np.ndarray:
    """Train a one-layer LSTM (``units`` cells) for each row of ``y``, a series of ``n`` values and
    zeros behind them, on ``window``-value windows of the standardised series with Adam; then
    forecast ``ahead`` values recursively. Weeks before the first point count as the series'
    mean, so that a series of any length can be trained on.

    The networks share nothing: each has its own weights, and a leading axis for the series
    lets one NumPy call advance them all."""
    real = np.arange(y.shape[1]) < n[:, None]
    z = np.where(real, (y - mean[:, None]) / scale[:, None], 0.0)
    z = np.concatenate([np.zeros((len(y), window)), z], axis=1)
    xs, ts = np.lib.stride_tricks.sliding_window_view(z[:, :-1], window, axis=1), z[:, window:]
    xs, ts, share = xs.transpose(0, 2, 1), ts[:, None, :], (2.0 * real / n[:, None])[:, None, :]
    rngs = [np.random.default_rng(seed) for seed in seeds]
    params = {k: np.stack([rng.normal(0, 0.3, shape) for rng in rngs])
              for k, shape in (("W", (4 * units, 1)), ("U", (4 * units, units)), ("V", (1, units)))}
    params |= {"b": np.zeros((len(y), 4 * units, 1)), "c": np.zeros((len(y), 1, 1))}
    params["b"][:, units:2 * units] = 1.0  # forget-gate bias
    first, second = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    # Gates stand in the order input, forget, output, candidate. As sigmoid(a) = (1 + tanh(a / 2)) / 2, one tanh serves all.
    gate = [slice(q * units, (q + 1) * units) for q in range(4)]
    half = np.repeat([0.5, 1.0], [3 * units, units])[:, None]
    base = 1.0 - half

    def forward(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        h = c = np.zeros((len(batch), units, batch.shape[2]))
        steps = []
        for k in range(window):
            x = np.ascontiguousarray(batch[:, k:k + 1])
            a = params["W"] * x
            a += params["b"]
            if k:
                a += params["U"] @ h
            a *= half
            np.tanh(a, out=a)
            a *= half
            a += base
            i, f, o, g = (a[:, q] for q in gate)
            before = h, c
            c = f * c + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            steps.append((x, *before, a, tanh_c))
        return params["V"] @ h + params["c"], h, steps

    lr, b1, b2, eps = 0.01, 0.9, 0.999, 1e-8
    for epoch in range(1, epochs + 1):
        pred, h_last, steps = forward(xs)
        err = (pred - ts) * share
        grads = {"V": err @ h_last.transpose(0, 2, 1), "c": err.sum(axis=2, keepdims=True), "W": 0.0, "U": 0.0, "b": 0.0}
        dh, dc = params["V"].transpose(0, 2, 1) * err, 0.0
        for k in reversed(range(window)):
            x, h_prev, c_prev, gates, tanh_c = steps[k]
            i, f, o, g = (gates[:, q] for q in gate)
            dc = dc + dh * o * (1 - tanh_c * tanh_c)
            da = gates * (1 - gates)
            for q, d in zip(gate, (dc * g, dc * c_prev, dh * tanh_c)):
                da[:, q] *= d
            np.multiply(dc * i, 1 - g * g, out=da[:, gate[3]])
            grads["W"] = grads["W"] + da @ x.transpose(0, 2, 1)
            grads["b"] = grads["b"] + da.sum(axis=2, keepdims=True)
            if k:
                grads["U"] = grads["U"] + da @ h_prev.transpose(0, 2, 1)
                dh = params["U"].transpose(0, 2, 1) @ da
                dc = dc * f
        for k, grad in grads.items():
            first[k] = b1 * first[k] + (1 - b1) * grad
            second[k] = b2 * second[k] + (1 - b2) * grad ** 2
            params[k] -= lr * (first[k] / (1 - b1 ** epoch)) / (np.sqrt(second[k] / (1 - b2 ** epoch)) + eps)
    recent = np.take_along_axis(z, n[:, None] + np.arange(window), axis=1)
    out = []
    for _ in range(ahead):
        out.append(forward(recent[:, :, None])[0][:, 0, 0])
        recent = np.column_stack([recent[:, 1:], out[-1]])
    return np.column_stack(out).astype(float) * scale[:, None] + mean[:, None]


def _fit_sequence(pdf: pd.DataFrame, horizons: Sequence[int], window: int, units: int, epochs: int) -> pd.DataFrame:
    starts = _starts(pdf)
    n = np.diff(np.append(starts, len(pdf)))
    values = pdf["value"].to_numpy(float)
    mean = np.add.reduceat(values, starts) / n
    sd = np.sqrt(np.add.reduceat((values - np.repeat(mean, n)) ** 2, starts) / n)
    scale = np.where(sd > 0, sd, 1.0)
    seeds = [_stable_seed(key) for key in pdf[SERIES_KEY].iloc[starts].to_dict("records")]
    forecast = np.empty((len(starts), len(horizons)))
    for group in _by_length(n, 500):
        at = np.minimum(starts[group][:, None] + np.arange(n[group].max()), len(pdf) - 1)
        made = _lstm_forecasts(values[at], n[group], mean[group], scale[group], max(horizons), window, units, epochs,
                               [seeds[i] for i in group])
        forecast[group] = made[:, np.array(horizons) - 1]
    return _forecast_rows(pdf, starts, horizons, forecast, sd, "sequence")


def _stable_seed(key) -> int:
    import zlib

    text = "|".join(str(key[c]) for c in ("level", "vendor_code", "asin", "metric"))
    return zlib.crc32(text.encode("utf-8"))


def sequence_forecast(series: DataFrame, cutoff=None, horizons: Sequence[int] = HORIZONS,
                      window: int = 6, units: int = 16, epochs: int = 100) -> DataFrame:
    """A small recurrent network trained per series on ``window``-week windows and
    rolled forward recursively; bounds ± the series' population deviation. Seeds derive
    from the series key, so reruns give the same forecasts."""
    s = _points(series, cutoff)
    hs = tuple(int(h) for h in horizons)
    return _fit_series(s, lambda pdf: _fit_sequence(pdf, hs, window, units, epochs), FIT_SCHEMA)


def union_forecasts(series: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per series, horizon and method, with the series' reliability; the forecast is
    null where a method gives none."""
    made = None
    for method, fc in zip(METHODS, (drift_forecast, smoothing_forecast, seasonal_forecast, sequence_forecast,
                                    ensemble_forecast), strict=True):
        part = fc(series, horizons=horizons).select(*SERIES_KEY, "horizon", F.lit(method).alias("method"), "forecast")
        made = part if made is None else made.unionByName(part)
    last = series.groupBy(*SERIES_KEY).agg(F.max("week_start").alias("last_week"))
    known = nsjoin(last, series_reliability(series).select(*SERIES_KEY, "reliability"), SERIES_KEY)
    grid = _horizons(known, horizons).withColumn("method", F.explode(F.array(*[F.lit(m) for m in METHODS])))
    j = nsjoin(grid, made, SERIES_KEY + ["horizon", "method"], "left")
    return j.select("level", entity_id().alias("entity_id"), "vendor_code", "asin", "metric",
                    F.col("horizon").cast("int").alias("horizon"), "method",
                    F.date_add("last_week", F.col("horizon") * 7).alias("forecast_week"), "forecast", "reliability")
