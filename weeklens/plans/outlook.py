"""Commentary, forecasting, evaluation and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklens.operators import forecast, insights, scorecard, weekly
from weeklens.operators import ingest
from weeklens.plans.ingestion import facts_of
from weeklens.session import checkpoint_dir
from weeklens.sources.sinks import write_table
from weeklens.sources.tables import Exports


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weekly_series(facts_of(spark, folder))


def weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly metric series of every vendor and ASIN."""
    return _series(spark, folder)


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Change class of each series' latest week."""
    return insights.week_over_week(_series(spark, folder))


def commentary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary, opportunity and risk comments per series."""
    facts = facts_of(spark, folder)
    return insights.commentary(insights.week_over_week(forecast.weekly_series(facts)),
                               scorecard.minmax_scorecard(facts))


def drift_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Average-change forecast of every series at each horizon."""
    return forecast.drift_forecast(_series(spark, folder))


def smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential-smoothing forecast of every series at each horizon."""
    return forecast.smoothing_forecast(_series(spark, folder))


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Trend-plus-yearly-seasonality forecast fitted per series."""
    return forecast.seasonal_forecast(_series(spark, folder))


def sequence_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Small recurrent-network forecast trained per series."""
    return forecast.sequence_forecast(_series(spark, folder))


def backtest_mae(spark: SparkSession, folder: str) -> DataFrame:
    """One-step backtest error of drift and smoothing per series."""
    return forecast.backtest_mae(_series(spark, folder))


def ensemble_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse-error blend of the drift and smoothing forecasts."""
    return forecast.ensemble_forecast(_series(spark, folder))


def forecast_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Expected change, gain and risk of each drift forecast."""
    return forecast.forecast_outlook(_series(spark, folder))


def series_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Forecastability class of each series."""
    return forecast.series_reliability(_series(spark, folder))


def _eval_errors(facts: DataFrame) -> DataFrame:
    series = forecast.weekly_series(facts)
    cutoff = insights.evaluation_cutoff(facts)
    fc = forecast.drift_forecast(series, cutoff)
    return insights.forecast_errors(fc, series)


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts from a cut-off twelve weeks back paired with actuals, with errors."""
    return _eval_errors(facts_of(spark, folder))


def forecast_health(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast accuracy grade per metric, level, horizon and method."""
    return insights.forecast_health(forecast_errors(spark, folder))


def forecast_evaluation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole evaluation job; with ``out_dir`` writes pairs, errors and health."""
    facts = facts_of(spark, folder)
    errors = _eval_errors(facts)
    if out_dir is None:
        return insights.forecast_health(errors)
    write_table(errors.select("level", "entity_id", "metric", "horizon", "method", "forecast_week", "forecast",
                              "actual"), f"{out_dir}/pairs")
    write_table(errors, f"{out_dir}/errors")
    stored = spark.read.parquet(f"{out_dir}/errors")
    write_table(insights.forecast_health(stored), f"{out_dir}/health")
    return spark.read.parquet(f"{out_dir}/health")


# ------------------------------------------------------------------ dashboard


class DashboardRun:
    """Frames behind the dashboard, built once over one fact table.

    The features and the headline forecast of each ASIN go into most sheets. They are
    checkpointed, so that the facts are not aggregated again for every one."""

    def __init__(self, spark: SparkSession, folder: str):
        x = Exports(spark, folder)
        self.facts = facts_of(spark, folder)
        checkpoint_dir(spark)
        self.l4w = weekly.l4w_aggregates(self.facts).checkpoint()
        self.kpis = weekly.growth_kpis(self.l4w)
        self.segments = weekly.growth_segments(self.l4w)
        self.outlook = forecast.forecast_outlook(forecast.weekly_series(self.facts))
        self.best = insights.best_forecast(self.outlook).checkpoint()
        self.priority = insights.priority_score(self.kpis, self.l4w, self.best)
        self.products = ingest.product_attributes(self.facts, x.product_master)
        self.registry = x.registry

    def table(self) -> DataFrame:
        return insights.dashboard_table(self.l4w, self.products, self.segments, self.kpis, self.best, self.priority)


def best_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Headline forecast per ASIN."""
    return insights.best_forecast(forecast_outlook(spark, folder))


def priority_score(spark: SparkSession, folder: str) -> DataFrame:
    """Action priority per ASIN."""
    return DashboardRun(spark, folder).priority


def scorecard_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard rows with latest comment classes and headline forecast."""
    facts = facts_of(spark, folder)
    scores = scorecard.minmax_scorecard(facts)
    series = forecast.weekly_series(facts)
    comments = insights.commentary(insights.week_over_week(series), scores)
    return insights.scorecard_insights(scores, comments, forecast.forecast_outlook(series))


def latest_kpi_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Latest weekly score and latest-week KPIs per entity."""
    from weeklens.operators.levels import by_level

    x = Exports(spark, folder)
    facts = facts_of(spark, folder)
    card = weekly.weekly_dimension_scorecard(facts, x.registry)
    return insights.latest_kpi_boards(card, by_level(facts), ingest.product_attributes(facts, x.product_master))


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row portfolio summary."""
    facts = facts_of(spark, folder)
    return insights.portfolio_summary(scorecard.minmax_scorecard(facts),
                                      forecast.forecast_outlook(forecast.weekly_series(facts)), facts)


def build_dashboard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-ASIN dashboard table; with ``out_dir`` writes one table per sheet and the
    portfolio summary."""
    run = DashboardRun(spark, folder)
    table = run.table()
    if out_dir is None:
        return table
    write_table(table, f"{out_dir}/asin_dashboard")
    write_table(run.segments, f"{out_dir}/segments")
    write_table(run.kpis, f"{out_dir}/growth_kpis")
    write_table(run.best, f"{out_dir}/best_forecast")
    write_table(insights.portfolio_summary(scorecard.minmax_scorecard(run.facts), run.outlook, run.facts),
                f"{out_dir}/portfolio_summary")
    return spark.read.parquet(f"{out_dir}/asin_dashboard")


def period_exports(spark: SparkSession, folder: str, frequency: str = "week", max_periods: int = 12,
                   out_dir: str | None = None) -> DataFrame:
    """Weekly scorecard rows of the latest ISO weeks (or months); with ``out_dir``
    one folder per period key."""
    card = weekly.weekly_dimension_scorecard(facts_of(spark, folder), Exports(spark, folder).registry)
    out = insights.period_exports(card, frequency, max_periods)
    if out_dir is not None:
        out.write.mode("overwrite").partitionBy("period_key").parquet(out_dir)
    return out


def union_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of every method for every series and horizon in one table."""
    return forecast.union_forecasts(_series(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Which method would have forecast each series best, replayed from every past week."""
    return forecast.forecast_backtest(_series(spark, folder))
