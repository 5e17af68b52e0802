"""Model-fitting queries, tested against a direct solution or a holdout set."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.clock import timestamp_literal
from ticketlake.models import adjustment, anomalies, predictors, segments
from ticketlake.models.scorecard import Scorecard
from ticketlake.operators import trends
from ticketlake.queries.common import (
    REPORTING_TIME,
    trailing_date_range,
    latest_month_start,
    create_store,
)
from ticketlake.sources.dataset import Dataset

_FORECAST_DAYS = 14


def breach_risk_model(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Train and save a breach risk model on earlier tickets, then score the latest month."""
    return _train_and_score(
        spark, data_dir, now, predictors.train_breach_risk, predictors.breach_risk
    )


def resolution_time_model(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Train and save a model that predicts resolution hours, then score the latest month."""
    return _train_and_score(
        spark,
        data_dir,
        now,
        predictors.train_resolution_time,
        predictors.resolution_time,
    )


def severity_triage_model(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Train and save a ticket urgency classifier, then score the latest month."""
    return _train_and_score(
        spark, data_dir, now, predictors.train_urgency, predictors.urgency
    )


def breach_explanations(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Explain the breach model's predictions for the highest-risk open tickets."""
    tickets = Dataset(spark, data_dir).tickets
    model = predictors.train_breach_risk(tickets, latest_month_start(now))
    return predictors.explain_breach_risk(model, tickets)


def unusual_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's anomaly score and reason. Sort by score to prioritise review."""
    return anomalies.score_ticket_anomalies(Dataset(spark, data_dir).tickets)


def volume_forecast(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Backtest each market's volume forecast against actuals for the last two weeks."""
    dataset = Dataset(spark, data_dir)
    market_values = dataset.field_values.filter(F.col("field_name") == "market")
    markets = market_values.select(F.col("field_value").alias("market"))
    start_date, _ = trailing_date_range(now, _FORECAST_DAYS)
    return trends.forecast_volume(dataset.tickets, markets, start_date, _FORECAST_DAYS)


def dealer_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's resolution speed before and after adjusting for ticket mix."""
    return adjustment.dealer_adjusted_speed(Dataset(spark, data_dir).tickets)


def mix_adjusted_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's breach rate, both observed and standardised to the expected mix."""
    dataset = Dataset(spark, data_dir)
    return adjustment.mix_adjusted_breach_rate(dataset.tickets, dataset.field_values)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into four segments."""
    dataset = Dataset(spark, data_dir)
    return segments.cluster_dealers(dataset.tickets, dataset.field_values)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    train: Callable[[DataFrame, datetime], Scorecard],
    score: Callable[[Scorecard, DataFrame], DataFrame],
) -> DataFrame:
    tickets = Dataset(spark, data_dir).tickets
    cutoff = latest_month_start(now)
    store = create_store(spark, "models")
    train(tickets, cutoff).save(store, score.__name__)
    holdout_tickets = tickets.filter(F.col("created_at") >= timestamp_literal(cutoff))
    return score(Scorecard.load(store, score.__name__), holdout_tickets)
