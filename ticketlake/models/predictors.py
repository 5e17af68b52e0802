"""Predictions for new tickets, using the features available at creation time.

The ``train_*`` functions fit on data before ``cutoff`` and return a scorecard that can be saved.
The other functions apply a scorecard to any tickets.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import hours_between, timestamp_literal
from ticketlake.models import scorecard
from ticketlake.models.scorecard import Scorecard
from ticketlake.operators.versions import get_latest_tickets

_INTAKE_FIELDS = (
    "category",
    "channel",
    "market",
    "dealer_id",
    "model_series",
    "model_year",
)
_URGENT, _ROUTINE = ("P1", "P2"), ("P3", "P4")

# Scores are clipped to this bound, so probabilities stay inside (0, 1) and hours stay finite.
_MAX_SCORE = 20.0


def train_breach_risk(tickets: DataFrame, cutoff: datetime) -> Scorecard:
    """Train a logistic model of SLA breach risk on the stored ``sla_breached`` flags."""
    train_df = tickets.filter(F.col("created_at") < timestamp_literal(cutoff))
    return scorecard.fit(
        train_df, _post_triage_features(), F.col("sla_breached"), logistic=True
    )


def breach_risk(model: Scorecard, tickets: DataFrame) -> DataFrame:
    """Predict each ticket's probability of breaching its SLA."""
    return model.apply(tickets, _post_triage_features()).select(
        "ticket_id",
        "created_at",
        "sla_breached",
        _probability().alias("breach_probability"),
    )


def explain_breach_risk(
    model: Scorecard,
    tickets: DataFrame,
    min_probability: float = 0.5,
    max_reasons: int = 3,
) -> DataFrame:
    """Return the top risk-increasing features for each open ticket that is likely to breach.

    ``odds_factor`` is a feature value's odds ratio relative to an average ticket. Open status is
    taken from a ticket's latest record. Tickets with no risk-increasing feature are omitted.
    """
    open_tickets = get_latest_tickets(tickets).filter(lifecycle.is_open())
    top_contributions = F.slice(F.sort_array("parts", asc=False), 1, max_reasons)
    risk_factors = F.filter(
        top_contributions, lambda contribution: contribution.weight > 0
    )
    return (
        model.apply(open_tickets, _post_triage_features())
        .withColumn("breach_probability", _probability())
        .filter(F.col("breach_probability") >= min_probability)
        .select("*", F.posexplode(risk_factors))
        .select(
            "ticket_id",
            "created_at",
            "dealer_id",
            "breach_probability",
            (F.col("pos") + 1).alias("reason_no"),
            "col.attribute",
            "col.value",
            F.exp("col.weight").alias("odds_factor"),
        )
    )


def train_resolution_time(tickets: DataFrame, cutoff: datetime) -> Scorecard:
    """Train a linear model of log resolution hours on tickets resolved before ``cutoff``."""
    train_df = tickets.filter(F.col("resolved_at") < timestamp_literal(cutoff))
    return scorecard.fit(
        train_df, _post_triage_features(), F.log(_actual_hours()), logistic=False
    )


def resolution_time(model: Scorecard, tickets: DataFrame) -> DataFrame:
    """Return each ticket's predicted and actual resolution time in hours."""
    return model.apply(tickets, _post_triage_features()).select(
        "ticket_id",
        "created_at",
        "severity",
        _actual_hours().alias("actual_hours"),
        F.exp(_clipped_score()).alias("predicted_hours"),
    )


def train_urgency(tickets: DataFrame, cutoff: datetime) -> Scorecard:
    """Train a logistic model of whether an agent will assign one of the two highest severities."""
    train_df = tickets.filter(F.col("created_at") < timestamp_literal(cutoff))
    return scorecard.fit(train_df, _intake_features(), _is_urgent(), logistic=True)


def urgency(model: Scorecard, tickets: DataFrame) -> DataFrame:
    """Predict each ticket's probability of being urgent, without using severity as a feature."""
    return model.apply(tickets, _intake_features()).select(
        "ticket_id",
        "created_at",
        _is_urgent().alias("urgent"),
        _probability().alias("urgent_probability"),
    )


def _intake_features() -> dict[str, Column]:
    time_features = {
        "weekday": F.dayname(F.col("created_at").cast("date")),
        "hour": F.hour("created_at"),
    }
    return {name: F.col(name) for name in _INTAKE_FIELDS} | time_features


def _post_triage_features() -> dict[str, Column]:
    return {"severity": F.col("severity")} | _intake_features()


def _actual_hours() -> Column:
    has_duration = F.col("resolved_at") > F.col("created_at")
    return F.when(has_duration, hours_between("created_at", "resolved_at"))


def _is_urgent() -> Column:
    severity = F.col("severity")
    return F.when(severity.isin(*_URGENT, *_ROUTINE), severity.isin(*_URGENT))


def _clipped_score() -> Column:
    return F.greatest(F.lit(-_MAX_SCORE), F.least("score", F.lit(_MAX_SCORE)))


def _probability() -> Column:
    return 1 / (1 + F.exp(-_clipped_score()))
