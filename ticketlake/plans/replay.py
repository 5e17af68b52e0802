"""Reprocess quarantined lines whose market or model year can be inferred from other data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.skew import prefilter_by_keys
from ticketlake.plans.load import REJECTED_LINES
from ticketlake.session import materialise
from ticketlake.sources import landing
from ticketlake.sources.curated import TICKETS, from_raw, rejection_reason
from ticketlake.sources.store import Store

_DEALER_MARKET_PATTERN = r"\ADLR-([A-Z]{2})-00[1-8]\z"


def replay_quarantine(store: Store) -> DataFrame:
    """Move repairable lines from quarantine to the curated table.

    A missing market is extracted from a well-formed dealer ID, and a missing model year is
    inferred from the vehicle's curated tickets if they all agree. Both tables are updated
    atomically, so no line is loaded twice. Returns each line rejected for either field, with a
    ``recovered`` flag.
    """
    with store.change() as change:
        # Copy the raw text first, because the parser only retains it for rejected lines.
        quarantined = store.read(REJECTED_LINES).withColumn(
            "as_landed", F.col("raw_line")
        )
        lines = materialise(landing.parse_lines(quarantined).drop("raw_line"))
        dealer_market = F.regexp_extract("dealer_id", _DEALER_MARKET_PATTERN, 1)
        repaired_columns = {
            "market": F.coalesce(
                *(F.nullif(code, F.lit("")) for code in ("market", dealer_market))
            ),
            "model_year": F.coalesce("model_year", "agreed_year"),
            "raw_line": F.col("as_landed"),
        }
        lines = lines.join(
            _infer_model_years(store.read(TICKETS), lines), "vin_last6", "left"
        )
        lines = materialise(
            lines.withColumns(repaired_columns).withColumn(
                "recovered", rejection_reason().isNull()
            )
        )
        change.append(TICKETS, from_raw(lines.filter("recovered")))
        change.replace(REJECTED_LINES, lines.filter("NOT recovered"))
    return lines.filter(
        F.col("reason").isin(landing.BAD_MODEL_YEAR, landing.NO_MARKET)
    ).select("file_name", "line_no", "ticket_id", "market", "model_year", "recovered")


def _infer_model_years(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    invalid_year_lines = lines.filter(F.col("reason") == landing.BAD_MODEL_YEAR)
    inferred_year = F.when(
        F.min("model_year") == F.max("model_year"), F.min("model_year")
    )
    tickets_by_vehicle = prefilter_by_keys(
        tickets, invalid_year_lines, "vin_last6"
    ).groupBy("vin_last6")
    return materialise(tickets_by_vehicle.agg(inferred_year.alias("agreed_year")))
