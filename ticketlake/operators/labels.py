"""Normalise labels that differ from an allowed value only in case, whitespace or Unicode form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.quality import value_counts
from ticketlake.schema import LABEL_FIELDS
from ticketlake.session import materialise


def find_label_repairs(
    tickets: DataFrame, field_values: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Return each non-canonical label with its matching allowed value and row count.

    Labels that match several allowed values, or none, are skipped. Matching runs on the distinct
    labels rather than on every ticket.
    """
    unambiguous_values = (
        field_values.groupBy("field_name", _normalised_label().alias("spelling"))
        .agg(
            F.min("field_value").alias("repaired_value"),
            F.count("*").alias("candidates"),
        )
        .filter(F.col("candidates") == 1)
    )
    return (
        value_counts(tickets, fields)
        .withColumn("spelling", _normalised_label())
        .join(unambiguous_values, ["field_name", "spelling"])
        .filter(F.col("field_value") != F.col("repaired_value"))
        .select("field_name", "field_value", "repaired_value", "row_count")
    )


def repair_labels(
    tickets: DataFrame, field_values: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Replace non-canonical labels in ``tickets`` with their matching allowed values."""
    repairs = materialise(find_label_repairs(tickets, field_values, fields))
    for name in fields:
        field_repairs = repairs.filter(F.col("field_name") == name).select(
            "field_value", "repaired_value"
        )
        tickets = (
            tickets.join(field_repairs, F.col(name) == F.col("field_value"), "left")
            .withColumn(name, F.coalesce("repaired_value", name))
            .drop(*field_repairs.columns)
        )
    return tickets


def _normalised_label() -> Column:
    """Build a join key from ``field_value`` that ignores case, extra whitespace, width and Unicode form."""
    normalised = F.trim(F.regexp_replace("field_value", r"[\s\p{Z}]+", " "))
    return F.collate(normalised, "UNICODE_CI")
