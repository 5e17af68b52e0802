"""Deterministic audit sampling, reproducible from the ticket IDs alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.operators.grouping import join_lookup


def audit_sample(tickets: DataFrame, samples_per_stratum: int = 25) -> DataFrame:
    """Return a sample of finished tickets, stratified by market and severity.

    Selects the ticket IDs with the lowest SHA-256 hashes in each stratum. ``weight`` is the number
    of tickets each sampled ticket represents. Each task keeps only its local top
    ``samples_per_stratum`` rows per stratum before the ranking shuffle.
    """
    stratum_cols = ["market", "severity"]
    population = (
        tickets.filter(lifecycle.is_finished() & F.col("ticket_id").isNotNull())
        .select(*stratum_cols, "ticket_id")
        .distinct()
    )
    sample_rank = F.row_number().over(Window.partitionBy(*stratum_cols).orderBy("lot"))
    sampled = (
        population.withColumn("lot", F.sha2("ticket_id", 256))
        .select(*stratum_cols, sample_rank.alias("draw_no"), "ticket_id")
        .filter(F.col("draw_no") <= samples_per_stratum)
    )
    stratum_size = F.count("*")
    weights = population.groupBy(*stratum_cols).agg(
        (stratum_size / F.least(stratum_size, F.lit(samples_per_stratum))).alias(
            "weight"
        )
    )
    return join_lookup(sampled, weights, stratum_cols)
