"""Ticket anomaly scores, based on how rare each feature value is within its context."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.clock import hours_between
from ticketlake.operators.grouping import explode_cases, with_group_totals
from ticketlake.session import materialise


def score_ticket_anomalies(tickets: DataFrame) -> DataFrame:
    """Return each ticket's anomaly score (``surprise``, in bits) and top contributing feature.

    A value seen in one of 2^n tickets with the same context scores n bits, minus the entropy for
    that context. A typical ticket therefore scores zero, and high-cardinality features such as
    the dealer carry no extra weight. Counts are computed in one scan and keyed by 64-bit hashes,
    so that Spark can broadcast them subject to a size check.
    """
    features = _anomaly_features()
    keys = {
        name: F.xxhash64(F.lit(name), *map(_null_safe_hash, pair))
        for name, pair in features.items()
    }
    cases = [
        {
            "key": keys[name],
            "context": F.xxhash64(F.lit(name), _null_safe_hash(context)),
        }
        for name, (context, _) in features.items()
    ]
    counts = materialise(
        tickets.select(explode_cases(cases)).groupBy("context", "key").count()
    )
    mean_log_count = (F.sum(F.col("count") * F.log2("count")) / F.sum("count")).alias(
        "usual"
    )
    bits = (F.col("usual") - F.log2("count")).alias("bits")
    scores = materialise(
        with_group_totals(counts, "context", mean_log_count).select("key", bits)
    )

    scored = tickets
    for name, key in keys.items():
        lookup = scores.toDF(f"_key_{name}", f"_bits_{name}")
        scored = scored.join(lookup, key == F.col(f"_key_{name}"), "left")
    contributions = [
        F.struct(F.col(f"_bits_{n}").alias("bits"), F.lit(n).alias("trait"))
        for n in features
    ]
    return scored.select(
        "ticket_id",
        "created_at",
        "market",
        "dealer_id",
        "model_series",
        "category",
        sum(F.col(f"_bits_{name}") for name in features).alias("surprise"),
        F.greatest(*contributions)["trait"].alias("main_trait"),
        F.greatest(*contributions)["bits"].alias("main_trait_surprise"),
    )


def _anomaly_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its ``(context, value)`` columns."""
    market = F.col("market")
    series = F.col("model_series")
    category = F.col("category")
    hours = hours_between("created_at", "resolved_at")
    duration_bucket = F.when(hours < 0, -1).otherwise(F.floor(F.log2(hours + 1)))
    created_date = F.col("created_at").cast("date")
    return {
        "hour_for_market": (market, F.hour("created_at")),
        "date_for_market": (market, created_date),
        "dealer_for_market": (market, F.col("dealer_id")),
        "year_for_series": (series, F.col("model_year")),
        "category_for_series": (series, category),
        "severity_for_category": (category, F.col("severity")),
        "channel_for_category": (category, F.col("channel")),
        "duration_for_severity": (F.col("severity"), duration_bucket),
        "series_for_market": (market, series),
    }


def _null_safe_hash(value: Column) -> Column:
    """Hash a column separately so that ``(null, x)`` and ``(x, null)`` keys do not collide."""
    return F.xxhash64(value)
