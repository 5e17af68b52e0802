"""Dealer segmentation using k-means on breach rate, open-ticket share and channel mix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.numbers import count_where
from ticketlake.operators.dealers import MIN_TICKETS_TO_COMPARE
from ticketlake.session import materialise

_STARTS = 200
_MAX_PASSES = 1_000


def cluster_dealers(
    tickets: DataFrame,
    field_values: DataFrame,
    num_clusters: int = 4,
    min_tickets: int = MIN_TICKETS_TO_COMPARE,
) -> DataFrame:
    """Assign every dealer with at least ``min_tickets`` to one of ``num_clusters`` clusters.

    k-means is sensitive to initialisation, so each pass over the dealers updates many runs at
    once. The best run is chosen after all converge; ``ArithmeticError`` is raised if they do not.
    """
    channel_values = field_values.filter(F.col("field_name") == "channel").select(
        "field_value"
    )
    channels = sorted(row.field_value for row in channel_values.collect())
    features = {
        "breach_share": F.col("sla_breached"),
        "open_share": lifecycle.is_open(),
    }
    features |= {
        f"channel_{i}": F.col("channel") == channel
        for i, channel in enumerate(channels)
    }
    dealers = materialise(
        tickets.filter(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id")
        .agg(
            F.count("*").alias("tickets"),
            *(
                (count_where(flag) / F.count("*")).alias(name)
                for name, flag in features.items()
            ),
        )
        .filter(F.col("tickets") >= min_tickets)
    )
    # Distances are translation-invariant, so scale by the standard deviation without centring.
    stddevs = dealers.agg(*map(F.stddev_pop, features)).first()
    scaled = [
        F.col(name) / sd if sd else F.lit(0.0) for name, sd in zip(features, stddevs)
    ]
    profiles = dealers.withColumn("profile", F.array(*scaled))

    seeds = _init_centroids(profiles, num_clusters).reshape(_STARTS, -1, len(features))
    centroids = (
        _fit_centroids(profiles.select("profile"), seeds) if seeds.size else seeds[0]
    )
    return profiles.select(
        "dealer_id",
        "tickets",
        "breach_share",
        "open_share",
        _nearest_centroid(centroids).alias("segment"),
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Sample distinct profiles as initial centroids, using a different hash order for each run."""
    window = Window.partitionBy("start").orderBy(F.xxhash64("start", "profile"))
    sampled = (
        profiles.select("profile")
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(_STARTS))))
        .select("start", F.row_number().over(window).alias("place"), "profile")
        .filter(F.col("place") <= num_clusters)
    )
    return np.array([row.profile for row in sorted(sampled.collect())])


def _fit_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm from every initialisation, discarding runs with an empty cluster."""
    inertia = np.zeros(len(centroids))
    active = np.arange(len(centroids))
    for _ in range(_MAX_PASSES):
        sizes, sse, sums = np.split(
            _segment_totals(profiles, centroids[active]), [1, 2], axis=2
        )
        all_nonempty = sizes.all(axis=(1, 2))
        inertia[active] = np.where(all_nonempty, sse.sum(axis=(1, 2)), np.inf)
        means = sums / np.maximum(sizes, 1)
        moved = np.abs(means - centroids[active]).max(axis=(1, 2)) > 1e-10
        centroids[active] = means
        if not (active := active[moved & all_nonempty]).size:
            return centroids[inertia.argmin()]
    raise ArithmeticError(f"k-means did not settle in {_MAX_PASSES} passes")


def _segment_totals(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the dealer count, sum of squared distances and profile sum per run and cluster."""
    num_runs, num_clusters, num_features = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_runs, num_clusters, num_features + 2))
        for batch in batches:
            points = batch["profile"].flatten().to_numpy().reshape(-1, num_features)
            for run_totals, run_centroids in zip(totals, centroids):
                distances = ((points[:, None] - run_centroids) ** 2).sum(axis=2)
                is_member = distances.argmin(axis=1) == np.arange(num_clusters)[:, None]
                run_totals += (
                    is_member
                    @ np.c_[np.ones(len(points)), distances.min(axis=1), points]
                )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    sums = (
        profiles.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return (
        sums.toArrow().sort_by("cell")[1].to_numpy().reshape(num_runs, num_clusters, -1)
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid closest to each row's profile."""

    def squared_distance(centroid: np.ndarray) -> Column:
        squares = F.zip_with(
            "profile", F.lit(centroid.tolist()), lambda a, b: (a - b) * (a - b)
        )
        return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")
