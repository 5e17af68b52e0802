"""Partitioning of pairwise comparisons within arbitrarily large groups into bounded-size tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import hash_bucket, step

TILE_KEYS = ("group", "low", "high")


def assign_tiles(members: DataFrame, key: str, block_cost: int) -> DataFrame:
    """Replicate each member to every tile in which it must be compared.

    ``members`` has a ``group``, a ``cost`` and a ``settled`` flag; two settled members need no
    comparison. A group's unsettled and settled members are separately hash-partitioned by ``key``
    into blocks of about ``block_cost``. A tile, identified by ``TILE_KEYS``, holds the blocks ``low``
    and ``high``, and each row records its source ``block``. Members of the same block are compared
    in the tile where ``low = high``. A group with only settled members produces no tiles.
    """
    settled = F.col("settled")
    unsettled_blocks = F.col("unsettled_blocks")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("cost")).otherwise(0)) / block_cost
        ).cast("int")

    block_counts = members.groupBy("group").agg(
        count_blocks(~settled).alias("unsettled_blocks"),
        count_blocks(settled).alias("settled_blocks"),
    )
    block = F.when(
        settled, unsettled_blocks + hash_bucket(key, F.col("settled_blocks"))
    )
    num_partner_blocks = unsettled_blocks + F.when(settled, 0).otherwise(
        F.col("settled_blocks")
    )
    return (
        members.join(step(block_counts.filter(unsettled_blocks > 0)), "group")
        .withColumn("block", block.otherwise(hash_bucket(key, unsettled_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
        .select(
            *members.columns,
            "block",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
    )
