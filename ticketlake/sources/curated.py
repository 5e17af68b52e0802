"""The curated table: typed tickets stored as Snappy Parquet under ``tickets/market=XX``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.clock import (
    to_utc_ntz,
    format_timestamp,
    from_epoch_micros,
    parse_timestamp,
)
from ticketlake.functions.numbers import integer_divide
from ticketlake.schema import (
    CURATED_SCHEMA,
    CURATED_FIELDS,
    TICKET_FIELDS,
    TIMESTAMP_FIELDS,
)
from ticketlake.sources.files import Folder
from ticketlake.sources.store import Store, Table

# Market values become partition directory names, which most file systems limit in length.
_MAX_DIR_NAME_BYTES = 255
_PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


class TicketTable(Table):
    """A ticket table partitioned by market."""

    def read_from(self, spark: SparkSession, path: str, *files: str) -> DataFrame:
        # Stored tickets never have a null market, so the default partition means an empty string.
        df = super().read_from(spark, path, *files)
        return df.withColumn("market", F.coalesce("market", F.lit("")))


TICKETS = TicketTable("tickets", CURATED_SCHEMA, partition="market")


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated tickets at ``path``, whether or not they are partitioned by market."""
    Store(spark, f"{path}/..").require_whole()
    return TICKETS.read_from(spark, path)


def is_partitioned_by_market(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is partitioned by market."""
    first_entry = next(Folder(spark, path).entries(), None)
    return first_entry is not None and first_entry.name.startswith("market=")


def read_market(store: Store, market: str) -> DataFrame:
    """Read one market's tickets. Partition pruning skips the other markets' data files."""
    return store.read(TICKETS).filter(F.col("market") == market)


def rows_per_market(tickets: DataFrame) -> dict[str, int]:
    """Count rows per market. No data columns are read if the table is partitioned."""
    return dict(tickets.groupBy("market").count().collect())


def from_raw(raw_df: DataFrame) -> DataFrame:
    """Convert raw tickets to the curated schema. Unparseable timestamps become null."""
    typed_df = raw_df.withColumns(
        {name: parse_timestamp(F.col(name)) for name in TIMESTAMP_FIELDS}
    )
    return typed_df.select(*CURATED_FIELDS)


def to_raw(tickets: DataFrame) -> DataFrame:
    """Convert typed tickets to the raw schema, with timestamps as ISO-8601 strings."""
    raw_df = tickets.withColumns(
        {name: format_timestamp(F.col(name)) for name in TIMESTAMP_FIELDS}
    )
    return raw_df.select(*TICKET_FIELDS)


def conform_to_schema(tickets: DataFrame) -> DataFrame:
    """Cast tickets to the curated schema.

    Timezone-aware timestamps are converted to UTC; epoch nanoseconds are floored to microseconds.
    """
    dtypes = dict(tickets.dtypes)

    def cast_column(name: str) -> Column:
        if dtypes[name] == "timestamp":
            return to_utc_ntz(F.col(name))
        if dtypes[name] == "bigint" and name in TIMESTAMP_FIELDS:
            floor_adjustment = (F.col(name) % 1000 < 0).cast("int")
            return from_epoch_micros(
                integer_divide(F.col(name), F.lit(1000)) - floor_adjustment
            )
        return F.col(name).cast(CURATED_SCHEMA[name].dataType)

    return tickets.select(*(cast_column(name).alias(name) for name in CURATED_FIELDS))


def rejection_reason() -> Column:
    """Return the reason a ticket is rejected from the curated table, or null if it is accepted."""
    escaped_market = F.regexp_replace("market", _PARTITION_ESCAPE_PATTERN, "%xx")
    is_too_long = (
        F.octet_length(F.concat(F.lit("market="), escaped_market)) > _MAX_DIR_NAME_BYTES
    )
    return (
        F.when(F.col("model_year").isNull(), "bad_model_year")
        .when(F.coalesce("market", F.lit("")) == "", "no_market")
        .when(is_too_long, "market_too_long")
    )
