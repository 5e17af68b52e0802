"""Reader for a directory of Parquet tables containing a service network's ticket data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake import schema


@dataclass(frozen=True)
class Dataset:
    """Reads each table from ``<folder>/<name>.parquet``, which may be a file or a directory.

    Schemas are explicit rather than inferred, so loading a table does not trigger a Spark job.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    @property
    def tickets(self) -> DataFrame:
        """Curated tickets. A ticket may appear more than once."""
        return self._read("tickets", schema.CURATED_SCHEMA)

    @property
    def tickets_raw(self) -> DataFrame:
        """The raw ticket export, with timestamps as strings."""
        return self._read("tickets_raw", schema.RAW_SCHEMA)

    @property
    def landing_lines(self) -> DataFrame:
        """Archived landing files, one row per line."""
        return self._read("landing_lines", schema.LANDED_LINE_SCHEMA)

    @property
    def ticket_updates(self) -> DataFrame:
        """The change feed, one row per delivery."""
        return self._read("ticket_updates", schema.DELIVERY_SCHEMA)

    @property
    def sla_targets(self) -> DataFrame:
        """SLA resolution targets in hours, one row per severity."""
        return self._read("sla_targets", schema.SLA_TARGET_SCHEMA)

    @property
    def field_values(self) -> DataFrame:
        """The allowed values of the enumerated fields and their expected distribution."""
        return self._read("field_values", schema.FIELD_VALUE_SCHEMA)

    @property
    def market_calendars(self) -> DataFrame:
        """Each market's time zone, business hours and holidays."""
        return self._read("market_calendars", schema.MARKET_CALENDAR_SCHEMA)

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(name))
