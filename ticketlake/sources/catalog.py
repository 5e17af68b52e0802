"""Catalog entries that let SQL users and BI tools query the raw and curated data."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.clock import to_naive_utc
from ticketlake.schema import CURATED_SCHEMA, RAW_SCHEMA
from ticketlake.sources.files import NO_LOCAL_CHECKSUM_OPTIONS, Folder
from ticketlake.sources.landing import FILE_ENDING

_ENRICHED_VIEW = """
CREATE OR REPLACE VIEW {view} AS
SELECT {stored_columns},
       coalesce(market, '') AS market,
       (coalesce(resolved_at, {now}) - created_at) div INTERVAL 1 HOUR AS hours_since_created,
       (resolved_at - created_at) div INTERVAL 1 HOUR AS resolution_hours,
       if(resolved_at IS NULL, ({now} - created_at) div INTERVAL 1 DAY, NULL) AS days_open
FROM {table}
"""
_CURRENT_UTC = "convert_timezone('UTC', localtimestamp())"


@dataclass(frozen=True)
class TicketCatalog:
    """A database of external tables and the enriched view. Registration does not modify data."""

    spark: SparkSession
    database: str

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"not a database name: {self.database!r}")

    @property
    def raw_table(self) -> str:
        """Qualified name of the JSON Lines table, which stores timestamps as strings."""
        return f"`{self.database}`.tickets_raw"

    @property
    def curated_table(self) -> str:
        """Qualified name of the Parquet table, which is partitioned by market."""
        return f"`{self.database}`.tickets"

    @property
    def enriched_view(self) -> str:
        """Qualified name of the view that adds age and resolution time to curated tickets."""
        return f"`{self.database}`.tickets_enriched"

    def register(
        self,
        raw_dir: str | None,
        curated_dir: str,
        now: datetime | None = None,
        database_dir: str | None = None,
    ) -> None:
        """Create the database and tables if missing, discover partitions and replace the view.

        The view computes ticket ages as of ``now``, or at query time if ``now`` is omitted.
        The raw table is only created when ``raw_dir`` is given.
        """
        location_clause = (
            f"LOCATION {_quote_sql_string(database_dir)}" if database_dir else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}"
        )
        if raw_dir:
            options = {"pathGlobFilter": f"*{FILE_ENDING}", **NO_LOCAL_CHECKSUM_OPTIONS}
            options_sql = ", ".join(
                f"'{name}' '{value}'" for name, value in options.items()
            )
            definition = f"({RAW_SCHEMA.toDDL()}) USING json OPTIONS ({options_sql})"
            self._external_table(self.raw_table, definition, raw_dir)
        self._external_table(
            self.curated_table,
            f"({CURATED_SCHEMA.toDDL()}) USING parquet OPTIONS (compression 'snappy') "
            "PARTITIONED BY (market)",
            curated_dir,
        )
        self.refresh()
        self.spark.sql(
            _ENRICHED_VIEW.format(
                view=self.enriched_view,
                table=self.curated_table,
                stored_columns=", ".join(
                    name for name in CURATED_SCHEMA.names if name != "market"
                ),
                now=f"TIMESTAMP_NTZ '{to_naive_utc(now)}'" if now else _CURRENT_UTC,
            )
        )

    def refresh(self) -> None:
        """Sync the catalog with market partitions and files that have been added or removed."""
        self.spark.sql(f"REPAIR TABLE {self.curated_table} SYNC PARTITIONS")
        if self.spark.catalog.tableExists(self.raw_table):
            self.spark.catalog.refreshTable(self.raw_table)

    def register_dataset(self, name: str, schema_ddl: str, location: str) -> None:
        """Register the Parquet files currently at ``location`` as the external table ``name``."""
        table = f"`{self.database}`.{name}"
        self._external_table(table, f"({schema_ddl}) USING parquet", location)
        self.spark.catalog.refreshTable(table)

    def table(self, name: str) -> DataFrame:
        """Return a table in this database as a DataFrame."""
        return self.spark.table(f"`{self.database}`.{name}")

    def enriched(self) -> DataFrame:
        """Return the enriched view as a DataFrame."""
        return self.spark.table(self.enriched_view)

    def sql(self, statement: str) -> DataFrame:
        """Run a query, resolving unqualified table and view names against this database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def market_counts(self) -> DataFrame:
        """Count rows per market in the raw table and the view, for post-load reconciliation."""
        raw_df = self.spark.table(self.raw_table).select(
            F.lit("raw").alias("source_name"), "market"
        )
        return (
            raw_df.union(self.enriched().select(F.lit("enriched"), "market"))
            .groupBy("source_name", "market")
            .agg(F.count("*").alias("tickets"))
            .orderBy("source_name", F.desc("tickets"))
        )

    def _external_table(self, name: str, definition: str, location: str) -> None:
        folder = Folder(self.spark, location)
        if not self.spark.catalog.tableExists(name):
            folder.create()
            self.spark.sql(
                f"CREATE TABLE {name} {definition} LOCATION {_quote_sql_string(folder.location)}"
            )
            return
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if Folder(self.spark, metadata["Location"]).location != folder.location:
            raise ValueError(f"{name} is already registered at {metadata['Location']}")


def _quote_sql_string(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
