"""End-to-end pipeline: curate landing files, register tables, check row counts, publish KPIs."""

import logging
from dataclasses import asdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.numbers import count_where
from ticketlake.operators.grouping import explode_cases
from ticketlake.plans import dashboard, load
from ticketlake.plans.maintenance import check_row_counts
from ticketlake.sources import landing
from ticketlake.sources.catalog import TicketCatalog
from ticketlake.sources.curated import TICKETS, rows_per_market
from ticketlake.sources.store import Store

log = logging.getLogger(__name__)

_KPI_COLUMNS_KEY = "kpi_columns"
_NUMERIC_TYPES = ("int", "bigint", "double")


def run_pipeline(
    landing_folder: str,
    store: Store,
    catalog: TicketCatalog,
    now: datetime | None = None,
    strict: bool = False,
) -> load.LoadReport:
    """Run the full pipeline, or resume an interrupted run.

    The load is the expensive step. It is skipped if the landing files are unchanged since the last
    load and the table's row counts still match that load. The KPI datasets are replaced only if the
    view's row counts match the loaded counts. With ``strict``, any unreadable line raises
    ``UnreadableInputError`` before the table, the catalog or any dataset is modified.
    """
    report = _load_if_needed(landing_folder, store, strict)
    register(store, catalog, landing_folder, now)
    check_row_counts(report.rows_per_market, rows_per_market(catalog.enriched()))
    _store_kpis(store, catalog, now)
    return report


def publish_kpis(
    store: Store, catalog: TicketCatalog, now: datetime | None = None
) -> None:
    """Register the curated table and its view, then write and register the ten KPI datasets."""
    store.finish_change()
    register(store, catalog, now=now)
    _store_kpis(store, catalog, now)


def register(
    store: Store,
    catalog: TicketCatalog,
    landing_folder: str | None = None,
    now: datetime | None = None,
) -> None:
    """Register the tickets, their view and any stored KPI datasets in the catalog."""
    store.require_whole()
    catalog.register(
        landing_folder, store.path(TICKETS), now, store.folder.path("database")
    )
    _register_kpis(store, catalog)


def profile_kpis(store: Store, catalog: TicketCatalog) -> DataFrame:
    """Compute each KPI column's row count, distinct count and sum as a post-publish check.

    Datasets are read through the catalog. Percentiles are excluded because other tools may only
    approximate them.
    """

    def profile_dataset(name: str) -> DataFrame:
        dataset = catalog.table(name).drop("median_res_hrs", "p95_res_hrs")
        column_stats = [
            {
                "dataset_name": F.lit(name),
                "column_name": F.lit(column),
                "row_count": F.count("*"),
                "distinct_count": F.count_distinct(column),
                "column_sum": (
                    F.sum(column) if dtype in _NUMERIC_TYPES else F.lit(None)
                ).cast("double"),
            }
            for column, dtype in dataset.dtypes
        ]
        return dataset.select(explode_cases(column_stats))

    return reduce(
        DataFrame.union, map(profile_dataset, store.progress()[_KPI_COLUMNS_KEY])
    )


def service_summary(enriched: DataFrame) -> DataFrame:
    """Compute volume, breaches, open tickets and mean resolution hours per market and severity."""
    return enriched.groupBy("market", "severity").agg(
        F.count("*").alias("tickets"),
        count_where("sla_breached").alias("breached"),
        count_where(lifecycle.is_open()).alias("open_tickets"),
        F.avg("resolution_hours").alias("avg_res_hrs"),
    )


def _store_kpis(store: Store, catalog: TicketCatalog, now: datetime | None) -> None:
    datasets = dashboard.build_kpi_datasets(catalog.enriched(), now)
    with store.change() as change:
        dashboard.replace_tables(change, datasets)
        change.progress[_KPI_COLUMNS_KEY] = {
            name: ", ".join(map(" ".join, df.dtypes)) for name, df in datasets.items()
        }
    _register_kpis(store, catalog)


def _register_kpis(store: Store, catalog: TicketCatalog) -> None:
    for name, schema_ddl in store.progress().get(_KPI_COLUMNS_KEY, {}).items():
        catalog.register_dataset(name, schema_ddl, store.folder.path(name))


def _load_if_needed(landing_folder: str, store: Store, strict: bool) -> load.LoadReport:
    fingerprint = landing.fingerprint(store.spark, landing_folder)
    last_load = store.progress().get("load")
    if last_load and last_load["files"] == fingerprint:
        report = load.LoadReport(**last_load["report"])
        counts_match = (
            report.rows_per_market.items()
            <= rows_per_market(store.read(TICKETS)).items()
        )
        if counts_match and not (strict and report.skipped.keys() & landing.UNREADABLE):
            log.info("the files in %s are already loaded", landing_folder)
            return report
    report = load.curate(landing.read_lines(store.spark, landing_folder), store, strict)
    with store.change() as change:
        change.progress["load"] = {"files": fingerprint, "report": asdict(report)}
    return report
