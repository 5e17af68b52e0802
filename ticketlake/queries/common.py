"""Reporting period and output location helpers for the named queries."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from ticketlake.session import new_temp_path
from ticketlake.sources.catalog import TicketCatalog
from ticketlake.sources.store import Store

# By default, queries report on the quarter ending at this timestamp.
REPORTING_TIME = datetime(2026, 4, 1)
PERIOD_DAYS = 90


def trailing_date_range(now: datetime, days: int = PERIOD_DAYS) -> tuple[date, date]:
    """Return the inclusive start and end dates of the ``days`` complete days before ``now``."""
    return now.date() - timedelta(days=days), now.date() - timedelta(days=1)


def latest_month_start(now: datetime) -> datetime:
    """Return the start of the month containing the day before ``now``."""
    yesterday = now - timedelta(days=1)
    return datetime(yesterday.year, yesterday.month, 1)


def create_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the shared directory."""
    return Store(spark, new_temp_path(spark, purpose))


def create_catalog(spark: SparkSession) -> TicketCatalog:
    """Create a catalog with a database name unique to this run."""
    return TicketCatalog(spark, f"tickets_{uuid.uuid4().hex}")
