"""A star schema for dashboard tools: ticket facts with dealer, vehicle and issue dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.grouping import join_lookup, with_row_numbers
from ticketlake.schema import LONG, TICKET_FIELDS, build_ticket_schema
from ticketlake.session import materialise, run_concurrently
from ticketlake.sources.store import Change, Store, Table

_DIMENSION_ATTRIBUTES = {
    "dealer_key": ("market", "dealer_id"),
    "vehicle_key": ("vin_last6", "model_series", "model_year"),
    "issue_key": ("severity", "category", "channel"),
}
_FACT_FIELDS = [
    name
    for name in TICKET_FIELDS
    if name not in sum(_DIMENSION_ATTRIBUTES.values(), ())
]

DIMENSIONS = {
    key: Table(
        f"dim_{key.removesuffix('_key')}",
        build_ticket_schema(*attributes, **{key: LONG}),
    )
    for key, attributes in _DIMENSION_ATTRIBUTES.items()
}
FACTS = Table(
    "fact_tickets",
    build_ticket_schema(*_FACT_FIELDS, **dict.fromkeys(_DIMENSION_ATTRIBUTES, LONG)),
)


def load_star_schema(tickets: DataFrame, store: Store, load_name: str) -> None:
    """Append one fact per row of ``tickets`` and one dimension row per new attribute combination.

    Attribute matching is null-safe. Existing surrogate keys never change, and new dimension rows
    get higher keys. All four tables are committed atomically with ``load_name``, so rerunning a
    load under the same name is a no-op.
    """
    if load_name in store.progress().get("star_loads", []):
        return
    with store.change() as change:
        dimension_tasks = (
            partial(_extend_dimension, change, tickets, key) for key in DIMENSIONS
        )
        facts = tickets
        for key, members in zip(
            DIMENSIONS, run_concurrently(store.spark, *dimension_tasks)
        ):
            facts = join_lookup(facts, members, _DIMENSION_ATTRIBUTES[key])
        change.append(FACTS, facts)
        change.progress.setdefault("star_loads", []).append(load_name)


def join_dimensions(store: Store) -> DataFrame:
    """Return the main fact columns, followed by each dimension's key and attributes."""
    facts = store.read(FACTS)
    columns = ["ticket_id", "created_at", "status", "sla_breached"]
    for key, dimension in DIMENSIONS.items():
        facts = facts.join(store.read(dimension), key)
        columns += [key, *_DIMENSION_ATTRIBUTES[key]]
    return facts.select(*columns)


def _extend_dimension(change: Change, tickets: DataFrame, key: str) -> DataFrame:
    """Stage new dimension members and return all members used by ``tickets``, with their keys."""
    dimension = change.store.read(DIMENSIONS[key])
    attributes = _DIMENSION_ATTRIBUTES[key]
    members = materialise(
        join_lookup(
            tickets.select(*attributes).distinct(), dimension, attributes, "left"
        )
    )
    max_key = dimension.agg(F.max(key)).first()[0] or 0
    new_members = with_row_numbers(
        members.filter(F.col(key).isNull()).drop(key), first=max_key + 1
    )
    new_members = materialise(new_members.withColumnRenamed("number", key))
    change.append(DIMENSIONS[key], new_members)
    return members.filter(F.col(key).isNotNull()).unionByName(new_members)
