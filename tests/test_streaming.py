"""Check that streaming results do not depend on delivery order, batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import (
    NOW,
    assert_matches_sql,
    list_data_files,
    make_delivery,
    collect_tuples,
    stopping_at_move,
    write_table,
)
from ticketlake import schema
from ticketlake.functions.clock import to_naive_utc
from ticketlake.operators.sla import standard_targets
from ticketlake.queries import live
from ticketlake.streaming import activity, alerts, contacts, current
from ticketlake.streaming.runner import read_feed

TOO_LATE_SQL = (
    "SELECT * FROM ticket_updates WHERE received_at > updated_at + INTERVAL 24 HOUR"
)

# Maps each job to its entry point and a {reference SQL: table reader} mapping of its outputs.
JOBS = {
    "versions": (
        current.keep_versions,
        {
            live.STREAM_DEDUPLICATE_FEED_SQL: lambda store: store.read(
                current.TICKET_VERSIONS
            )
        },
    ),
    "current": (
        current.keep_current,
        {live.STREAM_UPSERT_CURRENT_SQL: current.CURRENT_TICKETS.read},
    ),
    "open backlog": (
        current.keep_open_backlog,
        {live.STREAM_OPEN_BACKLOG_SQL: lambda store: store.read(current.OPEN_COUNTS)},
    ),
    "action list": (
        current.keep_action_list,
        {live.STREAM_P1_ACTION_LIST_SQL: lambda store: current.action_list(store, NOW)},
    ),
    "hourly activity": (
        activity.keep_hourly_activity,
        {
            live.STREAM_HOURLY_ACTIVITY_SQL: activity.hourly_activity,
            TOO_LATE_SQL: lambda store: store.read(activity.LATE_EVENTS),
        },
    ),
    "sliding breaches": (
        lambda feed, store: activity.keep_sliding_breaches(
            feed, standard_targets(store.spark), store
        ),
        {live.STREAM_SLIDING_BREACH_RATE_SQL: activity.sliding_breach_rates},
    ),
    "alerts": (
        lambda feed, store: alerts.keep_alerts(
            feed, standard_targets(store.spark), store, NOW
        ),
        {live.STREAM_SLA_ALERTS_SQL: alerts.ALERTS.read},
    ),
    "repeat contacts": (
        contacts.keep_repeat_contacts,
        {
            live.STREAM_REPEAT_CONTACTS_SQL: lambda store: store.read(
                contacts.REPEAT_CONTACTS
            )
        },
    ),
}


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "arrivals"


def write_feed_batch(folder, name, deliveries):
    write_table(folder / f"{name}.parquet", deliveries, schema.DELIVERY_SCHEMA)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_after_out_of_order_batches_and_crashes(
    spark, store, folder, tangled_data, monkeypatch, job
):
    job_fn, readers_by_sql = JOBS[job]
    deliveries = made_up.generate_dirty_tables()["ticket_updates"]
    random.Random(job).shuffle(deliveries)

    def run_job():
        job_fn(read_feed(spark, folder, files_per_batch=1), store)

    write_feed_batch(folder, "first", deliveries[0::3])
    run_job()
    write_feed_batch(folder, "second", deliveries[1::3])
    write_feed_batch(folder, "third", deliveries[2::3])
    # Crash once just before a batch commits, then again midway through its file swap.
    for crash_at_move in (1, 3):
        with pytest.raises(StreamingQueryException), stopping_at_move(
            monkeypatch, crash_at_move
        ):
            run_job()
    run_job()
    for sql, read_table in readers_by_sql.items():
        assert_matches_sql(read_table(store), tangled_data, sql)


def test_alert_fires_after_deadline_and_is_retracted_by_late_update(
    spark, store, folder
):
    def run_alerts(now):
        alerts.keep_alerts(
            read_feed(spark, folder), standard_targets(spark), store, now
        )
        return collect_tuples(alerts.ALERTS.read(store), "ticket_id", "due_at")

    due_at = NOW + timedelta(hours=4)
    write_feed_batch(
        folder,
        "opened",
        [make_delivery(1, severity="P1", created_at=NOW, updated_at=NOW)],
    )
    assert run_alerts(due_at) == []
    assert run_alerts(due_at + timedelta(seconds=1)) == [("t1", due_at)]
    write_feed_batch(
        folder,
        "late",
        [make_delivery(2, status="Resolved", created_at=NOW, updated_at=due_at)],
    )
    assert run_alerts(due_at + timedelta(days=1)) == []


def test_running_stream_fires_alert_while_feed_is_idle(spark, store, folder):
    created_at = to_naive_utc() - timedelta(hours=4, seconds=-8)
    write_feed_batch(
        folder,
        "opened",
        [make_delivery(1, severity="P1", created_at=created_at, updated_at=created_at)],
    )
    feed = read_feed(spark, folder)
    targets = standard_targets(spark)
    deadline = time.monotonic() + 90
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            alerts.keep_alerts, feed, targets, store, every=timedelta(seconds=2)
        )
        actual = []
        while not actual and not future.done() and time.monotonic() < deadline:
            time.sleep(1)
            if list_data_files(store.folder.path(alerts.ALERTS.name)):
                actual = collect_tuples(
                    spark.read.parquet(store.folder.path(alerts.ALERTS.name)),
                    "ticket_id",
                )
        for query in spark.streams.active:
            query.stop()
    assert actual == [("t1",)]

    write_feed_batch(
        folder,
        "late",
        [
            make_delivery(
                2, status="Closed", created_at=created_at, updated_at=created_at
            )
        ],
    )
    alerts.keep_alerts(feed, targets, store)
    assert (
        collect_tuples(alerts.ALERTS.read(store)) == []
    ), "a single run takes over from a continuous one"


def test_contact_pairing_prunes_partitions_outside_window(spark, store, folder):
    def write_contact(number, created_at):
        write_feed_batch(
            folder,
            number,
            [make_delivery(number, ticket_id=f"t{number}", created_at=created_at)],
        )

    write_contact(1, "2026-01-05 00:00:00")
    write_contact(2, "2026-03-08 23:00:00")
    contacts.keep_repeat_contacts(read_feed(spark, folder), store)
    (january_file,) = list_data_files(
        f"{store.path(contacts.CONTACTS)}/week=2026-01-05"
    )
    january_file.write_bytes(b"deliberately corrupted for the test")
    write_contact(3, "2026-03-15 23:00:00")
    contacts.keep_repeat_contacts(read_feed(spark, folder), store)
    assert collect_tuples(
        store.read(contacts.REPEAT_CONTACTS), "earlier_ticket_id", "gap_hours"
    ) == [("t2", 168)]


@pytest.mark.parametrize(
    "job, table",
    [
        ("hourly activity", activity.HOURLY_ACTIVITY),
        ("sliding breaches", activity.PERIOD_COUNTS),
    ],
)
def test_streaming_counts_do_not_rewrite_unaffected_partitions(
    spark, store, folder, job, table
):
    def process_resolved_ticket(number, timestamp):
        timestamp_fields = dict.fromkeys(
            ["created_at", "updated_at", "resolved_at", "received_at"], timestamp
        )
        write_feed_batch(
            folder,
            number,
            [
                make_delivery(
                    number, ticket_id=f"t{number}", severity="P1", **timestamp_fields
                )
            ],
        )
        JOBS[job][0](read_feed(spark, folder), store)
        return list_data_files(store.path(table))

    january_files = process_resolved_ticket(1, "2026-01-07 10:00:00")
    assert (
        january_files
        and january_files.items()
        < process_resolved_ticket(2, "2026-03-11 10:00:00").items()
    )
