"""Streaming output matches the batch result, regardless of micro-batch boundaries and restarts."""

import random
import threading
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from metricworks.sources.published import PublishedTable
from metricworks.sources.schemas import (
    AB_EVENTS,
    AB_PARTICIPANTS,
    APP_SESSIONS,
    DELIVERY_EVENTS,
)
from metricworks.streaming.attribution import (
    read_current_status,
    stream_conversion_attribution,
)
from metricworks.streaming.delivery import stream_delivery_daily_metrics
from metricworks.streaming.events import stream_event_dedup
from metricworks.streaming.monitor import stream_experiment_monitor
from metricworks.streaming.window_state import USERS_PER_SHARD, compute_shard_count
from tests.awkward_tables import generate_edge_case_rows
from tests.comparison import assert_same_rows
from tests.frames import write_parquet

ENROLLED = ["shared", "shared", *(f"{number:03d}" for number in range(80))]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        if all(row[key] is not None for key in keys):
            groups[tuple(row[key] for key in keys)].append(row)
    return groups.items()


def count_distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def distinct_actions(rows):
    return {tuple(row.values()) for row in rows if row["event_name"] != "promo_end"}


def conversion_statuses(rows, enrolled=ENROLLED):
    for (user,), events in group_rows(rows, "user_id"):
        event_times = {
            name: [e["event_dt"] for e in group]
            for (name,), group in group_rows(events, "event_name")
        }
        if user in enrolled and "registration" in event_times:
            start = min(event_times["registration"])
            in_window = [
                t
                for t in event_times.get("purchase", [])
                if start <= t <= start + timedelta(7)
            ]
            yield user, start, min(in_window, default=None), bool(in_window)


def monitor_days(rows):
    for (day, arm), group in group_rows(rows, "session_date", "test_group"):
        sessions = count_distinct(group, "session_id")
        good_sessions = count_distinct(
            [r for r in group if (r["page_counter"] or 0) >= 4], "session_id"
        )
        cumulative_rows = [
            r for r in rows if r["test_group"] == arm and r["session_date"] <= day
        ]
        user_counts = count_distinct(group, "user_id"), count_distinct(
            cumulative_rows, "user_id"
        )
        yield day, arm, sessions, good_sessions, good_sessions / sessions, *user_counts


def delivery_days(rows):
    for key, group in group_rows(rows, "city_name", "log_date"):
        sales = [r for r in group if r["revenue"] is not None]
        commission_revenue = Decimal(
            sum(r["revenue"] * (r["commission"] or 0) for r in sales)
        )
        yield (
            *key,
            count_distinct(group, "user_id"),
            count_distinct([r for r in group if r["event_name"] == "order"], "user_id"),
            count_distinct(sales, "order_id"),
            commission_revenue.quantize(Decimal("0.01"), ROUND_HALF_UP),
        )


STREAMS = {
    stream_event_dedup: (AB_EVENTS, distinct_actions),
    stream_conversion_attribution: (AB_EVENTS, conversion_statuses),
    stream_experiment_monitor: (APP_SESSIONS, monitor_days),
    stream_delivery_daily_metrics: (DELIVERY_EVENTS, delivery_days),
}


@pytest.fixture
def arrivals(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    participants = [{"user_id": user} for user in ENROLLED]
    write_parquet(input_dir / "ab_participants.parquet", AB_PARTICIPANTS, participants)
    return input_dir


def inject_commit_failure(patch, successful_commits, fail_after_commit):
    """Allow ``successful_commits`` batches, then fail just before or after the next commit."""
    remaining_commits = iter(range(successful_commits))

    def with_failure(write):
        def failing_write(table, *args, **properties):
            should_fail = (
                "early_purchases" not in table.location
                and next(remaining_commits, None) is None
            )
            if fail_after_commit or not should_fail:
                write(table, *args, **properties)
            if should_fail:
                raise OSError("simulated stop")

        return failing_write

    for name in ("append", "replace"):
        patch.setattr(PublishedTable, name, with_failure(getattr(PublishedTable, name)))


@pytest.mark.parametrize("job", STREAMS)
def test_recovers_from_failures_before_and_after_commit(
    spark, arrivals, out, monkeypatch, job
):
    table, compute_expected = STREAMS[job]
    rows = generate_edge_case_rows(table, 600, seed=7)

    def run():
        return job(spark, str(arrivals), out.location, files_per_batch=1).collect()

    (arrivals / table.name).mkdir()
    assert run() == []
    for batch_id in range(3):
        write_parquet(
            arrivals / table.name / f"{batch_id}.parquet", table, rows[batch_id::3]
        )
    for successful_commits, fail_after_commit in ((1, False), (0, True)):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop"
        ):
            inject_commit_failure(patch, successful_commits, fail_after_commit)
            run()
    assert_same_rows(run(), compute_expected(rows))
    assert_same_rows(run(), compute_expected(rows))


def test_running_stream_processes_new_files_until_stopped(spark, arrivals, out):
    input_dir = arrivals / AB_EVENTS.name
    input_dir.mkdir()
    rows = generate_edge_case_rows(AB_EVENTS, 100, seed=8)
    checkpoint = Path(out.table("landed_events").beside("_checkpoints"))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_event_dedup, spark, str(arrivals), out.location, every_seconds=1
        )
        try:
            for batch_id in range(2):
                write_parquet(input_dir / "_incoming", AB_EVENTS, rows[batch_id::2])
                (input_dir / "_incoming").rename(input_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not (checkpoint / "commits" / str(batch_id)).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
                spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result().collect(), distinct_actions(rows))


def test_resume_fails_without_checkpoint(spark, arrivals, out):
    (arrivals / DELIVERY_EVENTS.name).mkdir()
    out.table("delivery_daily_metrics").create_if_absent("city_name string", batch_id=4)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        stream_delivery_daily_metrics(spark, str(arrivals), out.location)


def test_small_batch_writes_only_new_rows(spark, arrivals, out):
    def make_event(user, event_name, day):
        return {
            "user_id": user,
            "event_name": event_name,
            "event_dt": datetime(2020, 12, day),
        }

    history = [make_event(user, "registration", 1) for user in ENROLLED]
    small_batch = [history[5], make_event("007", "purchase", 2)]
    for batch_id, rows in enumerate([history, small_batch]):
        write_parquet(
            arrivals / AB_EVENTS.name / f"{batch_id}.parquet", AB_EVENTS, rows
        )
        existing_files = set(Path(out.location).rglob("*.parquet"))
        for job in (stream_event_dedup, stream_conversion_attribution):
            status_df = job(spark, str(arrivals), out.location)

    for name in ("landed_events", "conversion_changes"):
        new_files = set(Path(out.location, name).rglob("*.parquet")) - existing_files
        assert spark.read.parquet(*map(str, new_files)).select("user_id").collect() == [
            ("007",)
        ]
    assert_same_rows(
        read_current_status(spark, out.location).collect(), status_df.collect()
    )


def test_rejects_published_table_as_stream_source(spark, out):
    out.table(AB_EVENTS.name).create_if_absent(AB_EVENTS.ddl)
    with pytest.raises(ValueError, match="published table"):
        stream_event_dedup(spark, out.location)


def test_late_registration_shifts_attribution_window(spark, arrivals, out):
    def day(day_of_month):
        return datetime(2020, 12, day_of_month)

    batches = [
        ([("purchase", 12), ("purchase", 21)], []),
        ([("registration", 20)], [("000", day(20), day(21), True)]),
        ([("registration", 5)], [("000", day(5), day(12), True)]),
        ([("registration", 4)], [("000", day(4), None, False)]),
    ]
    for batch_id, (events, expected) in enumerate(batches):
        rows = [
            {"user_id": "000", "event_name": name, "event_dt": day(n)}
            for name, n in events
        ]
        write_parquet(
            arrivals / AB_EVENTS.name / f"{batch_id}.parquet", AB_EVENTS, rows
        )
        assert (
            stream_conversion_attribution(spark, str(arrivals), out.location).collect()
            == expected
        )


@pytest.mark.usefixtures("as_if_large")
def test_purchases_spilled_from_state_are_attributed_when_window_shifts(
    spark, arrivals, out
):
    rng, rows = random.Random(3), []

    def make_event(user, event_name, first_day, last_day):
        event_time = datetime(2020, 12, 1) + timedelta(rng.uniform(first_day, last_day))
        return {"user_id": user, "event_name": event_name, "event_dt": event_time}

    for batch_id, day in enumerate([20, 15, 10]):
        batch = [
            make_event(user, "registration", day, day + 5)
            for user in rng.sample(ENROLLED, 50)
        ]
        for user in [*ENROLLED, "stranger"]:
            batch += [
                make_event(user, "purchase", 0, 30)
                for _ in range(rng.choice([0, 0, 1, 2, 5]))
            ]
        write_parquet(
            arrivals / AB_EVENTS.name / f"{batch_id}.parquet", AB_EVENTS, batch
        )
        rows += batch
        status_df = stream_conversion_attribution(
            spark, str(arrivals), out.location, purchases_in_state=2, state_partitions=2
        )
        assert_same_rows(status_df.collect(), conversion_statuses(rows))
    assert not out.table("early_purchases").read().isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_reads_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    scanned_tables = []
    progress = []
    original_scan = PublishedTable._scan
    original_stop = StreamingQuery.stop

    def record_scan(table, folders):
        if threading.current_thread() is not threading.main_thread():
            scanned_tables.append(table.location)
        return original_scan(table, folders)

    def record_progress(query):
        progress.append(query.lastProgress)
        original_stop(query)

    def measure_small_batch_reads(user_count):
        source = tmp_path / str(user_count)
        event_time = datetime(2020, 12, 5)
        participants = [{"user_id": str(i)} for i in range(user_count)]
        history = [
            row | {"event_name": "registration", "event_dt": event_time}
            for row in participants
        ]
        write_parquet(source / "ab_participants.parquet", AB_PARTICIPANTS, participants)
        for batch_id, rows in enumerate(
            [history, [history[3] | {"event_name": "purchase"}]]
        ):
            write_parquet(
                source / AB_EVENTS.name / f"{batch_id}.parquet", AB_EVENTS, rows
            )
            status_df = stream_conversion_attribution(
                spark, str(source), str(source / "out"), state_partitions=2
            )
        assert status_df.filter("converted").collect() == [
            ("3", event_time, event_time, True)
        ]
        (state_operator,) = progress[-1].stateOperators
        return (
            progress[-1].numInputRows,
            state_operator.customMetrics["rocksdbGetCount"],
        )

    monkeypatch.setattr(PublishedTable, "_scan", record_scan)
    monkeypatch.setattr(StreamingQuery, "stop", record_progress)
    assert measure_small_batch_reads(10) == measure_small_batch_reads(2000) == (1, 1)
    assert not scanned_tables


@pytest.mark.usefixtures("as_if_large")
def test_sharded_state_limits_reads_and_preserves_per_user_status(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    rows = []
    state_reads = []
    original_stop = StreamingQuery.stop
    users = ["", " ", "ann", "Ann", "ann ", "\U0001f600", *map(str, range(8000))]
    enrolled = set(users[:5000])

    def record_state_reads(query):
        (state_operator,) = query.lastProgress.stateOperators
        state_reads.append(state_operator.customMetrics["rocksdbGetCount"])
        original_stop(query)

    def make_events(user, event_name, counts):
        days = [rng.randint(1, 30) for _ in range(rng.choice(counts))]
        event = {"user_id": user, "event_name": event_name}
        return [event | {"event_dt": datetime(2020, 12, day)} for day in days]

    monkeypatch.setattr(StreamingQuery, "stop", record_state_reads)
    participants = [{"user_id": user} for user in enrolled]
    write_parquet(tmp_path / "ab_participants.parquet", AB_PARTICIPANTS, participants)
    for batch_id in range(3):
        batch = [
            row for user in users for row in make_events(user, "registration", [0, 1])
        ]
        batch += [
            row
            for user in users
            for row in make_events(user, "purchase", [0, 0, 1, 2, 5])
        ]
        write_parquet(
            tmp_path / AB_EVENTS.name / f"{batch_id}.parquet", AB_EVENTS, batch
        )
        rows += batch
        status_df = stream_conversion_attribution(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            purchases_in_state=2,
            state_partitions=2,
        )
        assert_same_rows(status_df.collect(), conversion_statuses(rows, enrolled))
    assert max(state_reads) < len(users) / 10


@pytest.mark.parametrize("users", [0, 1, 10**5 + 1, 10**10])
def test_shard_size_stays_bounded_as_enrolment_grows(users):
    assert users / compute_shard_count(users) <= USERS_PER_SHARD


def test_attribution_resume_rejects_incompatible_state_layout(spark, arrivals, out):
    (arrivals / AB_EVENTS.name).mkdir()
    out.table("conversion_status").create_if_absent("user_id string", days=7)
    with pytest.raises(ValueError, match="shards"):
        stream_conversion_attribution(spark, str(arrivals), out.location)


def test_late_session_updates_cumulative_users_for_earlier_days(spark, arrivals, out):
    batches = [
        ([("ann", 3), ("bob", 2)], {2: 1, 3: 2}),
        ([], {2: 1, 3: 2}),
        ([("ann", 1)], {1: 1, 2: 2, 3: 2}),
    ]
    for batch_id, (visits, expected) in enumerate(batches):
        session = {"session_id": "s", "test_group": "A"}
        rows = [
            {"user_id": u, "session_date": date(2025, 11, n), **session}
            for u, n in visits
        ]
        write_parquet(
            arrivals / APP_SESSIONS.name / f"{batch_id}.parquet", APP_SESSIONS, rows
        )
        daily_df = stream_experiment_monitor(
            spark, str(arrivals), out.location, state_partitions=2
        )
        assert {
            row.session_date.day: row.users_so_far for row in daily_df.collect()
        } == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
