"""Test that incremental event counts match a full recompute and read only the required files."""

import os
from datetime import datetime
from unittest.mock import patch

import pytest

from metricworks.plans.conversion.event_counts import USER_COUNTS, user_counts
from metricworks.plans.conversion.events import EventLog, heavy_users_refresh
from metricworks.sources import growing_log
from metricworks.sources.published import PublishedTable
from metricworks.sources.schemas import AB_EVENTS
from tests.awkward_tables import generate_edge_case_rows
from tests.comparison import assert_same_rows
from tests.frames import source, write_parquet


def events_of(day):
    rows = generate_edge_case_rows(AB_EVENTS, 200, seed=day)
    return [
        row | {"event_dt": datetime(2020, 12, day, row["event_dt"].day)} for row in rows
    ]


@pytest.fixture
def deliver(tmp_path):
    def write_events(name, rows):
        write_parquet(
            path := tmp_path / AB_EVENTS.name / f"{name}.parquet", AB_EVENTS, rows
        )
        return path

    return write_events


@pytest.fixture
def refresh(spark, tmp_path, out):
    """Run a refresh, check stored counts against a recompute of the rows, and return the report."""

    def refresh_and_verify(rows, tables=None):
        heavy_users_refresh(spark, tables or str(tmp_path), out.location)
        assert_same_rows(
            out.table(USER_COUNTS).read().collect(), recompute_user_counts(spark, rows)
        )
        return out.last_report("heavy_users_refresh")

    return refresh_and_verify


def recompute_user_counts(spark, rows):
    return user_counts(source(spark, {AB_EVENTS: rows})[AB_EVENTS.name]).collect()


def corrupt_data_pages(path):
    """Zero the data but preserve the footer, size and mtime, so only a scan detects the change."""
    original_stat = path.stat()
    content = path.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    path.write_bytes(footer.rjust(len(content), b"\0"))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_reads_only_days_with_new_events_or_late_duplicates(deliver, refresh):
    day1, day2, day3 = map(events_of, (1, 2, 3))
    day2.append({"user_id": "no time", "event_name": "login"})
    oldest_file = deliver("day 1", day1)
    deliver("day 2", day2)
    assert refresh(day1 + day2)["counted"] == "whole log"

    corrupt_data_pages(oldest_file)
    deliver("day 3", day3)
    report = refresh(day1 + day2 + day3)
    assert (report["days_read"], report["files_read"]) == (1, 1)

    late_events = [*day2[-50:], day2[0] | {"details": "not seen before"}]
    deliver("late", late_events)
    assert refresh(day1 + day2 + day3 + late_events)["files_read"] == 2
    assert refresh(day1 + day2 + day3 + late_events)["files_read"] == 0


def test_failed_write_does_not_mark_files_as_processed(deliver, refresh):
    deliver("a", events_of(1))
    refresh(events_of(1))
    deliver("b", events_of(2))
    with patch.object(PublishedTable, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh([])
    assert refresh(events_of(1) + events_of(2))["files_read"] == 1


def test_rewritten_file_triggers_full_recompute(deliver, refresh):
    deliver("a", events_of(1))
    refresh(events_of(1))
    deliver("a", rows := events_of(1)[:70])
    assert refresh(rows)["counted"] == "whole log"


@pytest.mark.usefixtures("as_if_large")
def test_skips_processed_files_when_new_files_exceed_limit(deliver, refresh):
    def write_at(mtime, rows):
        os.utime(path := deliver(f"at {mtime}", rows), (mtime, mtime))
        return path

    day1, day2, day3, day4 = map(events_of, (1, 2, 3, 4))
    oldest_file, *_ = write_at(100, day1), write_at(200, day2), write_at(300, day3)
    refresh(day1 + day2 + day3)
    corrupt_data_pages(oldest_file)
    # A copied file may retain its mtime, so a processed file can sort between two new ones.
    write_at(250, day2[:30])
    write_at(400, day4)
    with patch.object(growing_log, "_MOST_NAMED_FILES", 0):
        report = refresh(day1 + day2 + day3 + day2[:30] + day4)
    assert (report["counted"], report["days_read"], report["files_read"]) == (
        "new files",
        2,
        3,
    )


def test_in_memory_table_is_recomputed_only_when_changed(spark, refresh):
    snapshots = [[], events_of(1), events_of(1)[::-1], events_of(2)]
    modes = [
        refresh(rows, source(spark, {AB_EVENTS: rows}))["counted"] for rows in snapshots
    ]
    assert modes == ["whole log", "new files", "new files", "whole log"]


def test_event_log_includes_new_files_without_updating_stored_counts(
    spark, tmp_path, out, deliver, refresh
):
    deliver("a", events_of(1))
    refresh(events_of(1))
    deliver("b", new_events := events_of(1)[:20] + events_of(2))
    log = EventLog.read(spark, str(tmp_path), cleaned=out.location)
    assert_same_rows(
        log.users.collect(), recompute_user_counts(spark, events_of(1) + new_events)
    )
    assert_same_rows(
        out.table(USER_COUNTS).read().collect(),
        recompute_user_counts(spark, events_of(1)),
    )


def test_refresh_reads_only_new_partitions_of_ingested_table(spark, out, refresh):
    for day in (1, 2):
        (events_df,) = source(spark, {AB_EVENTS: events_of(day)}).values()
        out.table(AB_EVENTS.name).put_partition(
            events_df.coalesce(1), "delivery", str(day)
        )
        report = refresh(
            [row for n in range(day) for row in events_of(n + 1)], out.location
        )
    assert (report["days_read"], report["files_read"]) == (1, 1)
