"""Keyed state for tracking each user's attribution window over out-of-order events.

A window starts at the user's earliest opening event, so it can only move earlier. The state keeps
only the goal events that can still be attributed: those before the window start and the first one
after it. If a user has too many, the goals are spilled: emitted for the caller to persist.

Transferring a state entry to Python takes milliseconds, while updating a user takes microseconds.
To amortize that cost, users are hashed into shards with one state entry each. The shard count grows
with the number of enrolled users to keep the shard size bounded.
"""

from __future__ import annotations

import bisect
import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Signal kinds. _BYPASS indicates that some of a user's goals bypassed the state store.
ENROLMENT, OPENING, GOAL, _BYPASS = range(4)
# Sentinel for a missing timestamp. Timestamps are in microseconds.
NEVER = 2**63 - 1

USERS_PER_SHARD = 128
# Even with few enrolled users, signals from all other users must be distributed across tasks.
_MIN_SHARDS = 256

SIGNALS_DDL = "user_id string, kind int, moment bigint, lane int"
# Each array has one element per user in the shard.
STATE_DDL = """
    user_id array<string>, opened array<bigint>, goals array<array<bigint>>,
    has_spilled array<boolean>
"""
_EMPTY_USER_STATE = (NEVER, [], False)
# Each row is either a user's status or, if ``spilled`` holds a timestamp, one spilled goal.
UPDATES_DDL = """
    user_id string, opened bigint, reached bigint, is_changed boolean, looks_back boolean,
    spilled bigint
"""
_UPDATE_COLUMNS = pd.Index(column.split()[0] for column in UPDATES_DDL.split(","))


def compute_shard_count(enrolled_user_count: int) -> int:
    """Return a shard count that averages at most ``USERS_PER_SHARD`` users per shard."""
    return max(math.ceil(enrolled_user_count / USERS_PER_SHARD), _MIN_SHARDS)


@dataclass(frozen=True)
class WindowTracker:
    """Track windows of ``length`` microseconds, storing at most ``most_goals`` goals per user."""

    length: int
    most_goals: int

    def condense(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate signals map-side, before the shuffle, and assign each a ``lane``.

        Lane 0 routes to the user's state. If a user's goals exceed the state limit, they go to a
        lane specific to this task, which acts as a salt to spread the hot key across all tasks.
        """
        task_lane = TaskContext.get().partitionId() + 1
        for batch in batches:
            goal_at = pc.if_else(pc.equal(batch["kind"], GOAL), batch["moment"], 0)
            deduped = (
                pa.table(batch.append_column("goal_at", goal_at))
                .group_by(["user_id", "kind", "goal_at"], use_threads=False)
                .aggregate([("moment", "min")])
            )
            users = deduped["user_id"].combine_chunks()
            kinds = deduped["kind"].to_numpy()
            timestamps = deduped["moment_min"].to_numpy()
            encoded_users = users.dictionary_encode()
            is_hot_key = (
                np.bincount(encoded_users.indices, kinds == GOAL) > self.most_goals
            )
            bypass_mask = is_hot_key[encoded_users.indices] & (kinds == GOAL)
            yield _build_signal_batch(users, kinds, timestamps, task_lane * bypass_mask)
            yield _build_signal_batch(
                encoded_users.dictionary.filter(is_hot_key), _BYPASS, 0, 0
            )

    def update(
        self, key: tuple[int, int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Apply one shard's signals to its user states and emit rows matching ``UPDATES_DDL``.

        Only enrolled users have state. A status is emitted if it changed or if goals were spilled.
        ``looks_back`` is set if the window moved and may now contain previously spilled goals.
        """
        _, lane = key
        if lane:
            yield from (
                _build_spill_updates(_iter_rows(pdf, "user_id", "moment"))
                for pdf in pdfs
            )
            return

        user_states = (
            {row[0]: row[1:] for row in zip(*state.get)} if state.exists else {}
        )
        windows, spilled_users = {}, set()
        for pdf in pdfs:
            spilled_goals = []
            for user, timestamps in _group_timestamps_by_user(pdf).items():
                if timestamps[ENROLMENT]:
                    user_states.setdefault(user, _EMPTY_USER_STATE)
                if timestamps[_BYPASS]:
                    spilled_users.add(user)
                start_ts, goals = (
                    windows.get(user) or user_states.get(user, _EMPTY_USER_STATE)[:2]
                )
                start_ts = min([start_ts, *timestamps[OPENING]])
                goals = sorted({*goals, *timestamps[GOAL]})
                del goals[bisect.bisect_left(goals, start_ts) + 1 :]
                if len(goals) > self.most_goals:
                    spilled_goals += [(user, goal) for goal in goals]
                    goals = []
                    spilled_users.add(user)
                windows[user] = start_ts, goals
            if spilled_goals:
                yield _build_spill_updates(spilled_goals)

        enrolled_users = [user for user in windows if user in user_states]
        statuses = []
        for user in enrolled_users:
            start_ts, goals, had_spilled = user_states[user]
            before = self._status(start_ts, goals)
            after = self._status(*windows[user])
            user_states[user] = (*windows[user], had_spilled or user in spilled_users)
            if after != before or user in spilled_users:
                needs_lookback = had_spilled and after[0] < start_ts
                statuses.append((user, *after, after < before, needs_lookback, NEVER))
        if enrolled_users:
            state.update((list(user_states), *map(list, zip(*user_states.values()))))
        if statuses:
            yield _build_updates(statuses)

    def _status(self, start_ts: int, goals: list[int]) -> tuple[int, int]:
        goals_in_window = (
            goal for goal in goals if start_ts <= goal <= start_ts + self.length
        )
        return start_ts, min(goals_in_window, default=NEVER)


def _build_signal_batch(users: pa.Array, *columns: np.ndarray | int) -> pa.RecordBatch:
    kinds, timestamps, lanes = (
        np.broadcast_to(column, len(users)) for column in columns
    )
    arrays = [
        users,
        kinds.astype(np.int32),
        timestamps.astype(np.int64),
        lanes.astype(np.int32),
    ]
    return pa.record_batch(arrays, ["user_id", "kind", "moment", "lane"])


def _iter_rows(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    return zip(*(pdf[name].tolist() for name in columns))


def _group_timestamps_by_user(pdf: pd.DataFrame) -> dict[str, tuple[list[int], ...]]:
    """Group timestamps by user, with one list per signal kind."""
    timestamps_by_user = defaultdict(lambda: ([], [], [], []))
    for user, kind, timestamp in _iter_rows(pdf, "user_id", "kind", "moment"):
        timestamps_by_user[user][kind].append(timestamp)
    return timestamps_by_user


def _build_spill_updates(goals: Iterable[tuple[str, int]]) -> pd.DataFrame:
    return _build_updates(
        [(user, NEVER, NEVER, False, False, goal) for user, goal in goals]
    )


def _build_updates(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_UPDATE_COLUMNS)
