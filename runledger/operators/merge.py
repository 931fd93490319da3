"""Audit columns and an upsert implemented as a pure function of a target and a batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.operators.rows import union_by_name
from runledger.schemas import TEXT, UTC_TIME, columns

INSERT, UPDATE, KEEP = "insert", "update", "keep"

AUDIT_SCHEMA = columns(
    etl_insert_ts=UTC_TIME,
    etl_update_ts=UTC_TIME,
    etl_insert_id=TEXT,
    etl_update_id=TEXT,
)


@dataclass(frozen=True)
class Stamp:
    """The UTC timestamp and user of a load, shared by all of its rows."""

    now: datetime
    user: str

    def audit_values(self) -> dict[str, Column]:
        now = times.timestamp_lit(self.now)
        user = F.lit(self.user)
        return dict(zip(AUDIT_SCHEMA.names, (now, now, user, user)))


def with_audit_columns(df: DataFrame, stamp: Stamp) -> DataFrame:
    """Add the audit columns for newly inserted rows."""
    return df.withColumns(stamp.audit_values())


def find_matches(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    if_greater: str | None = None,
    preserved_cols: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the key, audit columns and merge ``action`` of each target row matched by the batch.

    The action is ``update`` whether or not any value changed. With ``if_greater``, it is ``keep``
    unless the batch has the greater value in that column, which makes late or replayed batches
    safe. The result also includes the target's ``preserved_cols``, which an update does not
    overwrite, and the batch-only ``carried`` columns.
    """
    action = F.lit(UPDATE)
    incoming = batch.select(*key, *carried)
    if if_greater:
        incoming = batch.select(*key, *carried, F.col(if_greater).alias("_incoming"))
        action = F.when(F.col("_incoming") <= F.col(if_greater), KEEP).otherwise(UPDATE)
    matched = target.join(incoming, list(key))
    return matched.select(
        *key, *preserved_cols, *carried, *AUDIT_SCHEMA.names, action.alias("action")
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    stamp: Stamp,
    matches: DataFrame | None = None,
    unmatched: DataFrame | None = None,
    unchanged: DataFrame | None = None,
) -> DataFrame:
    """Merge the batch into the target and label each row with its ``action``. No rows are deleted.

    Both inputs must be unique on ``key``. An updated row takes the batch's values and a new
    ``etl_update_ts``; its other audit values are preserved.

    The two wide inputs are joined to the narrow result of :func:`find_matches` rather than to each
    other. If ``matches`` is a small materialized table, it is broadcast and neither input is
    shuffled. Pass ``unmatched`` (batch rows to insert) or ``unchanged`` (all target rows that are
    not updated) to skip the corresponding anti join.
    """
    key = list(key)
    matches = find_matches(target, batch, key) if matches is None else matches
    to_update = matches.where(F.col("action") == UPDATE)
    unchanged = (
        target.join(to_update, key, "left_anti") if unchanged is None else unchanged
    )
    retained = unchanged.withColumn("action", F.lit(KEEP))
    unmatched = (
        batch.join(matches, key, "left_anti") if unmatched is None else unmatched
    )
    inserted = unmatched.withColumn("action", F.lit(INSERT))
    updated = batch.drop(*set(matches.columns) - set(key)).join(to_update, key)
    update_values = {
        "etl_update_ts": times.timestamp_lit(stamp.now),
        "action": F.lit(UPDATE),
    }
    return union_by_name(
        [
            retained,
            with_audit_columns(inserted, stamp),
            updated.withColumns(update_values),
        ]
    )
