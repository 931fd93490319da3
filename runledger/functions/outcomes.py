"""Predicates and metrics on the ``status`` and ``duration_in_ms`` of runs and activities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.schemas import FAILED, IN_PROGRESS, QUEUED, SUCCEEDED


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def is_succeeded() -> Column:
    return has_status(SUCCEEDED)


def failed() -> Column:
    return has_status(FAILED)


def is_finished() -> Column:
    """Return true if the run succeeded or failed. Cancelled runs don't reflect workflow health."""
    return has_status(SUCCEEDED, FAILED)


def is_open() -> Column:
    return has_status(QUEUED, IN_PROGRESS)


def activity_type_not_in(*activity_types: str) -> Column:
    """Return true if the activity type is null or not in ``activity_types``."""
    return F.isnull("activity_type") | ~F.col("activity_type").isin(*activity_types)


def non_negative_duration() -> Column:
    """Return the duration, or null if clock skew made it negative."""
    return F.when(F.col("duration_in_ms") >= 0, F.col("duration_in_ms"))


def mean_success_duration() -> Column:
    return F.avg(F.when(is_succeeded(), non_negative_duration()))
