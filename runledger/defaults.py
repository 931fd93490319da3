"""Defaults for the named queries, including a fixed as-of time for reproducible results."""

from datetime import datetime

from runledger.operators.merge import Stamp

AS_OF = datetime(2024, 3, 31)
LOADER_USER = "loader"


def make_loader_stamp(now: datetime) -> Stamp:
    return Stamp(now, LOADER_USER)
