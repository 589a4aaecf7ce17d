"""Structured Streaming jobs that clean, count, deduplicate and link records as they arrive."""

from linkready.streaming.arrivals import (
    CHANGES_SCHEMA,
    RECORDS_SCHEMA,
    first_arrivals,
    read_arrivals,
)
from linkready.streaming.base import StreamJob
from linkready.streaming.jobs import (
    ApplyChanges,
    DailyQuality,
    DistinctPeople,
    LinkToRegistry,
    StandardizePeople,
)

__all__ = [
    "CHANGES_SCHEMA",
    "RECORDS_SCHEMA",
    "ApplyChanges",
    "DailyQuality",
    "DistinctPeople",
    "LinkToRegistry",
    "StandardizePeople",
    "StreamJob",
    "first_arrivals",
    "read_arrivals",
]
