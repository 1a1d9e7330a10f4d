"""Requests to the clubs' feeds, made by many tasks at once.

How a request is made is the caller's: a function that takes club, feed and day
and returns a status and a body, over HTTP in use, from recorded files elsewhere.  It is sent
to the tasks, so it must be picklable and open its own connections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics import schemas
from venue_analytics.session import staged

Transport = Callable[[str, str, dt.date], tuple[int | None, str | None]]


def fetch(slices: DataFrame, transport: Transport, tasks: int = 64) -> DataFrame:
    """Ask for every slice (club_id, feed, day) once; returns the answers, as recorded responses are kept.

    A request that raises an error gives an answer without status and body.  The
    answers are stored before anything reads them, so no slice is asked for twice; ``tasks`` limits how
    many requests run at a time.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():  # one answer at a time: bodies can be large
                try:
                    status, body = transport(row["club_id"], row["feed"], row["day"])
                except Exception:  # whatever went wrong, the slice has to be asked for again
                    status, body = None, None
                yield pa.RecordBatch.from_pylist([row | {"status": status, "body": body}], schema=pa.schema(
                    [*batch.schema, pa.field("status", pa.int32()), pa.field("body", pa.string())]))

    units = slices.select(F.xxhash64("club_id", "feed", "day").alias("response_id"), "club_id", "feed", "day").repartition(tasks)
    return staged(units.mapInArrow(ask, schemas.FEED_RESPONSES), "answers")
