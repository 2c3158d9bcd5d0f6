"""Replay a landing table through a streaming job, to backfill a new store or validate a job on historical data."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from tickerfold.session import new_scratch_path
from tickerfold.sources.files import Folder
from tickerfold.streaming.job import StreamJob

DELIVERIES = 3


class ReplayFeed:
    """Writes rows unchanged to a new landing ``folder``, in batches ordered by the integer ``arrival_column``."""

    def __init__(self, rows: DataFrame, arrival_column: str = "ingest_seq") -> None:
        self._rows = rows
        self._arrival = arrival_column
        self.folder = new_scratch_path(rows.sparkSession, "feed")
        Folder(rows.sparkSession, self.folder).touch("_FEED")

    def deliver(self, deliveries: int) -> Iterator[None]:
        """Write the rows in ``deliveries`` batches of roughly equal size, yielding after each."""
        probabilities = [i / deliveries for i in range(1, deliveries)]
        boundaries = (
            probabilities
            and self._rows.approxQuantile(self._arrival, probabilities, 0.01)
        ) or [0] * len(probabilities)
        for low, high in pairwise([None, *map(int, boundaries), None]):
            lower_filter = "true" if low is None else f"{self._arrival} > {low}"
            upper_filter = "true" if high is None else f"{self._arrival} <= {high}"
            self._rows.filter(f"{lower_filter} AND {upper_filter}").write.mode(
                "append"
            ).parquet(self.folder)
            yield


def replay(job: StreamJob, *feeds: ReplayFeed, deliveries: int = DELIVERIES) -> None:
    """Write the feeds in batches. After each batch, the job resumes from its checkpoint, catches up and stops."""
    for _ in zip(*(feed.deliver(deliveries) for feed in feeds)):
        job.catch_up()
