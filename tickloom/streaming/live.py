"""Long-running streaming ingestion using wall-clock time, with retries on broker outages."""

import json
import logging
import re
import threading
import time
from dataclasses import dataclass, field
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import LOADER_GROUP, LOOKBACK, RUN_INTERVAL
from tickloom.functions.clock import utc_now
from tickloom.monitoring.gate import Verdict
from tickloom.plans.ingest import check_lake_quality, load_messages
from tickloom.plans.silver import merge_silver
from tickloom.sources.lake import Lake
from tickloom.sources.location import Location
from tickloom.sources.offsets import PartitionOffsets
from tickloom.sources.topic import Topic
from tickloom.streaming.ingest import Clock
from tickloom.streaming.sinks import for_each_batch

log = logging.getLogger(__name__)

# Matches Java and Python errors raised when the broker or file system is unreachable.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"org\.apache\.kafka\.common\.errors\.(?!\w*Auth)|java\.net\.\w+Exception|java\.io\.IOException"
    r"|TimeoutException|Failed to (?:construct kafka|create new Kafka)|Connection\w*Error"
)


@dataclass
class LiveLoader:
    """Does the work of a scheduled run for every micro-batch, seconds after its messages arrive.

    A new ``checkpoint`` starts where ``group`` has committed, and offsets are recorded for it, so
    this loader and scheduled runs can take over from each other.

    After an outage the stream is resumed, following a pause that doubles with every failure in a
    row. The unfinished batch is then read again, which is harmless. Any other failure is raised.
    """

    lake: Lake
    topic: Topic
    checkpoint: Location
    every: timedelta = timedelta(seconds=10)
    lookback: timedelta = LOOKBACK
    check_every: timedelta = RUN_INTERVAL
    first_pause: timedelta = timedelta(seconds=5)
    longest_pause: timedelta = timedelta(minutes=5)
    max_failures_in_a_row: int = 20
    group: str = LOADER_GROUP
    clock: Clock = utc_now
    _failures: int = field(default=0, init=False)
    _stopping: threading.Event = field(default_factory=threading.Event, init=False)

    def run(self, until_caught_up: bool = False) -> Verdict:
        """Ingest until :meth:`stop` is called or, with ``until_caught_up``, no messages remain."""
        starting_offsets = self._start()
        while not self._stopping.is_set():
            query = None
            try:
                messages_df = self.topic.stream(starting_offsets)
                query = for_each_batch(
                    messages_df, self.checkpoint, self._load, self.every
                )
                if until_caught_up:
                    query.processAllAvailable()
                else:
                    self._watch(query)
                break
            except (StreamingQueryException, Py4JJavaError) as exc:
                self._pause_after(exc)
            finally:
                if query:
                    query.stop()
        return self._check()

    def stop(self) -> None:
        """Signal :meth:`run` to return. Safe to call from any thread."""
        self._stopping.set()

    def _start(self) -> PartitionOffsets:
        """Return the group's offsets at checkpoint creation. Spark checkpoints later offsets."""
        offsets_file = self.checkpoint / "_start"
        if not offsets_file.exists():
            offsets_file.write_text(
                json.dumps(list(self.lake.offsets.positions(self.group).items()))
            )
        return dict(json.loads(offsets_file.read_text()))

    def _load(self, batch_df: DataFrame, batch_name: str) -> None:
        now = self.clock()
        _, load_result = load_messages(self.lake, batch_df, batch_name, now)
        merge_silver(self.lake, now, self.lookback)
        self.lake.offsets.commit(self.group, load_result.positions, now)
        self._failures = 0

    def _watch(self, query: StreamingQuery) -> None:
        """Wait on the query. Quality checks run on a timer because an idle feed has no batches."""
        last_check_time = time.monotonic()
        while not self._stopping.is_set() and not query.awaitTermination(1):
            if time.monotonic() - last_check_time >= self.check_every.total_seconds():
                self._check()
                last_check_time = time.monotonic()

    def _check(self) -> Verdict:
        return check_lake_quality(self.lake, self.clock(), self.lookback)

    def _pause_after(self, exc: Exception) -> None:
        self._failures += 1
        if (
            self._failures > self.max_failures_in_a_row
            or not _TRANSIENT_ERROR_PATTERN.search(str(exc))
        ):
            raise exc
        backoff_seconds = min(
            self.first_pause.total_seconds() * 2 ** min(self._failures - 1, 32),
            self.longest_pause.total_seconds(),
        )
        log.warning("stream failed, resuming in %g s: %s", backoff_seconds, exc)
        self._stopping.wait(backoff_seconds)
