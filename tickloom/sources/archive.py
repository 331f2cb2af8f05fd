"""JSON Lines archive of each run's raw messages, used to rebuild the layers."""

import hashlib
import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    startswith,
    when,
)

from tickloom.functions.clock import (
    SECOND,
    format_compact_timestamp,
    calendar_date,
    to_utc,
)
from tickloom.operators.frames import create_empty_df
from tickloom.schemas import ARCHIVE_LINE_SCHEMA
from tickloom.session import session_settings
from tickloom.sources.location import Location

_OBJECT_KEY_PATTERN = r".*/(dt=[^/]+/[^/]+)"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Archive:
    """Text files under ``<root>/dt=<run date>/batch=<run time>/``, one line per message."""

    root: Location

    def folder_of(self, run_at: datetime) -> Location:
        """Return the partition directory for a run."""
        return self.root / f"dt={run_at:%Y-%m-%d}" / f"batch={run_at:%Y%m%dT%H%M%S}"

    def reserve(
        self,
        batch_name: str,
        now: datetime,
        first_offsets: Mapping[int, int] | None = None,
    ) -> datetime:
        """Reserve and return the run timestamp under which ``batch_name`` is archived.

        The first attempt reserves the first unused second at or after ``now``. Retries reuse that
        timestamp regardless of delay, so they only overwrite their own partition. A retry gets a
        new timestamp only if its per-partition ``first_offsets`` show that messages from the
        previous attempt have since expired from the topic.
        """
        attempts_dir = (
            self.root / "_attempts" / hashlib.sha256(batch_name.encode()).hexdigest()
        )
        start_offsets = {
            str(partition): offset
            for partition, offset in (first_offsets or {}).items()
        }
        previous_attempts = attempts_dir.names()
        run_at = None
        if previous_attempts:
            last_attempt = json.loads(
                (attempts_dir / previous_attempts[-1]).read_text()
            )
            if all(
                start_offsets.get(p, math.inf) <= offset
                for p, offset in last_attempt["firsts"].items()
            ):
                run_at = datetime.fromisoformat(last_attempt["run_at"])
        if run_at is None:
            run_at = to_utc(now).replace(microsecond=0)
            while self._claim(run_at).exists() or self.folder_of(run_at).exists():
                run_at += SECOND
            self._claim(run_at).write_text(batch_name)
        metadata = {"run_at": run_at.isoformat(), "firsts": start_offsets}
        (attempts_dir / f"{len(previous_attempts):09d}").write_text(
            json.dumps(metadata)
        )
        return run_at

    def has_reservations(self) -> bool:
        """Return whether any batch has been registered with :meth:`reserve`."""
        return (self.root / "_claims").exists()

    def _claim(self, run_at: datetime) -> Location:
        return self.root / "_claims" / f"{run_at:%Y%m%dT%H%M%S}"

    def write(self, messages: DataFrame) -> int:
        """Archive rows of ``run_at`` and ``text`` and return the number of lines written.

        Only partitions for runs present in the input are overwritten. Null and empty texts are
        skipped, and embedded line breaks are replaced with spaces.
        """
        line = replace(replace("text", lit("\r"), lit(" ")), lit("\n"), lit(" "))
        # Readers strip a byte order mark at the start of a file; prepend a newline to preserve it.
        bom_padding = when(startswith("text", lit(_BYTE_ORDER_MARK)), "\n").otherwise(
            ""
        )
        write_metrics = Observation()
        (
            messages.filter("text != ''")
            .select(
                concat(bom_padding, line).alias("line"),
                calendar_date("run_at").alias("dt"),
                format_compact_timestamp("run_at").alias("batch"),
            )
            .observe(write_metrics, expr("count(*) AS lines"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "batch")
            .text(self.root.path)
        )
        return write_metrics.get.get("lines", 0)

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return ``dt``, ``batch``, ``object_key`` and ``line`` for a range of run dates.

        Partitions outside the range are pruned before file listing. A run can be a directory or a
        single ``batch_<run time>.jsonl`` file, as written by single-node loaders.
        """
        spark = self.root.spark
        min_partition = f"dt={first_day or date.min}"
        max_partition = f"dt={last_day or date.max}"
        paths = [
            (self.root / name).path
            for name in self.root.names()
            if min_partition <= name <= max_partition
        ]
        if paths:
            # Limit listing parallelism; by default Spark launches one task per run directory.
            listing_settings = {
                _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
            }
            with session_settings(spark, listing_settings):
                raw_df = spark.read.text(paths, recursiveFileLookup=True)
            object_key = regexp_extract("_metadata.file_path", _OBJECT_KEY_PATTERN, 1)
            lines = raw_df.select(
                object_key.alias("object_key"), col("value").alias("line")
            )
        else:
            lines = create_empty_df(spark, ARCHIVE_LINE_SCHEMA)
        return lines.filter("line != ''").select(
            regexp_extract("object_key", r"dt=([^/]+)", 1).try_cast("date").alias("dt"),
            regexp_extract("object_key", r"/batch.(\w+)", 1).alias("batch"),
            "object_key",
            "line",
        )
