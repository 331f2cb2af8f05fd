"""Publish landed API responses to the topic."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tickloom.operators.frames import cached, repartition_small_scan
from tickloom.operators.snapshots import (
    assign_event_ids,
    encode_messages,
    explode_quotes,
    parse_snapshots,
    filter_invalid_snapshots,
)
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published messages and newly quarantined responses."""

    published: int
    quarantined: int


def publish_snapshots(
    snapshots: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    as_of: datetime,
    batch_name: str | None = None,
) -> PublishReport:
    """Publish one message per symbol and poll, and quarantine responses that are not JSON objects.

    ``batch_name`` is the idempotency key for retries. By default it combines ``as_of`` with a hash
    of the responses, so different responses with the same ``as_of`` are still published.
    """
    batch_name = (
        batch_name or f"{as_of:%Y%m%dT%H%M%S%f}-{_hash_snapshots(snapshots):016x}"
    )
    parsed = parse_snapshots(repartition_small_scan(snapshots))
    with cached(
        parsed.withColumn("body", expr("IF(quotes IS NULL, body, NULL)"))
    ) as responses:
        num_quarantined = quarantine.add_responses(filter_invalid_snapshots(responses))
        messages = encode_messages(assign_event_ids(explode_quotes(responses)))
        num_published = topic.publish(messages, batch_name, as_of)
    log.info(
        "topic: %d published, %d responses quarantined", num_published, num_quarantined
    )
    return PublishReport(num_published, num_quarantined)


def _hash_snapshots(snapshots: DataFrame) -> int:
    """Return an order-independent hash of the responses, including duplicates."""
    hashes = xxhash64("producer_id", "polled_at", "body").cast("decimal(38, 0)")
    return int(snapshots.agg(F.sum(hashes)).first()[0] or 0) % 2**64
