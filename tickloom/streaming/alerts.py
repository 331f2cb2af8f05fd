"""Alerts for prices that cross a threshold relative to the anchor, the price at the last alert."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.analytics.anchors import AlertThresholds
from tickloom.analytics.series import select_price_points
from tickloom.operators.frames import checkpoint_frame, union_all
from tickloom.operators.groups import HotKeys
from tickloom.operators.ordered import choose_block_duration
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable, Table
from tickloom.streaming.sinks import for_each_batch

_ALERT_SCHEMA = (
    "symbol string, ingested_at timestamp_ntz, alert_no bigint, direction string,"
    " price_usd double, anchor_price double"
)
_ANCHOR_SCHEMA = (
    "symbol string, alert_no bigint, price_usd double, seen_until timestamp_ntz"
)
_PRICE_POINT_SCHEMA = "symbol string, ingested_at timestamp_ntz, price_usd double, seen_until timestamp_ntz"


@dataclass(frozen=True)
class PriceAlerts:
    """The alert history and each symbol's anchor price, stored under ``root``.

    A price of at least ``up`` times the anchor, or at most ``down`` times, raises an alert.
    """

    root: Location
    up: float = 1.05
    down: float = 0.95

    @property
    def alerts(self) -> Table:
        """One row per alert."""
        return Table(self.root / "alerts", StructType.fromDDL(_ALERT_SCHEMA))

    @property
    def anchors(self) -> KeyedTable:
        """Each symbol's anchor price, alert count and latest processed timestamp."""
        return KeyedTable(
            self.root / "anchors", StructType.fromDDL(_ANCHOR_SCHEMA), ["symbol"]
        )

    @property
    def late_points(self) -> Table:
        """Late price points, timestamped at or before their symbol's ``seen_until``, for review."""
        return Table(self.root / "late_points", StructType.fromDDL(_PRICE_POINT_SCHEMA))

    def start(
        self, silver: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the alert query on a stream of Silver rows that arrive in poll-time order."""
        return for_each_batch(silver, self.root / "checkpoint", self.advance, every)

    def advance(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write the alerts for one micro-batch, then update the anchors.

        Alerts are never revised. Points at or before their symbol's ``seen_until`` raise no alert
        and go to :attr:`late_points` instead. Idempotent per batch name.
        """
        state = checkpoint_frame(self.anchors.read())
        anchors = state.rows
        high_water_marks = state.for_join().select("symbol", "seen_until")
        points = checkpoint_frame(select_price_points(batch_df)).rows.join(
            high_water_marks, "symbol", "left"
        )
        self.late_points.append_once(
            batch_name, points.filter("ingested_at <= seen_until")
        )
        new_points = points.filter("(ingested_at <= seen_until) IS NOT TRUE").drop(
            "seen_until"
        )
        anchor_updates = checkpoint_frame(
            self._steps(new_points, anchors.drop("seen_until"))
        ).rows
        self.alerts.append_once(
            batch_name,
            anchor_updates.filter("anchor_price IS NOT NULL").withColumn(
                "direction", expr("IF(price_usd > anchor_price, 'up', 'down')")
            ),
        )
        self.anchors.replace(
            union_all(
                anchors,
                anchor_updates,
                new_points.selectExpr("symbol", "ingested_at AS seen_until"),
            )
            .groupBy("symbol")
            .agg(
                F.max("alert_no").alias("alert_no"),
                max_by("price_usd", "alert_no").alias("price_usd"),
                F.max("seen_until").alias("seen_until"),
            )
        )

    def _steps(self, points: DataFrame, anchors: DataFrame) -> DataFrame:
        thresholds = AlertThresholds(self.up, self.down)
        hot_keys = HotKeys.of(points, ["symbol"])
        anchor_updates = thresholds.steps(
            hot_keys.without(points), hot_keys.without(anchors), None
        )
        if not hot_keys:
            return anchor_updates
        block_duration = choose_block_duration(
            hot_keys.only(points), ["symbol"], "ingested_at"
        )
        return anchor_updates.union(
            thresholds.steps(
                hot_keys.only(points), hot_keys.only(anchors), block_duration
            )
        )
