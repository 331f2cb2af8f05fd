"""Utilities for handling data skew caused by hot keys and heavily duplicated rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from tickloom.operators.frames import MaterializedFrame, checkpoint_frame, union_all

Transform = Callable[[DataFrame], DataFrame]

# Maximum rows per key to process in a single window or scan.
MAX_ROWS_PER_KEY = 20_000

# Maximum rows per key to collect into an array for NumPy.
MAX_ROWS_IN_ARRAY = 500_000

# Number of copies of one row that a single task generates.
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that have too many rows to process in a single task.

    Splitting a key across tasks requires extra shuffles. Identifying the few keys that need it
    lets all other keys avoid that cost.
    """

    keys: list[str]
    found: MaterializedFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> "HotKeys":
        """Find the keys whose row count exceeds the limit, reading only the key columns."""
        limit = MAX_ROWS_PER_KEY if max_rows is None else max_rows
        counts = rows.groupBy(*keys).count()
        return cls(
            list(keys),
            checkpoint_frame(counts.filter(f"count > {limit:d}").drop("count")),
        )

    def __bool__(self) -> bool:
        return self.found.count > 0

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return rows.join(self.found.for_join(), self.keys, "left_semi").select(
            *rows.columns
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        if not self:
            return rows
        return rows.join(self.found.for_join(), self.keys, "left_anti").select(
            *rows.columns
        )

    def route(self, rows: DataFrame, whole: Transform, split: Transform) -> DataFrame:
        """Apply ``split`` to hot-key rows and the equivalent ``whole`` transform to the rest."""
        unskewed_df = whole(self.without(rows))
        return union_all(unskewed_df, split(self.only(rows))) if self else unskewed_df


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate identical rows, recording the number of occurrences in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Reverse :func:`collapse_copies`, numbering each row's copies from 1 in ``copy_no``.

    Large copy counts are first split into chunks so that separate tasks can explode them.
    """
    chunk_end = f"least(_lot + {COPIES_PER_TASK - 1}, copies)"
    return (
        rows.selectExpr(
            "*", f"explode(sequence(1L, copies, {COPIES_PER_TASK}L)) AS _lot"
        )
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .selectExpr("*", f"explode(sequence(_lot, {chunk_end})) AS copy_no")
        .drop("_lot")
    )


def join_lookup_table(
    rows: DataFrame, table: MaterializedFrame, keys: Sequence[str], num_salts: int = 32
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with unique keys, handling skew without AQE.

    Adaptive query execution is unavailable in stateful streams. A table too large to broadcast uses
    a salted join: it is replicated ``num_salts`` times and each key's rows are spread across salts.
    """
    if table.is_small:
        return rows.join(table.for_join(), list(keys), "left")
    salted_df = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(num_salts)))
    lookup_df = table.for_join().selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted_df.join(lookup_df, [*keys, "_salt"], "left").drop("_salt")
