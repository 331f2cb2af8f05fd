"""Default settings shared across jobs."""

from datetime import timedelta

# How often the loader runs.
RUN_INTERVAL = timedelta(minutes=5)

# Lookback window for Silver promotion and the quality gate, based on poll time.
LOOKBACK = timedelta(hours=1)

# Consumer group under which the loader commits its offsets.
LOADER_GROUP = "price-loader"

# Fallback poll interval for a producer that has no valid interval configured.
POLL_INTERVAL_SECONDS = 30

# Duration of the time block that a single task sorts. Hot symbols are partitioned into blocks of
# this duration, or one chosen from their row density, and processed with one task per block.
TIME_BLOCK = timedelta(minutes=1)
