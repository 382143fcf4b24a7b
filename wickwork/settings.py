"""Performance settings, read from the Spark session so they can be set with ``--conf``. None of them affect results."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer in the session's configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value <= 0:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Skew threshold: a key with at most this many rows is never split across tasks; one with 20 times as many always is.
HOT_KEY_ROWS = Setting("spark.wickwork.hotKeyRows", 200_000)

# A lookup table is broadcast only if it has at most this many rows and this many bytes of string and array data.
BROADCAST_ROWS = Setting("spark.wickwork.broadcastRows", 250_000)
BROADCAST_BYTES = Setting("spark.wickwork.broadcastBytes", 32 * 2**20)

# A new table buckets each day by symbol. These set the minimum bucket count and the target bytes per bucket.
STORE_BUCKETS = Setting("spark.wickwork.storeBuckets", 1)
BUCKET_BYTES = Setting("spark.wickwork.bucketBytes", 256 * 2**20)

# Unless the byte limit is disabled, Spark checks the Arrow batch size after every row, which takes a quarter of the
# standard features' runtime. Candles are fixed-width, so the row limit already bounds their batch size.
FIXED_WIDTH_BATCH_OPTIONS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


class _ConfigOverrides:
    """Tracks the original value and the active overrides, in order, per session and config key across all threads."""

    def __init__(self):
        self._lock = threading.Lock()
        self._values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}

    def __reduce__(self):
        """Pickle as an empty instance so that active overrides are not serialized to executors."""
        return _ConfigOverrides, ()

    def open(self, scope: object, spark: SparkSession, key: str, value: str) -> None:
        with self._lock:
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            self._values.setdefault((spark, key), {None: previous_value})[scope] = value

    def close(self, scope: object, spark: SparkSession, key: str) -> None:
        with self._lock:
            values = self._values[spark, key]
            del values[scope]
            if len(values) == 1:
                del self._values[spark, key]
            latest = next(reversed(values.values()))
            if latest is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)


_config_overrides = _ConfigOverrides()


@contextmanager
def overridden(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session config options for the duration of a ``with`` block.

    Concurrent jobs may exit their blocks in any order; the original values are restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in options.items():
            _config_overrides.open(stack, spark, key, value)
            stack.callback(_config_overrides.close, stack, spark, key)
        yield
