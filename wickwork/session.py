"""SparkSession builder with defaults tuned for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wickwork.settings import FIXED_WIDTH_BATCH_OPTIONS

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries run the same plans for every micro-batch. These three settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None,
    options: Mapping[str, str] | None = None,
    fixed_width: bool = True,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Pass ``fixed_width=False`` for string data, whose Arrow batches need a byte limit as well as a row limit.
    """
    defaults = _DEFAULTS | FIXED_WIDTH_BATCH_OPTIONS if fixed_width else _DEFAULTS
    builder = SparkSession.builder.appName("wickwork").config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
