"""Reliability and latency metrics for the exchange's history service and live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, min_by

from wickwork.folders import materialize
from wickwork.functions.quantiles import quantile_columns
from wickwork.functions.times import utc_day
from wickwork.operators.series import Series
from wickwork.sources.messages import get_closed_candle_versions
from wickwork.sources.pages import HTTP_TOO_MANY_REQUESTS, readable_rows

_REQUEST_KEY = ("symbol", "start_time", "end_time")


def summarize_fetch_failures(attempts: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Count failed attempts and requests that recovered, never succeeded or exhausted ``max_attempts``, per symbol."""
    outcomes = attempts.select(
        *_REQUEST_KEY,
        "fetch_id",
        "http_status",
        readable_rows().isNull().alias("failed"),
    )
    series = Series.of(
        materialize(outcomes, "attempts"), keys=_REQUEST_KEY, order="fetch_id"
    ).windowed(
        lambda window: {
            "recent_failures": count_if("failed").over(
                window.rowsBetween(1 - max_attempts, 0)
            )
        },
        before=max_attempts - 1,
    )
    status = col("http_status")
    metrics = {
        "attempts": count("*"),
        "failed_attempts": count_if("failed"),
        "rate_limited": count_if(status == HTTP_TOO_MANY_REQUESTS),
        "timeouts": count_if(status.isNull()),
        "recovered": min_by("failed", "fetch_id") & ~bool_and("failed"),
        "unanswered": bool_and("failed"),
        "exhausted": F.max("recent_failures") == max_attempts,
    }
    request_aggs = (metric.cast("long").alias(name) for name, metric in metrics.items())
    requests = series.to_frame().groupBy(*_REQUEST_KEY).agg(*request_aggs)
    return requests.groupBy("symbol").agg(
        count("*").alias("requests"), *(F.sum(name).alias(name) for name in metrics)
    )


def summarize_delivery_latency(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the latency from candle close to receipt, by arrival day."""
    delays = (
        get_closed_candle_versions(messages)
        .select("msg_seq", utc_day("received_time").alias("day"), "delay_ms")
        .distinct()
    )
    return delays.groupBy("day").agg(
        count("*").alias("message_count"),
        *quantile_columns("delay_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        F.max("delay_ms").alias("max_ms"),
    )
