"""Compute daily features using per-feed windows and a lookback derived from each feed's interval."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_diff,
    explode,
    expr,
    lit,
    map_concat,
    map_from_arrays,
    transform,
)
from pyspark.sql.types import MapType

from wickwork.features import Dmi, Macd, with_features
from wickwork.features.per_feed import (
    WINDOW_LISTS,
    FeedWindowIndicators,
    indicator_name_at,
)
from wickwork.folders import materialize, scratch_scope
from wickwork.functions.times import DAY_MS
from wickwork.operators.blocks import compute_key_stats
from wickwork.operators.lookup import lookup
from wickwork.operators.series import Series
from wickwork.schema import CANDLE_TYPES, DOUBLE, LONG, STRING, SYMBOL_DAY, make_schema
from wickwork.sources.day_table import SPLIT_COLUMN, DayTable
from wickwork.sources.feeds import validate_feeds, get_feeds_with_valid_windows
from wickwork.sources.raw_store import open_raw
from wickwork.sources.report_table import report_problems

log = logging.getLogger(__name__)

_COLUMNS = make_schema(
    symbol=STRING, **CANDLE_TYPES, lookback_days=LONG, features=MapType(STRING, DOUBLE)
)
_FIXED_FEATURES = (Macd(), Dmi())


class FeedFeatureJob:
    """Build a feature table for feeds with different windows. Each candle stores its feed's ``features`` as a map.

    ``raw`` is the root path of a raw store, or a DataFrame of candles with a ``write_seq`` column.
    """

    def __init__(self, feeds: DataFrame, raw: str | DataFrame, feature_root: str):
        self.feeds = feeds
        self.raw = open_raw(feeds.sparkSession, raw)
        self.table = DayTable(feeds.sparkSession, feature_root, _COLUMNS)

    def compute_days(self, symbol_days: DataFrame | None = None) -> None:
        """Compute and overwrite features for the given symbol-days, defaulting to all that have candles.

        Each symbol-day is recomputed from its own candles and its lookback, so reruns are idempotent. Feeds with
        an invalid interval or invalid windows are skipped and reported in ``<feature_root>/_rejected_feeds``.
        """
        self.raw.require_settled()
        rejected = validate_feeds(self.feeds).filter("NOT (interval_ok AND windows_ok)")
        rejected = rejected.select(
            "symbol", "interval_ok", "windows_ok", "bar_interval", *WINDOW_LISTS
        )
        report_problems(
            log,
            "Feeds without features",
            rejected,
            self.table.folder / "_rejected_feeds",
        )

        settings = (
            get_feeds_with_valid_windows(self.feeds)
            .filter("interval_ok")
            .select("symbol", *WINDOW_LISTS, _lookback_days())
        )
        with scratch_scope():
            if symbol_days is None:
                day_stats = materialize(
                    compute_key_stats(self.raw.versions(), SYMBOL_DAY), "stored-days"
                )
                requested_days = day_stats.select(*SYMBOL_DAY)
            else:
                day_stats, requested_days = (
                    None,
                    symbol_days.select(*SYMBOL_DAY).distinct(),
                )
            targets = materialize(
                requested_days.join(settings.drop(*WINDOW_LISTS), "symbol"), "targets"
            )
            candles, target_stats = self._with_lookback(targets, day_stats)
            split_df = self.table.with_shares(candles, "target", target_stats)
            partition_cols = ["target", SPLIT_COLUMN]
            series = Series.of(
                split_df,
                keys=["symbol", *partition_cols],
                version="write_seq",
                together=partition_cols,
                tally=target_stats,
            )
            series = series.with_attributes(settings, by=["symbol"])
            features_df = (
                with_features(series, FeedWindowIndicators(), *_FIXED_FEATURES)
                .to_frame()
                .filter("day = target")
            )
            features_df = features_df.withColumn("features", _build_feature_map())
            self.table.replace(features_df, targets.select(*SYMBOL_DAY), gathered=True)

    def read(self) -> DataFrame:
        """Read the table in long format, with one row per candle and feature."""
        exploded_features = explode("features").alias("feature", "feature_value")
        return self.table.read().select(
            *SYMBOL_DAY, "open_time", "lookback_days", exploded_features
        )

    def _with_lookback(
        self, targets: DataFrame, day_stats: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the raw rows and their symbol-day statistics, both replicated for each ``target`` day that needs them.

        ``day_stats`` holds precomputed statistics for all symbol-days, if any. A lookback may exceed all history.
        """
        max_lookbacks = targets.groupBy("day").agg(F.max("lookback_days")).collect()
        date_ranges = [
            (day - timedelta(min(lookback, (day - date.min).days)), day)
            for day, lookback in max_lookbacks
        ]
        raw_df = self.raw.versions_within(date_ranges)
        targets_by_symbol = targets.groupBy("symbol", "lookback_days").agg(
            collect_list("day").alias("targets")
        )
        dependent_targets = F.filter(
            "targets",
            lambda target: date_diff(target, "day").between(0, col("lookback_days")),
        )
        days = (
            compute_key_stats(raw_df, SYMBOL_DAY) if day_stats is None else day_stats
        ).join(targets_by_symbol, "symbol")
        days = materialize(
            days.withColumn("targets", dependent_targets).drop("lookback_days"),
            "readers",
        )
        candles = lookup(raw_df, days.select(*SYMBOL_DAY, "targets"), SYMBOL_DAY)
        return _explode_targets(candles), _explode_targets(days)


def _explode_targets(df: DataFrame) -> DataFrame:
    return df.withColumn("target", explode("targets")).drop("targets")


def _lookback_days() -> Column:
    return expr(
        f"CAST(longest_window AS decimal(10)) * step_ms div {DAY_MS} + 1"
    ).alias("lookback_days")


def _build_feature_map() -> Column:
    window_features = map_from_arrays(
        transform("values", lambda _, index: indicator_name_at(index)), "values"
    )
    fixed_names = [name for feature in _FIXED_FEATURES for name in feature.outputs]
    return map_concat(
        window_features, map_from_arrays(lit(fixed_names), array(*fixed_names))
    )
