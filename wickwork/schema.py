"""Schema definitions for the candle record and the collector's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def create_null_row_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a single-row DataFrame in which every column is null."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return create_null_row_df(spark, schema).limit(0)


# The twelve fields of a candle, in the order in which the exchange sends them. Times are epoch milliseconds.
CANDLE_TYPES: dict[str, DataType] = {
    "open_time": LONG,
    "open": DOUBLE,
    "high": DOUBLE,
    "low": DOUBLE,
    "close": DOUBLE,
    "volume": DOUBLE,
    "close_time": LONG,
    "quote_volume": DOUBLE,
    "num_trades": LONG,
    "taker_buy_base": DOUBLE,
    "taker_buy_quote": DOUBLE,
    "ignore": LONG,
}
CANDLE_FIELDS = tuple(CANDLE_TYPES)

CANDLE_KEY = ["symbol", "open_time"]
SYMBOL_DAY = ["symbol", "day"]

FILE_TYPES = ("parquet", "csv")

CANDLES_SCHEMA = make_schema(
    write_seq=LONG, symbol=STRING, file_day=DATE, **CANDLE_TYPES
)

FEEDS_SCHEMA = make_schema(
    symbol=STRING,
    bar_interval=STRING,
    file_type=STRING,
    tz=STRING,
    start_day=DATE,
    end_day=DATE,
    min_bytes=LONG,
    ma_windows=ArrayType(IntegerType()),
    momentum_windows=ArrayType(IntegerType()),
)

HISTORY_PAGES_SCHEMA = make_schema(
    fetch_id=LONG,
    symbol=STRING,
    bar_interval=STRING,
    start_time=LONG,
    end_time=LONG,
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=STRING,
)

LIVE_MESSAGES_SCHEMA = make_schema(
    msg_seq=LONG, symbol=STRING, received_at=TimestampType(), payload=STRING
)

STORED_FILES_SCHEMA = make_schema(
    file_path=STRING, size_bytes=LONG, modified_at=TimestampType()
)
