"""Loading the shop's raw tables.

Every table is one Parquet dataset named after it under a base folder.  The
declared schemas serve stream reads, which may not infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "provinces", "shoppers", "products", "order_log", "payments", "behavior_log",
    "change_log", "fund_transfers", "follows", "reviews", "access_requests", "logins", "run_events",
    "documents", "embeddings", "benchmark", "wallet_transfers", "coupon_log",
)

SCHEMAS: dict[str, str] = {
    "order_log": (
        "order_id BIGINT, user_id BIGINT, product_id BIGINT, province_id INT, order_status STRING, "
        "quantity INT, total_amount DECIMAL(16,2), discount_amount DECIMAL(10,2), pay_amount DECIMAL(16,2), "
        "pay_type STRING, channel STRING, source STRING, create_time TIMESTAMP, update_time TIMESTAMP, dt STRING"
    ),
    "payments": (
        "payment_id BIGINT, order_id BIGINT, user_id BIGINT, pay_amount DECIMAL(16,2), pay_type STRING, "
        "pay_time TIMESTAMP, status STRING, pay_city STRING, client_ip STRING"
    ),
    "behavior_log": (
        "event_time TIMESTAMP, server_time TIMESTAMP, user_id BIGINT, event_type STRING, page_id STRING, "
        "item_id BIGINT, category_id INT, channel STRING, device_type STRING, device_id STRING, ip STRING, "
        "city STRING, session_id STRING, duration_ms INT, referrer STRING, props STRING"
    ),
    "coupon_log": "msg_no BIGINT, msg_value STRING, msg_time TIMESTAMP",
    "change_log": (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, msg_key STRING, msg_value STRING, "
        "msg_time TIMESTAMP"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Incremental read of a folder of Parquet files with the table's declared
    schema; new files are picked up as they land.  ``file_glob`` limits the
    files read (for example ``"behavior_log*.parquet"``)."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder)


def stream_stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Incremental read of the table that ``read_table`` reads, be it one file or a folder of files."""
    # A stream only takes a single file by a pattern; this one matches the plain name.
    return stream_table(spark, f"{base_dir.rstrip('/')}/{{{name}.parquet}}", name)


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, base).order_log``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
