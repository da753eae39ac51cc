"""Reading the landed feeds.

Each feed is one Parquet table (or a folder of Parquet files) named after the
feed inside a tables folder. Schemas are fixed, so a scan never infers types
and projections prune columns at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "subscriber_master": "msisdn string, circle string, net_arpu double, aon int",
    "recharge_events": ("txn_id bigint, msisdn string, circle string, event_time string, "
                        "amount string, channel string, received_at timestamp"),
    "voice_usage": ("msisdn string, circle string, call_date string, local_og double, "
                    "std_og double, onnet_og double, isd_og double, total_og double, "
                    "sms double, received_at timestamp"),
    "data_usage": "msisdn string, circle string, usage_date string, volume double, received_at timestamp",
    "balance_decrements": ("msisdn string, circle string, decrement_date string, "
                           "decrement double, received_at timestamp"),
    "profile_snapshots": ("snapshot_date date, msisdn string, plan_code string, "
                          "handset_class string, value_band string, plan_name string"),
    "arpu_monthly": "msisdn string, bill_month date, gross_arpu double, net_arpu double, aon int",
    "standard_amounts": "preset string, circle string, amount bigint",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed as a DataFrame with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Feeds:
    """Lazy access to every feed of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
