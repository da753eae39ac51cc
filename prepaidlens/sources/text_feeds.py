"""Headerless delimited text feeds, as the billing and network systems drop them.

Lines are split without quote handling. A row needs every selected field
(``max(position) + 1`` fields); longer rows are fine. Fields are picked by
0-based position per circle layout, so the same job reads either circle.
"""

from __future__ import annotations

import re

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepaidlens.sources.tables import SCHEMAS

# Field positions per feed and circle: column name -> 0-based position.
LAYOUTS = {
    "recharges": {"KL": {"msisdn": 0, "event_time": 1, "amount": 2},
                  "MP": {"msisdn": 0, "event_time": 2, "amount": 3}},
    "subscribers": {"KL": {"msisdn": 0, "net_arpu": 1, "aon": 2},
                    "MP": {"msisdn": 0, "net_arpu": 1, "aon": 2}},
    "voice": {"KL": {"msisdn": 0, "call_date": 1, "local_og": 13, "std_og": 3, "onnet_og": 5,
                     "isd_og": 9, "total_og": 6, "sms": 2},
              "MP": {"msisdn": 0, "call_date": 1, "local_og": 23, "std_og": 4, "onnet_og": 3,
                     "isd_og": 19, "total_og": 13, "sms": 2}},
    "data_usage": {"KL": {"msisdn": 0, "usage_date": 1, "volume": 2},
                   "MP": {"msisdn": 0, "usage_date": 2, "volume": 3}},
    "decrements": {"MP": {"msisdn": 0, "decrement_date": 1, "decrement": 2}},
    "profiles": {"MP": {"msisdn": 2, "plan_code": 3, "handset_class": 4, "value_band": 8}},
    "arpu_feed": {"KL": {"msisdn": 0, "gross_arpu": 1, "net_arpu": 2, "aon": 3}},
}

# The table that holds the same feed, for those with more than one circle or reader.
TABLES = {"recharge_events": "recharges", "subscriber_master": "subscribers", "voice_usage": "voice",
          "data_usage": "data_usage", "balance_decrements": "decrements", "profile_snapshots": "profiles",
          "arpu_monthly": "arpu_feed"}

KPI_FILE_SCHEMA = ("msisdn string, rchg_p string, local_og double, std_og double, onnet_og double, "
                   "isd_og double, total_og double, sms double, data double, non_bonus_rchg_amt double, "
                   "bonus_rchg_amt double, n_bonus_rchg_cnt double, bonus_rchg_cnt double, "
                   "net_arpu double, aon double")


def scan_text(spark: SparkSession, glob: str) -> DataFrame:
    """All files under a glob as lines (one ``value`` column)."""
    return spark.read.text(glob)


def parse_feed(lines: DataFrame, delimiter: str, columns: dict, keep_invalid: bool = False) -> DataFrame:
    """Splits lines on a literal delimiter and picks fields by position.

    Rows with too few fields are dropped, or kept with ``is_valid = false``
    when ``keep_invalid``. Fields stay text; see ``cast_fields``.
    """
    fields = F.split(F.col("value"), re.escape(delimiter), -1)
    need = max(columns.values()) + 1
    parsed = lines.select(fields.alias("_f")).select(
        *[F.get(F.col("_f"), pos).alias(name) for name, pos in columns.items()],
        (F.size("_f") >= need).alias("is_valid"))
    return parsed if keep_invalid else parsed.where("is_valid").drop("is_valid")


def parse_pipe_feed(lines: DataFrame, columns: dict, keep_invalid: bool = False) -> DataFrame:
    return parse_feed(lines, "|", columns, keep_invalid)


def cast_fields(df: DataFrame, types: dict) -> DataFrame:
    """Casts text fields; an unreadable value becomes NULL instead of failing."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def read_feed(spark: SparkSession, glob: str, feed: str, circle: str, delimiter: str = ",",
              keep_invalid: bool = False) -> DataFrame:
    """One circle's text feed with named columns and the circle attached."""
    parsed = parse_feed(scan_text(spark, glob), delimiter, LAYOUTS[feed][circle], keep_invalid)
    return parsed.withColumn("circle", F.lit(circle))


def as_table(fields: DataFrame, table: str) -> DataFrame:
    """Text fields with the columns of the feed's raw table, so that both are ingested alike.

    A blank field is null, and so are unreadable numbers and columns that the
    text lacks. A recharge line has no id of its own and gets one.
    """
    columns = []
    for column in StructType.fromDDL(SCHEMAS[table]):
        if column.name in fields.columns:
            value = F.nullif(F.col(column.name).cast("string"), F.lit("")).try_cast(column.dataType)
        elif column.name == "txn_id":
            value = F.monotonically_increasing_id()
        else:
            value = F.lit(None).cast(column.dataType)
        columns.append(value.alias(column.name))
    return fields.select(*columns)


def read_circles(spark: SparkSession, feeds_dir: str, table: str, delimiter: str = ",") -> DataFrame:
    """All circles' lines of one feed, from ``<feeds_dir>/<table>/<circle>``, as its raw table."""
    feed = TABLES[table]
    parts = [read_feed(spark, f"{feeds_dir}/{table}/{circle}", feed, circle, delimiter) for circle in LAYOUTS[feed]]
    return reduce(DataFrame.unionByName, [as_table(part, table) for part in parts])


def read_periods(spark: SparkSession, feeds_dir: str, table: str, circle: str, period: str,
                 delimiter: str = "|") -> DataFrame:
    """One circle's lines of a periodic feed as its raw table.

    The feed has one folder ``<period>=<date>`` per period, so a filter on the
    period reads only the folders it needs.
    """
    lines = scan_text(spark, f"{feeds_dir}/{table}")
    fields = F.split(F.col("value"), re.escape(delimiter), -1)
    layout = LAYOUTS[TABLES[table]][circle]
    whole = lines.where(F.size(fields) > max(layout.values()))
    return as_table(whole.select(F.col(period), *[F.get(fields, at).alias(name) for name, at in layout.items()]), table)


def scan_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless 15-column KPI file; counts written as ``3.0`` are read as
    doubles and cast back to whole numbers."""
    df = spark.read.schema(KPI_FILE_SCHEMA).option("header", "false").csv(path)
    counts = {"non_bonus_rchg_amt", "bonus_rchg_amt", "n_bonus_rchg_cnt", "bonus_rchg_cnt"}
    return df.select(*[F.col(c).cast("bigint").alias(c) if c in counts
                       else F.col(c).cast("int").alias(c) if c == "aon" else F.col(c)
                       for c in df.columns])


def scan_baskets(spark: SparkSession, glob: str) -> DataFrame:
    """One comma-separated transaction per line, as ``items`` (distinct), with
    the columns that partition the files. An empty line is an empty basket."""
    lines = scan_text(spark, glob)
    items = F.array_distinct(F.filter(F.split(F.col("value"), ","), lambda item: item != ""))
    return lines.select(items.alias("items"), *[c for c in lines.columns if c != "value"])
