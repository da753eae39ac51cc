"""Writers for the job outputs.

All writers overwrite their target, so rerunning a job on the same input
leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """A Parquet table, optionally partitioned (e.g. by circle and month)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_table(path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns of ``like``; no rows need no files."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def write_delimited(df: DataFrame, path: str, columns: list[str] | None = None,
                    partition_by: list[str] | None = None, sep: str = ",") -> str:
    """Headerless delimited part files with the columns in the given order."""
    cols = list(columns or df.columns)
    out = df.select(*(partition_by or []), *cols)
    w = (out.write.mode("overwrite").option("header", "false").option("sep", sep)
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def write_lines(df: DataFrame, path: str, line_col: str,
                partition_by: list[str] | None = None) -> str:
    """One text line per row (e.g. baskets without subscriber keys)."""
    out = df.select(*(partition_by or []), F.col(line_col).alias("value"))
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
    return path


def write_report(df: DataFrame, path: str, order: list) -> str:
    """One ordered CSV file with a header.

    Only for aggregated reports (a few hundred rows): the sort is global and
    the single output file is written by one task.
    """
    (df.orderBy(*order).coalesce(1)
       .write.mode("overwrite").option("header", "true").csv(path))
    return path


def write_by_group(df: DataFrame, path: str, group_col: str) -> str:
    """One CSV folder (with header) per value of ``group_col``."""
    (df.write.mode("overwrite").option("header", "true").partitionBy(group_col).csv(path))
    return path
