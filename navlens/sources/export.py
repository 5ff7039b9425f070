"""Writers for result tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each named table as its own Parquet dataset, replacing an earlier one.

    Returns the path written for each name.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


# Keep text as it is: empty text apart from null, spaces at either end, quotes and line breaks.
_EXACT_TEXT = {"header": True, "encoding": "UTF-8", "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "escape": '"', "multiLine": True, "lineSep": "\n"}


def write_csv_table(df: DataFrame, path: str) -> str:
    """Write a small result as UTF-8 CSV with a header row (one part file).

    Null is written as ``\\N``; text that begins with a backslash gets one more, so no text is taken for null.
    """
    marked = [F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
              if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema]
    df.select(*marked).coalesce(1).write.mode("overwrite").options(**_EXACT_TEXT).csv(path)
    return path


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that ``write_csv_table`` wrote; every column is text, exactly as it was."""
    raw = spark.read.options(**_EXACT_TEXT).csv(path)
    return raw.select(*[F.when(F.col(c).startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)).alias(c) for c in raw.columns])
