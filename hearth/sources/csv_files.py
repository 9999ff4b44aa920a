"""CSV files that read back without loss, with columns matched by header name.

A missing value is an empty field and empty text is ``""``. Quotes inside text are doubled, and
everything else in it stands as it is: line breaks, backslashes, spaces at the ends. Timestamps
are written in UTC with their microseconds.
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": True, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"',
          "encoding": "UTF-8", "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: A file with line breaks inside quotes is read by one task, so files are kept to this many rows.
FILE_ROWS = 500_000
FOLDER = "part_of"
BELOW = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


def write_csv(df: DataFrame, path: str, apart_by: str) -> str:
    """Write ``df`` as headed CSV files, each with rows of one value of ``apart_by``.

    The header names all columns, ``apart_by`` too. Large values are split over several tasks
    and small ones aren't scattered over many files. The folder must be new.
    """
    rows = df.withColumn(FOLDER, F.col(apart_by)).hint("rebalance", FOLDER)
    (rows.write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=FILE_ROWS)
     .partitionBy(FOLDER).csv(path))
    return path


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the column names in their first lines."""
    lines = (spark.read.options(**BELOW, lineSep="\n").text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
             .groupBy("file").agg(F.min_by("value", "line").alias("header")))
    found = defaultdict(list)
    for file, header in lines.collect():
        found[tuple(next(csv.reader([header])))].append(unquote(file))
    return found


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All CSV files below ``path`` as one table with the columns and types of ``schema``.

    Files may order their columns differently or have more of them. A column that a file lacks
    is NULL there. A value that its type can't hold is an error, not a NULL.
    """
    types = {f.name: f.dataType for f in schema}
    out, headers = spark.createDataFrame([], schema), _headers(spark, path)
    for names, files in headers.items():
        own = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
        # No text equals a fresh name, so only empty fields without quotes are missing values.
        rows = spark.read.options(**FORMAT, **BELOW, multiLine=True, mode="FAILFAST", enforceSchema=False,
                                  nullValue=uuid.uuid4().hex, emptyValue="").schema(own).csv(
            files if len(headers) > 1 else path)
        out = out.unionByName(rows.select(*[F.col(f"`{f.name}`") if f.name in names else
                                            F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    return out
