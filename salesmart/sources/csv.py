"""CSV in the desktop report tools' dialect.

UTF-8 with a byte-order mark, a header line, commas, CRLF line ends, fields
holding a comma, quote or line break enclosed in double quotes with inner
quotes doubled, and empty fields for nulls. Each part file carries its own
header, so each file opens correctly on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "﻿"
_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": _TIMESTAMP,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Replace ``path`` with a folder of CSV part files in the report dialect.

    The byte-order mark is written as the first character of the header
    line: Spark's writer has no BOM option, so it is prefixed to the first
    column name.
    """
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first) if bom else df
    (out.write.mode("overwrite").options(**_COMMON)
     .option("lineSep", "\r\n").option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV in the report dialect with a declared schema; malformed rows and other headers fail the job.

    Quoted fields may span lines, so the reader parses whole files
    (``multiLine``); the byte-order mark is dropped from the first header.
    An unquoted empty field is null and a quoted empty field ``""`` is empty
    text: the null marker is set to a character that cannot occur in the
    text, so only truly empty fields become null.
    """
    return (spark.read.options(**_COMMON)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("enforceSchema", "false")
            .schema(schema).csv(path))
