"""Headered CSV corpora that keep texts whole.

Texts with newlines, tabs, quotes and surrounding blanks survive a round
trip: fields that need it are quoted, embedded quotes are doubled, blanks
are kept, records may span lines when read back, and a null (an unquoted
empty field) stays distinct from an empty text (``""``).  Writing is distributed (one file
per task, each with its header); reading uses the header and, when asked,
type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files under ``path``."""
    df.write.options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, infer_schema: bool = True, **options: str) -> DataFrame:
    """Read headered CSV files written by :func:`write_csv` (or any RFC 4180 CSV).

    An unquoted empty field is null and a quoted empty field ``""`` is the
    empty string, so both survive the round trip.
    """
    reader = (spark.read.options(**_COMMON).option("inferSchema", str(infer_schema).lower())
              .option("nullValue", "\u0000").option("emptyValue", ""))
    return reader.options(**options).csv(path)


def load_csv(spark: SparkSession, path: str, schema: StructType, clean: str, quarantine: str) -> None:
    """Load headered CSV files with fixed column types, setting damaged records aside.

    Columns are matched by the header, in any order and case.  Good records go to the Parquet
    table ``clean``; empty fields, quoted or not, are null.  The others go to ``quarantine`` with
    the fields that could be read, ``error`` and the ``record`` as delivered.  The error is
    ``fields`` for a wrong number of fields, else ``type`` for a field that doesn't fit its type.
    """
    known = {field.name.lower(): field for field in schema}
    header = spark.read.options(**_COMMON).csv(path).columns
    fields = [known[name.lower()] for name in header]
    read = (spark.read.options(**_COMMON).option("enforceSchema", "false").option("columnNameOfCorruptRecord", "record")
            .schema(StructType([*fields, StructField("record", StringType())])).csv(path))
    read.where(F.col("record").isNull()).select(*schema.names).write.parquet(clean)
    # Any text fits a string, so only a wrong number of fields can still be an error.
    as_text = StructType([StructField(f"_{i}", StringType()) for i in range(len(fields))] + [StructField("damage", StringType())])
    again = F.from_csv("record", as_text.simpleString()[len("struct<"):-1].replace(":", " "),
                       {**_COMMON, "header": "false", "columnNameOfCorruptRecord": "damage"})
    error = F.when(again["damage"].isNull(), "type").otherwise("fields")
    read.where(F.col("record").isNotNull()).select(*schema.names, error.alias("error"), "record").write.parquet(quarantine)
