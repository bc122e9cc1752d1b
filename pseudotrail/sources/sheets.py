"""Delimited sheets with a header, as clinical and annotation tables are exchanged.

Records may hold line breaks, delimiters and quotes. Empty text is written as ``""`` and null as nothing,
so both come back as they were; edge spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_EMPTY = "\u0000"


def write_sheet(table: DataFrame, path: str, sep: str = "\t") -> None:
    table.write.mode("overwrite").options(**OPTIONS).option("sep", sep).csv(path)


def read_sheet(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read a sheet with its declared schema; a field that does not fit its type stops the job."""
    # Spark takes a quoted empty field for null unless it is given another text to show for it.
    options = OPTIONS | {"emptyValue": _EMPTY, "multiLine": True, "mode": "FAILFAST", "enforceSchema": False, "maxCharsPerColumn": -1}
    table = spark.read.schema(schema).options(**options).option("sep", sep).csv(path)
    return table.select(*(
        F.when(F.col(field.name) == _EMPTY, "").otherwise(F.col(field.name)).alias(field.name)
        if isinstance(field.dataType, T.StringType) else field.name for field in schema.fields))
