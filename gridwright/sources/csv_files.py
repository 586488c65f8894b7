"""CSV files that give back every text as it was.

Texts keep blanks, quotes, backslashes and line breaks, and an empty text is told apart from NULL.
Lines that do not fit the schema are kept beside the good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Stands for an empty text while a file is read; a character that is set aside never to be one.
EMPTY = "\uffff"
#: A quoted text may hold line breaks, so a file is read by one task and is kept small.
MOST_ROWS = 1_000_000
FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, rows_per_file: int = MOST_ROWS) -> None:
    """Write df as CSV files with a header, replacing what an earlier call wrote to path."""
    df.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, broken: str | None = None) -> DataFrame:
    """Rows of the CSV files under path, with the types of schema.

    broken names a column for lines that do not fit the schema: it holds the whole line, and is
    NULL for good ones. Without it such lines fail the read.
    """
    reader = spark.read.options(**FORMAT, multiLine=True, emptyValue=EMPTY)
    if broken:
        rows = reader.schema(StructType([*schema.fields, StructField(broken, StringType())])).option("columnNameOfCorruptRecord", broken)
    else:
        rows = reader.schema(schema).option("mode", "FAILFAST")
    texts = {f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)) for f in schema.fields if f.dataType == StringType()}
    return rows.csv(path).withColumns(texts)
