"""Writers for the job outputs.

Jobs write each output into a folder of their own; the caller chooses the
save mode. The default refuses to write over an existing folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: How a headed CSV is written and read so that nothing is lost: blanks stay, quotes are doubled, and fields may hold line breaks.
_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
#: Files with line breaks in fields can't be split on reading, so each holds a bounded number of rows.
CSV_ROWS = 2_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed UTF-8 CSV files that ``read_csv`` reads back without loss.

    A null is an empty field and an empty text a pair of quotes, as spreadsheets and databases
    have it."""
    df.write.mode(mode).options(**_CSV, emptyValue='""', nullValue="", maxRecordsPerFile=CSV_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headed CSV files with the declared types; a value that isn't of its type ends the job."""
    # The reader takes the text of nullValue for null wherever it stands, so it gets one that no field holds.
    unused = uuid.uuid4().hex
    return spark.read.schema(schema).options(**_CSV, multiLine=True, mode="FAILFAST", nullValue=unused, emptyValue="").csv(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Parquet table split into one folder per value of ``partition_by``.

    Readers that filter on those columns then list only their folders."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
