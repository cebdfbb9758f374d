"""Lossless reading and writing of CSV dumps in the common database export dialect.

Fields are quoted as in RFC 4180. An unquoted empty field is null and ``""`` is the empty string, so no
null sentinel is needed. Quoted line breaks make the files non-splittable: each file is read by a single
task, so a large dump should consist of many files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MALFORMED_RECORD = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With this option's default value, the parser drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dump(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_dump(
    spark: SparkSession, path: str, schema: str, line_end: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema. The read fails if a file's header does not match the schema.

    The raw text of an unparseable record goes to an extra ``malformed_record`` column, because raising an
    error would leak its values into the logs. ``line_end`` is the record separator, e.g. CRLF for a Windows dump.
    """
    read_schema = StructType.fromDDL(schema).add(MALFORMED_RECORD, "string")
    # The parser returns ``nullValue`` for an unquoted empty field, and Spark treats any field equal to
    # ``nullValue`` as null. A random sentinel ensures that only unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False
    )
    return reader.csv(
        path, schema=read_schema, columnNameOfCorruptRecord=MALFORMED_RECORD
    )
