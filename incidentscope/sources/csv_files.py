"""Comma-separated files of the cleaned incident table.

The writer produces a folder of UTF-8 part files with a header row that
reads back to exactly the rows written: nulls are unquoted empty fields,
empty text is a quoted empty field, inner quotes are doubled, outer spaces
are kept, dates are ``yyyy-MM-dd`` and timestamps keep microseconds.

The reader binds columns by header name (Spark's CSV schema binds by
position, so every column is read as text and cast by name), drops unnamed
columns such as a saved row counter, and accepts ``True``/``False`` in any
case for booleans.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
}

CLEAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("armed", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("flee", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("is_geocoding_exact", T.BooleanType()),
    T.StructField("threat_level", T.StringType()),
    T.StructField("body_camera", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("race_full", T.StringType()),
    T.StructField("state_full", T.StringType()),
    T.StructField("gender_binary", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])


# On read, the parser reports an unquoted empty field as the null marker and a quoted empty
# field ("") as empty text, but Spark then also nulls any value equal to ``nullValue``. A
# marker that never occurs in text keeps the two apart.
READ_NULL_MARKER = "\u0000"
# Text may hold line breaks, so a file is read by one task; this bounds its size.
MAX_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header into ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_ROWS).csv(path)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.BooleanType):
        lowered = F.lower(F.trim(text))
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    if isinstance(data_type, T.DateType):
        return F.try_to_date(F.trim(text), "yyyy-MM-dd")
    if isinstance(data_type, T.StringType):
        return text
    return F.trim(text).try_cast(data_type)


def _files_by_header(spark: SparkSession, path: str, encoding: str) -> list[list[str]]:
    """The files below ``path``, those with the same header line together."""
    lines = spark.read.option("encoding", encoding).text(path).where("_metadata.file_block_start = 0")
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    headers = lines.groupBy("file").agg(F.min(F.struct("at", "value")).alias("first"))
    # Paths come percent-encoded, but are read as they are.
    return [[unquote(f) for f in r.files] for r in headers.groupBy("first.value").agg(F.collect_list("file").alias("files")).collect()]


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
                     null_tokens: tuple[str, ...] = (), keep_unknown: bool = False,
                     multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, binding ``schema``'s columns by header name.

    Columns absent from the files are null; unnamed columns are dropped, and
    unknown named columns too unless ``keep_unknown``. Fields equal to one of
    ``null_tokens`` (after trimming, for non-text columns) are null. Quoted text may hold line
    breaks unless ``multi_line`` is false; then a quote left open ends with its line.
    """
    layouts = _files_by_header(spark, path, encoding) or [[path]]
    parts = [_read_layout(spark, files, schema, encoding, null_tokens, keep_unknown, multi_line) for files in layouts]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_layout(spark: SparkSession, files: list[str], schema: T.StructType, encoding: str,
                 null_tokens: tuple[str, ...], keep_unknown: bool, multi_line: bool) -> DataFrame:
    """Files of one header as rows of ``schema``."""
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("nullValue", READ_NULL_MARKER)
        .option("multiLine", multi_line)
        .csv(files)
    )
    present = set(raw.columns)
    known = {f.name for f in schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            if null_tokens:
                probe = text if isinstance(field.dataType, T.StringType) else F.trim(text)
                text = F.when(~probe.isin(list(null_tokens)), text)
            cols.append(_typed(text, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_unknown:
        cols += [F.col(f"`{c}`") for c in raw.columns if c not in known and not c.startswith("_c")]
    return raw.select(*cols)


# Field texts a delivered incident file uses for a missing value.
RAW_NULL_TOKENS = ("", "NA", "N/A", "NULL", "nan")

RAW_SCHEMA = T.StructType(
    [f for f in CLEAN_SCHEMA.fields if f.name not in ("race_full", "state_full", "gender_binary", "year", "month", "day")]
)
RAW_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType()) if f.name == "date" else f for f in RAW_SCHEMA.fields
])


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered incident CSV files (Latin-1, header, standard quoting) as typed raw rows.

    Columns bind by header name in any order; extra named columns pass
    through as text, an unnamed row-counter column is dropped, and the usual
    missing-value tokens read as null. Every line is one record, so an unclosed quote spoils
    its own line only.
    """
    return read_csv_by_name(spark, path, RAW_SCHEMA, encoding="ISO-8859-1",
                            null_tokens=RAW_NULL_TOKENS, keep_unknown=True, multi_line=False)


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """The cleaned incident table saved as CSV, as typed rows in the cleaned table's layout."""
    return read_csv_by_name(spark, path, schema)
