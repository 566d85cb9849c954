"""Delivered incident CSV files, stored line by line, parsed into typed rows.

Input: ``(file_name, line_no, line)`` with each line's Latin-1 bytes; line 1
of a file is its header. Parsing is done with built-in expressions, so it
stays in the JVM and in whole-stage code generation:

* a line is one CSV record when it matches the RFC 4180 record pattern
  (fields separated by commas; a field is either unquoted text without
  commas or quotes, or quoted text with doubled inner quotes);
* fields are extracted with ``regexp_extract_all`` and unquoted;
* each file's header is attached by a join on ``file_name`` (broadcast while
  the number of files is under a bound, a shuffle join beyond it), and
  known columns are bound by header name with ``array_position``.

Every data line ends up either parsed or quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# One field: quoted (inner quotes doubled) or unquoted without commas and quotes.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A whole record, written with a leading comma so every field follows one.
_RECORD = rf"^(?:,{_FIELD})++$"
_FIELD_AFTER_COMMA = rf",({_FIELD})"

# Typed columns of an incident record; every other known column is text.
LONG_COLUMNS = ["id"]
DOUBLE_COLUMNS = ["age", "longitude", "latitude"]
BOOLEAN_COLUMNS = ["is_geocoding_exact", "body_camera"]
TEXT_COLUMNS = ["name", "date", "armed", "gender", "race", "city", "state", "flee", "threat_level"]
INCIDENT_COLUMNS = [
    "id", "name", "date", "armed", "age", "gender", "race", "city", "state", "flee",
    "longitude", "latitude", "is_geocoding_exact", "threat_level", "body_camera",
]
# Field texts read as missing values.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "nan"]

MAX_BROADCAST_FILES = 200_000

QUARANTINE_REASONS = ["empty", "no_header", "malformed", "bad_value"]


def split_record(text: Column) -> Column:
    """Fields of one CSV record, unquoted; null when the text is not exactly one record."""
    prefixed = F.concat(F.lit(","), text)
    raw_fields = F.regexp_extract_all(prefixed, F.lit(_FIELD_AFTER_COMMA), 1)
    unquoted = F.transform(
        raw_fields,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(_RECORD), unquoted)


def _null_token(value: Column) -> Column:
    return F.when(~value.isin(NULL_TOKENS), value)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _typed_columns():
    """(typed value, conversion failed) for each known column, from ``header`` and ``fields``."""
    out = {}
    for name in INCIDENT_COLUMNS:
        raw = _field(name)
        if name in TEXT_COLUMNS:
            out[name] = (_null_token(raw), F.lit(False))
            continue
        value = _null_token(F.trim(raw))
        if name in LONG_COLUMNS:
            typed = value.try_cast("bigint")
        elif name in DOUBLE_COLUMNS:
            typed = value.try_cast("double")
        else:
            lowered = F.lower(value)
            typed = F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
        out[name] = (typed, value.isNotNull() & typed.isNull())
    return out


def _extra(known: list[str]) -> Column:
    """Unknown, named header columns mapped to their field values (first occurrence of a name)."""
    entries = F.transform(
        F.col("header"),
        lambda h, i: F.struct(h.alias("key"), _null_token(F.get(F.col("fields"), i)).alias("value"), i.alias("i")),
    )
    kept = F.filter(
        entries,
        lambda e: (e["key"] != F.lit(""))
        & ~e["key"].isin(known)
        & (F.array_position(F.col("header"), e["key"]) == e["i"] + 1),
    )
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"])))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header field names (trimmed) and whether one column is unnamed."""
    return parse_headers(lines.where(F.col("line_no") == 1))


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """``file_headers`` from the first line of each file."""
    header = F.transform(split_record(F.decode("line", "ISO-8859-1")), lambda h: F.trim(h))
    return first_lines.select(
        "file_name",
        header.alias("header"),
    ).select(
        "file_name", "header",
        F.lit(True).alias("has_header_line"),
        F.exists(F.coalesce("header", F.array().cast("array<string>")), lambda h: h == F.lit("")).alias("has_index"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line_no > 1) with its parsed columns and ``reason`` (null when it parses)."""
    return classify_data(lines.where(F.col("line_no") > 1), file_headers(lines))


def classify_data(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines (``file_name``, ``line_no``, ``line``) parsed by the ``headers`` of their files."""
    if headers.count() <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    text = F.decode("line", "ISO-8859-1")
    data = data.select(
        "file_name", "line_no", text.alias("text"), F.length("line").alias("n_bytes"),
        split_record(text).alias("fields"),
    )
    joined = data.join(headers, on="file_name", how="left")
    typed = _typed_columns()
    bad_value = F.lit(False)
    for _, failed in typed.values():
        bad_value = bad_value | failed
    has_header = F.col("has_header_line").isNotNull()
    well_formed = (
        F.col("header").isNotNull()
        & F.col("fields").isNotNull()
        & (F.size("fields") == F.size("header"))
    )
    reason = (
        F.when(F.col("n_bytes") == 0, F.lit("empty"))
        .when(~has_header, F.lit("no_header"))
        .when(~well_formed, F.lit("malformed"))
        .when(bad_value, F.lit("bad_value"))
    )
    return joined.select(
        "file_name", "line_no", "text",
        *[value.alias(name) for name, (value, _) in typed.items()],
        _extra(INCIDENT_COLUMNS).alias("extra"),
        reason.alias("reason"),
    )


def ingest_raw_csv(lines: DataFrame) -> DataFrame:
    """Parsed incident rows of the delivered files, keyed by (file_name, line_no)."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", *INCIDENT_COLUMNS, "extra"
    )


def quarantine_bad_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not become rows: (file_name, line_no, reason, text as Latin-1)."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "text"
    )


def csv_file_report(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per file: header width, data lines, parsed rows, quarantined lines and whether it has an index column.

    ``classified`` may be a stored result of ``classify_lines`` to avoid parsing again.
    """
    classified = classify_lines(lines) if classified is None else classified
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("parsed_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    return (
        lines.select("file_name").distinct()
        .join(file_headers(lines), on="file_name", how="left")
        .join(per_file, on="file_name", how="left")
        .select(
            "file_name",
            F.size("header").cast("int").alias("header_fields"),
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("parsed_rows", F.lit(0)).cast("bigint").alias("parsed_rows"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
            F.coalesce("has_index", F.lit(False)).alias("has_index"),
        )
    )
