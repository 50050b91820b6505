"""Read and write CSV files with a header row, in UTF-8 or a legacy Windows code page.

Quotes are escaped by doubling, backslashes are literal, whitespace is not trimmed, and empty
fields are null.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    decode,
    expr,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tallyhouse.functions import named, quoted
from tallyhouse.schemas import TEXT, to_ddl
from tallyhouse.session import create_summary_df
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import new_scratch_path

CYRILLIC = "windows-1251"
WESTERN = "windows-1252"

# Corrupt record column: holds the raw text of records that do not match the schema.
MALFORMED = "malformed_record"

# Maps each byte to the code point with the same value, so decoding is lossless.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"


QUOTE_COUNT_EXPR = """octet_length(value) - octet_length(replace(value, '"', ''))"""
HAS_OPEN_QUOTE = f"({QUOTE_COUNT_EXPR}) % 2 = 1"


class FileLayout(NamedTuple):
    """The detected encoding and quoting of a file, which determine how it is parsed.

    `line_end` is the header's line terminator. It is set only if a line has an unclosed quote.
    """

    is_utf8: bool
    line_end: str | None = None
    closes_quotes: bool = True


def decode_high_bytes(code_page: str) -> str:
    """Decode bytes 128-255 in a single-byte code page, mapping unassigned bytes to `chr(byte)`."""
    return "".join(
        bytes([byte]).decode(code_page, "ignore") or chr(byte)
        for byte in range(128, 256)
    )


def _escape_glob(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _read_first_lines(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """Return the first line of each file, including its line terminator."""
    line_order = (
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL)"
    )
    first_line = r"regexp_extract(make_valid_utf8(min_by(value, place)) || '\n', '[^\r\n]*\r?\n?', 0)"
    lines_df = spark.read.text(files, lineSep="\n")
    lines_df = lines_df.select("_metadata.file_path", "value", *named(place=line_order))
    rows = lines_df.groupBy("file_path").agg(expr(first_line)).collect()
    return {_escape_glob(uri): line for uri, line in rows}


def group_files_by_layout(
    spark: SparkSession, path: str | list[str]
) -> dict[FileLayout, list[str]]:
    """Group the non-empty files under `path` by layout, using one distributed scan of their lines.

    Spark silently replaces invalid UTF-8 and merges the lines after an unclosed quote into one
    field, so both cases must be detected before parsing.
    """
    stats_df = (
        spark.read.text(path)
        .selectExpr("_metadata.file_path", "value")
        .groupBy("file_path")
        .agg(
            *named(
                is_utf8="every(is_valid_utf8(value))",
                open=f"count_if({HAS_OPEN_QUOTE})",
            )
        )
    )
    file_stats = [
        (_escape_glob(uri), *stats) for uri, *stats in sorted(stats_df.collect())
    ]
    open_quote_files = [file for file, _, open_quotes in file_stats if open_quotes]
    headers = _read_first_lines(spark, open_quote_files) if open_quote_files else {}
    files_by_layout = defaultdict(list)
    for file, is_utf8, open_quotes in file_stats:
        line_end = re.search("\r\n|\r|\n", headers[file])[0] if open_quotes else None
        files_by_layout[FileLayout(is_utf8, line_end, open_quotes % 2 == 0)].append(
            file
        )
    return files_by_layout


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Mapping[str, str] | None = None,
    *,
    separator: str = ",",
    fallback: str = CYRILLIC,
    keep_malformed: bool = False,
    spans_lines: bool = True,
    base_path: str | None = None,
) -> DataFrame:
    """Read CSV files or directories, decoding each file as UTF-8 if valid, else as `fallback`.

    Every header must match `columns` in order, ignoring case. Without `columns`, names come from
    the header and all values are strings. A malformed record fails the read unless
    `keep_malformed` is set, which stores its raw text in an extra column. Partition columns are
    discovered from `column=value` directories under `base_path`.

    If `spans_lines` is set, each file with multiline quoted fields is parsed by a single task, and
    an unclosed quote fails the read. Otherwise each line is a record and all files are splittable.
    """
    if keep_malformed and columns is None:
        raise ValueError("malformed records can only be kept under declared columns")
    schema = {**columns, MALFORMED: TEXT} if keep_malformed else columns
    partition_options = {"basePath": base_path} if base_path else {}
    dialect = {"sep": separator, "escape": '"', "columnNameOfCorruptRecord": MALFORMED}

    def read_files(layout: FileLayout, files: list[str]) -> DataFrame:
        reader = spark.read.options(**partition_options)
        encoding = "UTF-8" if layout.is_utf8 else BYTE_PRESERVING_ENCODING
        if layout.line_end and not spans_lines and keep_malformed:
            df = _read_by_line(reader.text(files), files, schema, dialect, encoding)
        elif layout.line_end and not (spans_lines and layout.closes_quotes):
            raise ValueError(f"a quote is never closed in {', '.join(files)}")
        else:
            df = reader.options(**dialect).csv(
                files,
                schema=schema and to_ddl(schema),
                header=True,
                enforceSchema=False,
                encoding=encoding,
                multiLine=bool(layout.line_end),
                lineSep=layout.line_end,
                # Otherwise two unescaped quotes would merge the lines between them into one field.
                unescapedQuoteHandling="RAISE_ERROR" if layout.line_end else None,
                mode="PERMISSIVE" if keep_malformed else "FAILFAST",
            )
        return df if layout.is_utf8 else _decode(df, fallback)

    dfs = [
        read_files(layout, files)
        for layout, files in group_files_by_layout(spark, path).items()
    ]
    if dfs:
        return reduce(DataFrame.unionByName, dfs)
    if schema is None:
        raise ValueError(f"{path} holds no header to take the columns from")
    return create_summary_df(spark, [], to_ddl(schema))


def _read_by_line(
    lines_df: DataFrame,
    files: list[str],
    schema: Mapping[str, str],
    dialect: Mapping[str, str],
    encoding: str,
) -> DataFrame:
    """Parse each line separately. Unlike Spark's reader, treat an unclosed quote as malformed."""
    headers = {
        line.rstrip("\r\n")
        for line in _read_first_lines(lines_df.sparkSession, files).values()
    }
    expected = dialect["sep"].join(name for name in schema if name != MALFORMED).lower()
    if mismatched := [
        header for header in headers if header.replace('"', "").lower() != expected
    ]:
        raise ValueError(
            f"the header {mismatched[0]} does not name the columns {expected}"
        )
    malformed_record = struct(
        *(
            (col("value") if name == MALFORMED else lit(None).cast(sql_type)).alias(
                name
            )
            for name, sql_type in schema.items()
        )
    )
    parsed_record = from_csv("value", to_ddl(schema), dialect)
    record = when(expr(HAS_OPEN_QUOTE), malformed_record).otherwise(parsed_record)
    return (
        lines_df.filter(~col("value").isin("", *headers))
        .withColumn("value", decode(col("value").cast("binary"), encoding))
        .select(inline(array(record)), *lines_df.columns[1:])
    )


def _decode(df: DataFrame, code_page: str) -> DataFrame:
    """Re-decode ISO-8859-1 strings as `code_page`; Spark's reader rejects Windows code pages."""
    raw = decode_high_bytes(BYTE_PRESERVING_ENCODING)
    decoded = decode_high_bytes(code_page)
    return df.withColumns(
        {
            name: translate(quoted(name), raw, decoded)
            for name, dtype in df.dtypes
            if dtype == TEXT
        }
    )


def csv_writer(df: DataFrame, separator: str = ",") -> DataFrameWriter:
    """Return a writer for UTF-8 CSV files with headers that round-trip through `read_csv`.

    It writes one file per partition.
    """
    # By default, Spark writes small decimals in scientific notation, such as 1.0E-7.
    decimal_cols = [
        name for name, sql_type in df.dtypes if sql_type.startswith("decimal")
    ]
    formatted_df = df.withColumns(
        {name: col(quoted(name)).try_cast(TEXT) for name in decimal_cols}
    )
    return formatted_df.write.format("csv").options(
        header=True,
        sep=separator,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report_file(report_df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write an aggregated report to a single sorted file at `path`, overwriting any existing file.

    The write runs in a single task. Use `csv_writer` for tables that grow with the input data.
    """
    spark = report_df.sparkSession
    temp_dir = new_scratch_path(spark, "report")
    csv_writer(report_df.repartition(1).sortWithinPartitions(*order_by)).save(temp_dir)
    temp_fs = HadoopFileSystem(spark, temp_dir)
    (part_file,) = temp_fs.entries(temp_dir)
    HadoopFileSystem(spark, path).copy_over(f"{temp_dir}/{part_file.name}", path)
    temp_fs.remove_own(temp_dir)


def read_report_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file's unparsed records into `line`, flagging the first with `is_header`."""
    record_pattern = '((?:[^"\n]++|"[^"]*+")*+)\n'
    records = regexp_extract_all("value", lit(record_pattern))
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(records).alias("position", "line"))
        .selectExpr("line", "position = 0 AS is_header")
    )
