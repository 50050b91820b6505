"""Tests for reading and writing CSV files. All edge-case and malformed data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyhouse.sources.csv import (
    CYRILLIC,
    WESTERN,
    FileLayout,
    csv_writer,
    group_files_by_layout,
    read_csv,
    read_report_records,
    write_report_file,
)
from tests.rows import to_multiset, write_file

COLUMNS = {"name": "string", "n": "int"}
SPECIAL_CHAR_VALUES = [
    " a ",
    "a,b;c",
    '"',
    'say ""x""',
    "\\",
    'a\\"',
    "#1",
    "a\nb",
    "\r",
    "a\r\nb",
    "й́😀\xa0",
]


def test_round_trip_preserves_special_characters(spark, frame, tmp_path):
    rows = [(text, n) for n, text in enumerate(SPECIAL_CHAR_VALUES)]
    csv_writer(frame(COLUMNS, *rows, ("", 98), (None, None)), ";").save(
        str(tmp_path / "out")
    )
    actual_df = read_csv(spark, str(tmp_path / "out"), COLUMNS, separator=";")
    assert to_multiset(actual_df) == to_multiset([*rows, (None, 98), (None, None)])


def test_small_decimals_are_written_without_scientific_notation(frame, tmp_path):
    rates_df = frame("rate decimal(14,8)", ("0",), ("0.0000001",))
    write_report_file(rates_df, str(tmp_path / "rates.csv"), ["rate"])
    assert (tmp_path / "rates.csv").read_text() == "rate\n0.00000000\n0.00000010\n"


@pytest.mark.parametrize(
    "code_page, text", [(CYRILLIC, "Счёт № 008"), (WESTERN, "Café – 5 €")]
)
def test_encoding_is_detected_per_file(spark, tmp_path, code_page, text):
    ambiguous_text = "é".encode().decode(code_page)
    write_file(tmp_path / "new [1].csv", "name,n", f"{text},1")
    legacy_lines = "NAME,N", f"{ambiguous_text},2", f"{text},3"
    write_file(tmp_path / "old 50%.csv", *legacy_lines, encoding=code_page)
    write_file(tmp_path / "old too.csv", "name,n", f'"{text}\n",4', encoding=code_page)
    assert to_multiset(
        read_csv(spark, str(tmp_path), COLUMNS, fallback=code_page)
    ) == to_multiset([(text, 1), (ambiguous_text, 2), (text, 3), (f"{text}\n", 4)])


def test_only_multiline_files_are_unsplittable(spark, tmp_path, settings):
    plain_path = write_file(tmp_path / "plain.csv", "name,n", *['"a,""b""",1'] * 500)
    multiline_path = write_file(tmp_path / "broken.csv", "name,n", '"a', 'b",1')
    assert group_files_by_layout(spark, str(tmp_path)) == {
        FileLayout(is_utf8=True): [f"file:{plain_path}"],
        FileLayout(is_utf8=True, line_end="\n"): [f"file:{multiline_path}"],
    }
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    df = read_csv(spark, plain_path, COLUMNS)
    assert df.rdd.getNumPartitions() > 1 and to_multiset(df) == {('a,"b"', 1): 500}


def test_accepts_bom_crlf_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfname,n\r\nx,1\r\ny,2")
    (tmp_path / "b.csv").write_bytes(b"")
    assert to_multiset(read_csv(spark, str(tmp_path), COLUMNS)) == to_multiset(
        [("x", 1), ("y", 2)]
    )
    assert read_csv(spark, str(tmp_path / "b.csv"), COLUMNS).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_quoted_line_breaks_for_any_line_ending(spark, tmp_path, line_end):
    lines = ["name,n", '"a\r\nb",1', '"c\nd\re",2', ""]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    assert to_multiset(read_csv(spark, str(tmp_path), COLUMNS)) == to_multiset(
        [("a\r\nb", 1), ("c\nd\re", 2)]
    )


def test_unclosed_quote_affects_only_one_record_in_single_line_mode(spark, tmp_path):
    lines = ['"а,""б""",1', 'в,"2', '"г,3', "д,4,5", "е,6"]
    write_file(tmp_path / "day=1" / "a.csv", '"NAME","N"', *lines, encoding=CYRILLIC)
    options = {"keep_malformed": True, "spans_lines": False, "base_path": str(tmp_path)}
    df = read_csv(spark, str(tmp_path), COLUMNS, **options)
    assert to_multiset(
        df.selectExpr("coalesce(malformed_record, name || n)", "day")
    ) == to_multiset((text, 1) for text in ['а,"б"1', *lines[1:4], "е6"])
    with pytest.raises(ValueError, match="does not name"):
        read_csv(spark, str(tmp_path), {"n": "int", "name": "string"}, **options)


@pytest.mark.parametrize(
    "lines", [("n,name", "1,2"), ("name,n", "x,many"), ("name,n", "x,1,2")]
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, lines):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, write_file(tmp_path / "a.csv", *lines), COLUMNS).collect()


def test_write_report_file_overwrites_only_target_file(spark, frame, tmp_path):
    sibling_path = write_file(tmp_path / "notes.txt", "keep me")
    report_path = str(tmp_path / "report.csv")
    write_report_file(frame(COLUMNS), report_path, ["n"])
    assert Path(report_path).read_text() == "name,n\n"
    write_report_file(frame(COLUMNS, ('a\n"b"', 2), (None, 1)), report_path, ["n"])
    assert list(map(tuple, read_report_records(spark, report_path).collect())) == [
        ("name,n", True),
        (",1", False),
        ('"a\n""b""",2', False),
    ]
    with pytest.raises(Exception, match="[Dd]irectory"):
        write_report_file(frame(COLUMNS), str(tmp_path), ["n"])
    assert Path(sibling_path).exists()
