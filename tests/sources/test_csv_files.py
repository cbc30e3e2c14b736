"""Test CSV splitting at arbitrary byte offsets against csv.reader. All data is synthetic."""

import csv
import gzip
import io
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from metricworks.session import overridden
from metricworks.sources.csv_files import detect_separator, read_csv_text
from metricworks.sources.csv_records import find_record_ends
from tests.comparison import assert_same_rows

# Raw CSV fields: unquoted, with a stray quote, quoted, and quoted text that resembles records.
FIELDS = [
    "",
    "ё",
    '5" disk',
    "\ufeffmark",
    '"a\r\nb"',
    '"""\n"""',
    '"\n\n"',
    '"x"y',
    '",\r"',
]
FIELDS.append('"' + '1,2\n"",""\n' * 60 + '"')


def parse_csv(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def reference_record_ends(content, starts_in_quotes):
    """Return record end offsets by tracking the quote state byte by byte."""
    state = "quoted" if starts_in_quotes else "start"
    end_offsets = []
    for offset, byte in enumerate(content.decode(), 1):
        if state == "quoted":
            state = "after quote" if byte == '"' else state
        elif byte in ",\r\n":
            state = "start"
            end_offsets += [offset] * (byte == "\n")
        else:
            state = "quoted" if byte == '"' and state != "bare" else "bare"
    return end_offsets


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text('a",\r', max_size=6).map(str.encode), min_size=1))
def test_record_ends_match_reference_for_both_initial_quote_states(lines):
    content = b"\n".join(lines) + b"\n"
    actual = find_record_ends(pa.array(lines, pa.binary()))
    assert actual == (
        reference_record_ends(content, False),
        reference_record_ends(content, True),
    )
    assert set(actual[0]) <= set(accumulate(len(line) + 1 for line in lines))


@pytest.mark.parametrize("split_bytes, size", [(211, "spark"), (1500, "as_if_large")])
def test_splits_file_across_partitions_without_data_loss(
    spark, request, tmp_path, split_bytes, size
):
    request.getfixturevalue(size)
    rng = random.Random(split_bytes)
    header = '"two\r\nlines' + "\n." * 150 + '",b'
    lines = [",".join(rng.choices(FIELDS, k=2)) for _ in range(60)]
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n\n"]) for line in [header, *lines]
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f'{header}\nlast,"line"'.encode())
    )
    (tmp_path / "empty.csv").touch()
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        df = read_csv_text(spark, str(tmp_path))
    actual = df.select("*", spark_partition_id()).collect()
    assert df.columns == parse_csv(text)[0]
    assert_same_rows(
        [row[:2] for row in actual], [*parse_csv(text)[1:], ["last", "line"]]
    )
    assert len({row[2] for row in actual}) > 2


@pytest.mark.parametrize(
    "rest", ["", "3,4\n" * 600_000 + '"\n'], ids=["never", "too late"]
)
def test_unclosed_quote_error_includes_file_name(spark, tmp_path, rest):
    (tmp_path / "stray quote.csv").write_text(f'a,b\n1,"2\n{rest}')
    with pytest.raises(ValueError, match="stray quote.csv: a quote is not closed"):
        read_csv_text(spark, str(tmp_path), record_mb=1)


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_header_or_raises_when_no_file_exists(spark, tmp_path, multiline):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_csv_text(spark, str(tmp_path), multiline=multiline)
    (tmp_path / "a.csv").write_text('\ufeffone,"t,wo"\r\n1,2\r\n')
    df = read_csv_text(spark, str(tmp_path), multiline=multiline)
    assert [row.asDict() for row in df.collect()] == [{"one": "1", "t,wo": "2"}]


def test_blank_line_chunks_yield_no_header_or_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\r\n\na,b\n\n1,"\n\n"\n\n', newline="")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        df = read_csv_text(spark, str(tmp_path))
    assert [row.asDict() for row in df.collect()] == [{"a": "1", "b": "\n\n"}]


@pytest.mark.parametrize("separator", [";", "\t", "^"])
def test_handles_splits_inside_quotes_with_custom_separator(spark, tmp_path, separator):
    rng = random.Random(separator)
    # The comma is not the separator here, so a quote after it does not start a quoted field.
    fields = [*(field.replace(",", separator) for field in FIELDS), '1,"5']
    lines = [separator.join(rng.choices(fields, k=2)) for _ in range(40)]
    text = "\r\n".join([f"a{separator}b", *lines])
    (tmp_path / "export.csv").write_bytes(text.encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        df = read_csv_text(spark, str(tmp_path), separator=separator)
    header, *expected = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    assert df.columns == header
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize(
    "header, separator",
    [
        ('\r\n"price, net";n', ";"),
        ("a|b\tc", "\t"),
        ("a;b;c,d", ","),
        ("a|b", "|"),
        ('"a;b"', ","),
    ],
)
def test_detects_separator_from_header(spark, tmp_path, header, separator):
    (tmp_path / "a.csv").write_text(f"{header}\n1,5;2\n", newline="")
    assert detect_separator(spark, str(tmp_path)) == separator


@pytest.mark.parametrize("separator", ["", ";;", '"', "\n", "§"])
def test_rejects_invalid_separator(spark, tmp_path, separator):
    with pytest.raises(ValueError, match="cannot separate"):
        read_csv_text(spark, str(tmp_path), separator=separator)
