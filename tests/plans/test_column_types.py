"""Test CSV type inference and numeric type narrowing. All file content is synthetic."""

import math
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from metricworks.operators.column_types import infer_text_types, infer_narrowest_types
from metricworks.plans.quality.types import (
    WIDE_TABLES,
    csv_inferred_ingest,
    table_numeric_narrowing,
)
from tests.comparison import assert_same_rows
from tests.frames import make_df

TEXT_COLUMNS = [
    ("bigint", ["007", "-9223372036854775808", "", None, "tbd"]),
    ("double", ["1", "9223372036854775808"]),
    ("double", ["-1.5E-3", "2", "n/a"]),
    ("date", ["2012-02-29", "unknown"]),
    ("timestamp_ntz", ["2012-02-29", "2012-03-11 02:30", "2012-03-11T02:30:00.000001"]),
    ("string", ["", None, "tbd"]),
    *[
        ("string", ["1", invalid])
        for invalid in (" 1", "1\n", "+1", "١", "1e999", "NaN", "1d", "TBD", "-")
    ],
    *[
        ("string", ["2012-02-29", invalid])
        for invalid in ("2011-02-30", "2011", "2011-01-01T10:00:00Z")
    ],
]
NUMBER_COLUMNS = [
    ("bigint", [127, -128, None], "tinyint"),
    ("bigint", [128], "smallint"),
    ("int", [-32769], "int"),
    ("bigint", [2**31], "bigint"),
    ("bigint", [2**63 - 1], "bigint"),
    ("double", [2006.0, -0.0], "smallint"),
    ("double", [2.0**24 + 1], "int"),
    ("double", [-(2.0**63)], "bigint"),
    ("double", [2.0**63], "float"),
    ("float", [2.0**31], "float"),
    ("double", [0.5, 2.0**24], "float"),
    ("double", [0.5, 2.0**24 + 1], "double"),
    ("double", [0.1], "double"),
    ("double", [1e300], "double"),
    ("double", [1.0, math.nan], "float"),
    ("double", [-math.inf], "float"),
    ("double", [None], "double"),
]


def make_df_from_columns(spark, types, columns):
    ddl = ", ".join(f"`c.{index}` {dtype}" for index, dtype in enumerate(types))
    rows = [
        [values[row_index % len(values)] for values in columns]
        for row_index in range(5)
    ]
    return make_df(spark, ddl, rows).repartition(3)


def test_infers_first_type_that_fits_all_values(spark):
    expected, columns = zip(*TEXT_COLUMNS)
    inferred_types = infer_text_types(
        make_df_from_columns(spark, ["string"] * len(columns), columns)
    )
    assert tuple(dtype.name for dtype in inferred_types.values()) == expected


def test_single_value_in_last_file_widens_inferred_type(spark, tmp_path, out):
    folder = tmp_path / "sales"
    header = "id,amount,day,code,,ID,note\n"
    folder.mkdir()
    for index in range(5):
        line = f'{index},{index},2024-03-1{index},{index},?,1,"a\r\n?"\n'
        (folder / f"{index}.csv").write_text(header + line * 100, newline="")
    initial_df = csv_inferred_ingest(spark, str(folder), out.location, markers=["?"])
    assert {row.inferred_type for row in initial_df.collect()} == {
        "bigint",
        "date",
        "string",
    }

    (folder / "z.csv").write_text(f"{header}?,0.5,2024-03-10T02:30:00,4b,,,?\n")
    result_df = csv_inferred_ingest(spark, str(folder), out.location, markers=["?"])
    time_bounds = datetime(2024, 3, 10), datetime(2024, 3, 14)
    expected = [
        ("id", "bigint", 501, 1, 1, 5, 0.0, 4.0, None, None),
        ("amount", "double", 501, 0, 0, 6, 0.0, 4.0, None, None),
        ("day", "timestamp_ntz", 501, 0, 0, 6, None, None, *time_bounds),
        ("code", "string", 501, 0, 0, 6, None, None, None, None),
        ("column_5", "string", 501, 1, 0, 1, None, None, None, None),
        ("ID_2", "bigint", 501, 1, 0, 1, 1.0, 1.0, None, None),
        ("note", "string", 501, 0, 0, 2, None, None, None, None),
    ]
    assert_same_rows(result_df.collect(), [("sales", *row) for row in expected])
    sales_df = spark.read.parquet(f"{out.location}/sales")
    assert sales_df.dtypes == [row[:2] for row in expected]
    last_row = None, 0.5, datetime(2024, 3, 10, 2, 30), "4b", None, None, "?"
    assert sales_df.filter("note != 'a\r\n?'").collect() == [last_row]
    assert (
        out.last_report("csv_inferred_ingest")["tables"]["sales"]["code"]["misfits"]
        == 1
    )


def test_ingests_multiple_tables_including_empty_table(spark, tmp_path, out):
    for name, text in {"none": "a\n", "days": "count\n2024-01-02\ntbd\n"}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(text)
    result_df = csv_inferred_ingest(
        spark, str(tmp_path), out.location, tables=["none", "days"]
    )
    expected = [
        ("none", "a", "string", 0, 0, 0, 0),
        ("days", "count", "date", 2, 1, 1, 1),
    ]
    assert_same_rows([row[:7] for row in result_df.collect()], expected)
    assert_same_rows(out.table("days").read().collect(), [(date(2024, 1, 2),), (None,)])


def test_narrowing_is_lossless_and_idempotent(spark, out):
    types, columns, expected = zip(*NUMBER_COLUMNS)
    wide_df = make_df_from_columns(
        spark, [*types, "array<double>"], [*columns, [[1.0]]]
    )
    tables = {
        "wide": wide_df,
        "none": wide_df.limit(0),
        "words": make_df(spark, "a string", ["x"]),
    }
    actual = table_numeric_narrowing(
        spark, tables, out.location, tables=list(tables)
    ).collect()
    column_stats = {(row.table_name, row.column_name): row[2:] for row in actual}
    assert len(column_stats) == 2 * len(types)
    for name, source_type, target_type in zip(wide_df.columns, types, expected):
        assert column_stats["wide", name][:3] == (source_type, target_type, 5)
        assert column_stats["none", name] == (
            source_type,
            source_type,
            0,
            0,
            0,
            None,
            None,
        )
    assert column_stats["wide", "c.14"][3:] == (0, 2, 1.0, 1.0)

    def collect_comparable_rows(df):
        return {tuple(x if x == x else "nan" for x in row[:-1]) for row in df.collect()}

    narrowed_df = out.table("wide").read()
    assert [dtype for _, dtype in narrowed_df.dtypes] == [*expected, "array<double>"]
    assert collect_comparable_rows(narrowed_df) == collect_comparable_rows(wide_df)
    assert tuple(infer_narrowest_types(narrowed_df).values()) == expected
    assert out.table("words").read().collect() == [("x",)]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_narrowing_matches_brute_force_casting(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = []
    spark_types = dict(
        i1="tinyint", i2="smallint", i4="int", i8="bigint", f4="float", f8="double"
    )
    for table_name in WIDE_TABLES:
        arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
        for name, column in zip(arrow_table.column_names, arrow_table.columns):
            values = column.drop_null().to_numpy()
            if values.dtype.kind in "if":
                with np.errstate(invalid="ignore"):
                    narrowest = next(
                        dtype
                        for dtype in spark_types
                        if (values.astype(dtype) == values).all()
                    )
                types = spark_types[values.dtype.str[1:]], spark_types[narrowest]
                counts = len(column), column.null_count, len(set(values))
                bounds = float(values.min()), float(values.max())
                expected.append((table_name, name, *types, *counts, *bounds))
    assert_same_rows(table_numeric_narrowing(spark, folder).collect(), expected)


@pytest.mark.parametrize("multiline", [True, False])
def test_ingest_detects_semicolon_delimiter(spark, tmp_path, out, multiline):
    (folder := tmp_path / "refunds").mkdir()
    (folder / "a.csv").write_text('n;reason\n1;late, broken\n2;"lost; found"\n')
    csv_inferred_ingest(spark, str(folder), out.location, multiline=multiline)
    refunds_df = out.table("refunds").read()
    assert_same_rows(refunds_df.collect(), [(1, "late, broken"), (2, "lost; found")])
