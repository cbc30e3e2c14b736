"""Test CSV and ZIP ingestion. All data, including deliberately corrupt input, is synthetic."""

import codecs
import csv
import io
import random
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from metricworks.plans.conversion.events import zipped_events_ingest
from metricworks.plans.games.catalog import game_catalog_prepare
from metricworks.plans.games.ingest import game_catalog_csv_ingest
from metricworks.plans.tickets.ingest import ticket_orders_csv_ingest
from metricworks.session import overridden
from metricworks.sources.inputs import SchemaError
from metricworks.sources.schemas import AB_EVENTS, TICKET_ORDERS
from metricworks.sources.zip_archives import read_zipped_csv_text
from tests.awkward_tables import generate_edge_case_rows
from tests.comparison import assert_same_rows

GAME_HEADER = (
    "Name,Platform, Year  of Release,Genre,NA sales,EU sales,JP sales,Other sales,"
    "Critic Score,User Score,Rating"
)


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "поставка 1"
    input_dir.mkdir()
    return input_dir


def as_csv(header, rows, line_terminator="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def write_archive(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def with_empty_text_as_null(rows):
    return [[None if value == "" else value for value in row.values()] for row in rows]


def test_orders_round_trip_through_csv_and_reload_is_idempotent(spark, delivery, out):
    rows = generate_edge_case_rows(TICKET_ORDERS, 200, seed=2)
    header = TICKET_ORDERS.schema.names
    (delivery / "a.csv").write_bytes(as_csv(header, rows[:80]))
    (delivery / "b.csv").write_bytes(codecs.BOM_UTF8 + as_csv(header, rows[80:]))
    (delivery / "c.csv").write_bytes(as_csv(header, []))
    for _ in range(2):
        orders_df = ticket_orders_csv_ingest(spark, str(delivery), out.location)
        assert orders_df.schema == TICKET_ORDERS.schema
        assert_same_rows(orders_df.collect(), with_empty_text_as_null(rows))


def test_preserves_quoted_line_breaks_in_crlf_files(spark, tmp_path):
    text = "a\r\nb\nc\r"
    order = {"order_id": 1, "service_name": text, "days_since_prev": 2.5}
    files = {
        "games": f'{GAME_HEADER}\r\n"{text}",PC,,,,,,,,,E\r\nGo,,,,,,,,,,"{text}"\r\n'.encode(),
        "orders": as_csv(TICKET_ORDERS.schema.names, [order], "\r\n"),
    }
    for name, content in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_bytes(content)
    games_df = game_catalog_csv_ingest(spark, str(tmp_path / "games")).select(
        "name", "rating"
    )
    assert_same_rows(games_df.collect(), [(text, "E"), ("Go", text)])
    orders_df = ticket_orders_csv_ingest(spark, str(tmp_path / "orders"))
    assert orders_df.select(*order).first().asDict() == order


def test_loads_hidden_files(spark, delivery):
    events_csv = as_csv(AB_EVENTS.schema.names, [{"user_id": "u"}])
    (delivery / "csv").mkdir()
    (delivery / "csv" / "_SUCCESS").touch()
    for name in ("a", "_B ё 100% #[1]", ".c"):
        write_archive(delivery / f"{name}.zip", {"events.csv": events_csv})
        content = as_csv(TICKET_ORDERS.schema.names, [{"user_id": name}])
        (delivery / "csv" / f"{name}.csv").write_bytes(content)
    assert zipped_events_ingest(spark, str(delivery)).count() == 3
    assert ticket_orders_csv_ingest(spark, str(delivery / "csv")).count() == 3
    assert (
        ticket_orders_csv_ingest(spark, str(delivery / "csv"), multiline=False).count()
        == 3
    )


def test_balances_archive_members_across_partitions_by_size(spark, delivery):
    large = {
        f"large{n}.csv": as_csv(["text"], [{"text": "x" * 1023}] * 1024)
        for n in range(8)
    }
    small = {f"small{n}.csv": as_csv(["text"], [{"text": "x"}]) for n in range(200)}
    write_archive(delivery / "uneven.zip", large | small)
    df = read_zipped_csv_text(spark, str(delivery), ["text"], whole_mb=0)
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(F.sum(length("text"))).collect()
    )
    partition_sizes = [size for _, size in partition_stats]
    assert sum(partition_sizes) == 8 * 1023 * 1024 + 200
    assert len(partition_sizes) == min(2, spark.sparkContext.defaultParallelism)
    assert max(partition_sizes) - min(partition_sizes) <= 200


def test_max_record_size_is_configurable(spark, delivery):
    content = as_csv(AB_EVENTS.schema.names, [{"details": "x" * (3 << 20)}])
    write_archive(delivery / "long.zip", {"events.csv": content})
    with pytest.raises(Exception, match="cannot load archive .*long.zip"):
        zipped_events_ingest(spark, str(delivery), record_mb=1)
    assert zipped_events_ingest(spark, str(delivery), record_mb=4).count() == 1


def test_preserves_quoted_crlf_at_block_boundary(spark, delivery):
    # In one of the two members, the first megabyte ends with a carriage return.
    texts = [prefix + "\r\n" * 600_000 for prefix in ("", "x")]
    members = {
        f"{n}.csv": as_csv(["text"], [{"text": text}]) for n, text in enumerate(texts)
    }
    write_archive(delivery / "edge.zip", members)
    df = read_zipped_csv_text(spark, str(delivery), ["text"], record_mb=1)
    assert [len(row.text) for row in df.collect()] == [len(text) for text in texts]


def test_counts_malformed_fields_and_appends_new_directories(spark, tmp_path, out):
    raw_fields = {
        "created_dt_msk": "2024-06-01",
        "created_ts_msk": "unknown",
        "age_limit": "6+",
    }
    for order_id in (1, 2):
        input_dir = tmp_path / str(order_id)
        input_dir.mkdir()
        content = as_csv(
            TICKET_ORDERS.schema.names, [{"order_id": order_id, **raw_fields}], "\r\n"
        )
        (input_dir / "orders.csv").write_bytes(content)
        df = ticket_orders_csv_ingest(
            spark, str(input_dir), out.location, multiline=order_id == 1
        )
    actual = df.select("order_id", *raw_fields).collect()
    assert_same_rows(
        actual, [(order_id, date(2024, 6, 1), None, None) for order_id in (1, 2)]
    )
    unreadable = out.last_report("ticket_orders_csv_ingest")["unreadable"]
    assert {name: n for name, n in unreadable.items() if n} == {
        "created_ts_msk": 1,
        "age_limit": 1,
    }


def test_equivalent_input_paths_do_not_duplicate_rows(spark, delivery, out):
    (delivery / "a.csv").write_bytes(
        as_csv(TICKET_ORDERS.schema.names, [{"order_id": 1}])
    )
    for input_path in (str(delivery), f"file:{delivery}/../{delivery.name}/"):
        assert ticket_orders_csv_ingest(spark, input_path, out.location).count() == 1


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("change", ["swapped", "longer", "shorter"])
def test_order_ingest_fails_on_header_mismatch(spark, delivery, out, change, multiline):
    header = TICKET_ORDERS.schema.names
    bad_header = {
        "swapped": header[::-1],
        "longer": [*header, "note"],
        "shorter": header[:-1],
    }[change]
    (delivery / "good.csv").write_bytes(as_csv(header, [{"order_id": 1}]))
    (delivery / "odd.csv").write_bytes(as_csv(bad_header, [{"order_id": 2}]))
    with pytest.raises(Exception, match="odd.csv"):
        ticket_orders_csv_ingest(
            spark, str(delivery), out.location, multiline=multiline
        )
    assert not out.table("ticket_orders").exists()


def test_catalog_ingest_normalizes_headers_and_parses_numbers(spark, delivery, out):
    line = '" Ёж, ""II""\n",PC,2006.9,,0.5, 1e-1 ,unknown,inf,80,tbd,K-A'
    (delivery / "games.csv").write_text(
        f"{GAME_HEADER}\n{line}\n{line}\n", encoding="utf-8"
    )
    games_df = game_catalog_csv_ingest(spark, str(delivery), out.location)
    expected = (
        ' Ёж, "II"\n',
        "PC",
        2006,
        None,
        0.5,
        0.1,
        None,
        None,
        80.0,
        None,
        "K-A",
    )
    assert games_df.collect() == [expected] * 2
    unreadable = out.last_report("game_catalog_csv_ingest")["unreadable"]
    parse_failures = {name: n for name, n in unreadable.items() if n}
    assert parse_failures == {"jp_sales": 2, "other_sales": 2, "user_score": 2}


def test_ingested_catalog_can_be_prepared(spark, delivery, out):
    lines = [
        "Go,PC,2006,Puzzle,1,0.25,1,1,80,tbd,K-A",
        "Hex,PC,2006,Puzzle,1,unknown,1,1,,3,E",
    ]
    (delivery / "games.csv").write_text("\n".join([GAME_HEADER, *lines]))
    game_catalog_csv_ingest(spark, str(delivery), out.location)
    games_df = game_catalog_prepare(spark, out.location).select(
        "game_name", "eu_sales", "rating"
    )
    assert_same_rows(games_df.collect(), [("go", 0.25, "Unknown"), ("hex", 0.25, "E")])


@pytest.mark.parametrize("extra", ["user_score", "Note,NOTE", "Note,Note"])
def test_catalog_ingest_fails_on_duplicate_normalized_column_names(
    spark, delivery, extra
):
    (delivery / "games.csv").write_text(f"{GAME_HEADER},{extra}\n")
    with pytest.raises(SchemaError, match="several columns"):
        game_catalog_csv_ingest(spark, str(delivery))


def test_events_round_trip_through_zip_with_whole_file_and_chunked_reads(
    spark, delivery, out
):
    rows = generate_edge_case_rows(AB_EVENTS, 300, seed=2)
    header = AB_EVENTS.schema.names
    rows += [
        dict(zip(header, ("NA", datetime(2020, 12, 1), "null", text)))
        for text in ("lone\rreturn", 'long, "quoted"\n' * 200_000)
    ]
    members = {
        "a.csv": as_csv(header, rows[:50]),
        "deep/b.CSV": as_csv(header, rows[50:99]),
    }
    write_archive(delivery / "100% #1.zip", members | {"readme.txt": "not data"})
    write_archive(delivery / "two.ZIP", {"c.csv": as_csv(header, rows[99:], "\r\n")})
    write_archive(delivery / "quiet.zip", {"d.csv": as_csv(header, [])})
    write_archive(delivery / "empty.zip", {})
    for whole_mb in (32, 0):
        events_df = zipped_events_ingest(
            spark, str(delivery), out.location, whole_mb=whole_mb
        )
        assert_same_rows(events_df.collect(), with_empty_text_as_null(rows))


@pytest.mark.parametrize(
    "fault", ["cut short", "no bytes", "flipped bytes", "other header"]
)
@pytest.mark.parametrize("whole_mb", [32, 0])
def test_invalid_archive_error_includes_file_name(
    spark, delivery, out, fault, whole_mb
):
    content = as_csv(
        AB_EVENTS.schema.names, generate_edge_case_rows(AB_EVENTS, 50, seed=3)
    )
    write_archive(delivery / "good.zip", {"events.csv": content})
    write_archive(
        delivery / "bad.zip", {"events.csv": content.replace(b"details", b"detail")}
    )
    valid_bytes = (delivery / "good.zip").read_bytes()
    corrupt_archives = {
        "cut short": valid_bytes[:-40],
        "no bytes": b"",
        "flipped bytes": valid_bytes[:100] + bytes(20) + valid_bytes[120:],
    }
    if fault in corrupt_archives:
        (delivery / "bad.zip").write_bytes(corrupt_archives[fault])
    with pytest.raises(Exception, match="cannot load archive .*bad.zip"):
        zipped_events_ingest(spark, str(delivery), out.location, whole_mb=whole_mb)
    assert not out.table("ab_events").exists()


@pytest.mark.usefixtures("as_if_large")
def test_reads_archive_with_members_and_central_directory_spanning_chunks(
    spark, delivery
):
    rng = random.Random(1)
    texts = [
        [rng.randbytes(500).hex() for _ in range(size)]
        for size in [2500] * 4 + [1] * 900
    ]
    members = {
        f"{'long name ' * 30}{index}.csv": as_csv(
            ["text"], [{"text": text} for text in values]
        )
        for index, values in enumerate(texts)
    }
    write_archive(delivery / "large.zip", members)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        df = read_zipped_csv_text(spark, str(delivery), ["text"], whole_mb=1)
        actual = df.select("text", spark_partition_id()).collect()
    assert sorted(text for text, _ in actual) == sorted(
        text for values in texts for text in values
    )
    assert (
        len({partition_id for _, partition_id in actual}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_all_ingest_jobs_read_from_hadoop_only_file_system(spark, tmp_path):
    mount = f"fs.viewfs.mounttable.{tmp_path.name.replace('_', '-')}"
    spark._jsc.hadoopConfiguration().set(f"{mount}.link./data", tmp_path.as_uri())
    root = f"viewfs://{mount.rpartition('.')[2]}/data"
    text = "a\r\nb"
    files = {
        "games": f'{GAME_HEADER}\r\n"{text}",,,,,,,,,,\r\n'.encode(),
        "orders": as_csv(TICKET_ORDERS.schema.names, [{"user_id": text}], "\r\n"),
        "events": as_csv(AB_EVENTS.schema.names, [{"details": text}], "\r\n"),
    }
    for name, content in files.items():
        (tmp_path / name).mkdir()
        for stem in ("plain", "_hidden"):
            if name == "events":
                write_archive(tmp_path / name / f"{stem}.zip", {"events.csv": content})
            else:
                (tmp_path / name / f"{stem}.csv").write_bytes(content)
    ingested_dfs = [
        game_catalog_csv_ingest(spark, f"{root}/games", f"{root}/out").select("name"),
        ticket_orders_csv_ingest(spark, f"{root}/orders").select("user_id"),
        zipped_events_ingest(spark, f"{root}/events").select("details"),
        zipped_events_ingest(spark, f"{root}/events", whole_mb=0).select("details"),
    ]
    assert [df.collect() for df in ingested_dfs] == [[(text,)] * 2] * 4
