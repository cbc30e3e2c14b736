"""Test bills against hand-calculated values and incremental loads against a full recompute."""

import json
from datetime import date
from decimal import Decimal

import pytest

from metricworks.plans.billing.bills import monthly_bills
from metricworks.plans.billing.loads import RUNNING_BILLS, monthly_bills_upsert
from metricworks.plans.billing.tariffs import read_tariffs
from metricworks.sources.schemas import SUBSCRIBERS, USAGE_RECORDS
from metricworks.sources.storage import Folder
from tests.awkward_tables import generate_edge_case_rows
from tests.comparison import assert_same_rows
from tests.frames import source

SEPTEMBER = date(2018, 9, 1)
OCTOBER = date(2018, 10, 1)
METERED_TARIFF = {
    "tariff": "metered",
    "monthly_fee": 10,
    "minutes_included": 0,
    "mb_included": 0,
    "messages_included": 0,
    "minute_price": 0.25,
    "gb_price": 8,
    "message_price": 0.1,
}


def make_call_record(user, minutes, day=SEPTEMBER):
    return {
        "user_id": user,
        "meter": "call",
        "usage_date": day,
        "duration": Decimal(minutes),
    }


def make_internet_record(user, megabytes, day=SEPTEMBER):
    return {
        "user_id": user,
        "meter": "internet",
        "usage_date": day,
        "mb_used": Decimal(megabytes),
    }


def make_billing_tables(spark, records, contracts):
    subscribers = [{"user_id": user, "tariff": tariff} for user, tariff in contracts]
    return source(spark, {USAGE_RECORDS: records, SUBSCRIBERS: subscribers})


def stop(*_):
    raise OSError("simulated stop")


def test_monthly_bills_and_report_are_correct_after_rerun_and_failed_write(
    spark, out, monkeypatch
):
    records = [
        *(make_call_record(1, "409"), make_internet_record(1, "18429.34")),
        *(
            make_call_record(2, "499.60"),
            make_call_record(2, "0.40"),
            make_internet_record(2, "15360"),
            make_call_record(2, "500.01", OCTOBER),
        ),
        *(
            make_call_record(3, "0"),
            make_call_record(4, "0"),
            make_call_record(5, "1"),
            make_call_record(5, "9", None),
        ),
    ]
    contracts = [
        (1, "smart"),
        (2, "smart"),
        (2, "smart"),
        (3, "ultra"),
        (3, "legacy"),
        (4, None),
    ]
    for _ in range(2):
        monthly_bills(
            spark, make_billing_tables(spark, records, contracts), out.location
        )
    monkeypatch.setattr(Folder, "move_to", stop)
    with pytest.raises(OSError, match="simulated stop"):
        monthly_bills(
            spark, make_billing_tables(spark, records, contracts), out.location
        )

    bills_df = spark.read.parquet(f"{out.location}/monthly_bills")
    assert_same_rows(
        bills_df.select(
            "user_id", "tariff", "month_duration", "month_sms", "total_cost"
        ).collect(),
        [
            (1, "smart", 409, None, 1149.48046875),
            (2, "smart", 500, None, 550.0),
            (2, "smart", 501, None, 553.0),
            (3, "ultra", 0, None, 1950.0),
            (3, "legacy", 0, None, None),
            (4, None, 0, None, None),
            (5, None, 1, None, None),
        ],
    )
    assert (
        spark.read.parquet(f"{out.location}/monthly_bills/dt_month={OCTOBER}").count()
        == 1
    )
    expected_report = {
        "unpriced_bills": 3,
        "undated_records": 1,
        "users_with_several_tariffs": 1,
    }
    assert out.last_report("monthly_bills") == expected_report


def test_tariffs_load_from_json_or_parquet(spark, tmp_path):
    tariffs_path = tmp_path / "prices.json"
    tariffs_path.write_text(json.dumps([METERED_TARIFF]))
    tables = make_billing_tables(
        spark,
        [make_call_record(1, "2.5"), make_internet_record(1, "512")],
        [(1, "metered")],
    )
    assert (
        monthly_bills(spark, tables, tariffs=str(tariffs_path)).first().total_cost
        == 14.75
    )
    spark.read.json(str(tariffs_path)).write.parquet(str(tmp_path / "price_list"))
    assert (
        monthly_bills(spark, tables, tariffs=str(tmp_path)).first().total_cost == 14.75
    )


@pytest.mark.parametrize(
    "tariffs, complaint",
    [
        ([METERED_TARIFF, METERED_TARIFF], "repeats metered"),
        ([METERED_TARIFF | {"gb_price": None}], "lacks gb_price"),
        ([METERED_TARIFF | {"monthly_fee": 549.99}], "monthly_fee .* decimals: 549.99"),
        ([METERED_TARIFF | {"minute_price": 0.125}], "minute_price .* decimals: 0.125"),
    ],
)
def test_invalid_tariffs_are_rejected(spark, tmp_path, tariffs, complaint):
    tariffs_path = tmp_path / "prices.json"
    tariffs_path.write_text(json.dumps(tariffs))
    with pytest.raises(ValueError, match=complaint):
        read_tariffs(spark, str(tariffs_path))


def test_upserts_match_full_recompute_after_replays_and_failed_write(
    spark, out, monkeypatch
):
    records = generate_edge_case_rows(USAGE_RECORDS, 600, 5)
    subscribers = generate_edge_case_rows(SUBSCRIBERS, 600, 5)
    loads = {
        "a": records[:250],
        "nothing": [],
        "b": records[250:300],
        "c": records[300:],
    }

    def upsert_load(load_id):
        tables = source(
            spark, {USAGE_RECORDS: loads[load_id], SUBSCRIBERS: subscribers}
        )
        return monthly_bills_upsert(spark, tables, out.location, load_id=load_id)

    for load_id in ("a", "nothing", "a"):
        upsert_load(load_id)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(Folder, "move_to", stop)
        upsert_load("b")
    for load_id in ("b", "c", "b"):
        incremental_df = upsert_load(load_id)

    full_tables = source(spark, {USAGE_RECORDS: records, SUBSCRIBERS: subscribers})
    expected_df = monthly_bills(spark, full_tables)
    assert_same_rows(
        incremental_df.collect(), expected_df.select(incremental_df.columns).collect()
    )


def test_upsert_preserves_unaffected_bills_and_partitions(spark, out):
    initial_records = [
        make_call_record(1, "0.40"),
        make_call_record(2, "1"),
        make_call_record(1, "1", OCTOBER),
    ]
    old_contracts = [(1, "smart"), (2, "smart")]
    new_contracts = [(1, "ultra"), (2, "ultra")]
    monthly_bills_upsert(
        spark,
        make_billing_tables(spark, initial_records, old_contracts),
        out.location,
        load_id="1",
    )
    october_files = (
        out.table(RUNNING_BILLS).read_partitions("dt_month", [OCTOBER]).inputFiles()
    )

    late_tables = make_billing_tables(
        spark, [make_call_record(1, "0.40")], new_contracts
    )
    bills_df = monthly_bills_upsert(spark, late_tables, out.location, load_id="2")
    assert_same_rows(
        bills_df.select("user_id", "dt_month", "tariff", "month_duration").collect(),
        [
            (1, SEPTEMBER, "ultra", 1),
            (2, SEPTEMBER, "smart", 1),
            (1, OCTOBER, "smart", 1),
        ],
    )
    assert (
        out.table(RUNNING_BILLS).read_partitions("dt_month", [OCTOBER]).inputFiles()
        == october_files
    )
