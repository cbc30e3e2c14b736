"""Tests for the command-line interface."""

from datetime import date

import pytest

from metricworks.cli import build_parser, main
from metricworks.jobs import JOBS


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    args = parse(
        "sample_size_grid --source in --effect-percents 2 4 --alpha 0.1".split()
    )
    assert (args.effect_percents, args.alpha, args.min_pages) == ([2, 4], 0.1, 4)
    assert (
        parse("ticket_orders_csv_ingest --source in --no-multiline".split()).multiline
        is False
    )
    assert (
        parse("stream_event_dedup --source in --every-seconds 5".split()).every_seconds
        == 5
    )
    assert parse("delivery_dau --source in --conf a=b=c".split()).conf == [("a", "b=c")]


def test_upsert_requires_output_and_load_id(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["monthly_bills_upsert", "--source", "in"])
    assert "--output, --load-id" in capsys.readouterr().err


def test_report_is_printed_and_published_under_job_name(sample_tables, out, capsys):
    location_args = ["--source", sample_tables, "--output", out.location]
    main(["delivery_dau", *location_args, "--start", "2021-06-30"])
    assert "Velmorsk" in capsys.readouterr().out
    dates_df = out.table("delivery_dau").read().select("log_date").distinct()
    assert dates_df.collect() == [(date(2021, 6, 30),)]
