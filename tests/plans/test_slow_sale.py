"""Test the slow-sale model's accuracy on held-out listings and check for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from metricworks.plans.listings.slow_sale import (
    listing_slow_sale_model,
    listing_slow_sale_scores,
)
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import FLAT_LISTINGS
from tests.awkward_tables import generate_edge_case_rows
from tests.comparison import assert_same_rows
from tests.frames import source

CUTOFF = date(2018, 1, 1)


@pytest.fixture(scope="module")
def trained(spark, sample_tables):
    out = JobOutput(spark)
    return out, listing_slow_sale_model(spark, sample_tables, out.location).collect()


def test_slow_listings_get_higher_scores(trained):
    out, scores = trained
    slow_scores = np.array([[row.slow_probability] for row in scores if row.is_slow])
    quick_scores = np.array(
        [row.slow_probability for row in scores if row.is_slow is False]
    )
    auc = np.mean((slow_scores > quick_scores) + (slow_scores == quick_scores) / 2)
    assert auc > 0.7
    assert out.last_report("listing_slow_sale_model")["held_out_auc"] == pytest.approx(
        auc
    )


def test_saved_model_scores_open_listings_without_retraining(
    spark, sample_tables, trained
):
    out, scores = trained
    rescored_df = listing_slow_sale_scores(
        spark, sample_tables, model_output=out.location
    )
    expected = [
        (row.listing_id, row.slow_probability) for row in scores if row.is_slow is None
    ]
    assert_same_rows(rescored_df.collect(), expected)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, trained):
    masked_days = when(col("first_day_exposition") < CUTOFF, col("days_exposition"))
    masked_df = FLAT_LISTINGS.read(spark, sample_tables).withColumn(
        "days_exposition", masked_days
    )
    scores_df = listing_slow_sale_model(spark, {FLAT_LISTINGS.name: masked_df}).drop(
        "is_slow"
    )
    assert_same_rows(
        scores_df.collect(), [(row[0], row.slow_probability) for row in trained[1]]
    )


def test_price_feature_is_relative_to_locality(spark, out):
    rng, rows = np.random.default_rng(2), []
    for i in range(1500):
        city, price_per_sqm = [
            ("cheap", 40_000),
            ("dear", 160_000),
            ("middling", 80_000),
        ][i % 3]
        markup = rng.lognormal(0, 0.15)
        area = rng.uniform(30, 90)
        in_thousands = i % 100 == 0
        rows.append(
            {
                "listing_id": i,
                "city": city,
                "first_day_exposition": date(2017 if i < 1000 else 2018, 6, 1),
                "days_exposition": 200.0 if markup > 1 else 20.0,
                "total_area": None if i % 100 == 1 else area,
                "last_price": price_per_sqm
                * markup
                * area
                / (1000 if in_thousands else 1),
            }
        )
    listing_slow_sale_model(spark, source(spark, {FLAT_LISTINGS: rows}), out.location)
    assert out.last_report("listing_slow_sale_model")["held_out_auc"] > 0.97


def test_scores_listings_with_missing_or_invalid_features(spark):
    rows = generate_edge_case_rows(FLAT_LISTINGS, 300, seed=4)
    scores = listing_slow_sale_model(
        spark, source(spark, {FLAT_LISTINGS: rows})
    ).collect()
    assert sorted(row.listing_id for row in scores) == sorted(
        row["listing_id"]
        for row in rows
        if row["days_exposition"] is None or row["first_day_exposition"] >= CUTOFF
    )
    assert all(0 < row.slow_probability < 1 for row in scores)


@pytest.mark.parametrize(
    "past_durations, probability",
    [([], None), ([100.0, 200.0], 0.75), ([1.0, 100.0], 0.5)],
)
def test_handles_small_or_empty_training_set(spark, past_durations, probability):
    rows = [
        {
            "listing_id": i,
            "first_day_exposition": date(2016, 1, 1),
            "days_exposition": days,
        }
        for i, days in enumerate([None, *past_durations])
    ]
    scores_df = listing_slow_sale_model(spark, source(spark, {FLAT_LISTINGS: rows}))
    assert_same_rows(scores_df.collect(), [(0, None, probability)])
