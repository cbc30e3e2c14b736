"""Analysis of start-up funding and acquisition prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    year,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.text import normalize_text, parse_date
from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution
from metricworks.operators.joins import join_group_summary
from metricworks.operators.ordering import top_k
from metricworks.operators.significance import Comparison, mann_whitney_test
from metricworks.plans.startups.companies import (
    extract_companies,
    extract_market_participants,
    read_export,
)
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.scratch import materialize

# Nominal prices indicate that a company was effectively acquired for free.
NOMINAL_PRICES = (0, 1)
_MILLION = 1_000_000


def startup_round_size_by_year(
    spark: SparkSession, source: Source, *, more_than: int = 50
) -> DataFrame:
    """Return the median funding round size for each year with over ``more_than`` rounds."""
    rounds = read_export(spark, source).select(
        year(parse_date("funded_at")).alias("funding_year"), "raised_amount"
    )
    yearly_stats = Distribution.of(
        rounds.dropna(), "raised_amount", ["funding_year"]
    ).summarize(
        rounds_count=distribution.count(), typical_round_size=distribution.quantile(0.5)
    )
    return yearly_stats.filter(col("rounds_count") > more_than)


def startup_funding_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise market participants' total funding in millions, and count upper IQR outliers."""
    participants = extract_market_participants(
        read_export(spark, source), "funding_total"
    )
    funding = Distribution.of(participants, "funding_total")
    _, upper_fence = distribution.iqr_fences("p25", "p75")
    profile = funding.extend(
        funding.describe(), outlier_count=distribution.count(col("value") > upper_fence)
    )
    amount_cols = (
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
    return profile.select(
        zeroifnull("value_count").alias("company_count"),
        *[
            (col(name) / _MILLION).alias(f"{name.removesuffix('_value')}_mln")
            for name in amount_cols
        ],
        "outlier_count",
    )


def startup_status_rounds(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise market participants' funding round counts by company status."""
    participants = extract_market_participants(
        read_export(spark, source),
        normalize_text("status").alias("status"),
        "funding_rounds",
    )
    with_status = participants.dropna(subset="status")
    return Distribution.of(with_status, "funding_rounds", ["status"]).summarize(
        company_count=distribution.count(),
        mean_rounds=distribution.mean(),
        median_rounds=distribution.quantile(0.5),
        max_rounds=distribution.maximum(),
    )


def small_segment_rank_tests(
    spark: SparkSession, source: Source, *, exact_up_to: int = 8, alpha: float = 0.05
) -> DataFrame:
    """Test whether acquired start-ups raised more than the others, by category and country.

    Companies without funding or status are excluded, and a null category or country forms its own
    segment. Most segments have only a few acquisitions, so the one-sided Mann-Whitney U test is
    exact when either group has at most ``exact_up_to`` companies and there are no ties.
    """
    segment_cols = ["category_code", "country_code"]
    companies = extract_companies(
        read_export(spark, source), *segment_cols, "status", "funding_total"
    )
    funded = companies.filter(
        (col("funding_total") > 0) & isnotnull("status")
    ).withColumns(
        {name: normalize_text(name) for name in segment_cols}
        | {"is_acquired": normalize_text("status") == "acquired"}
    )
    comparison = Comparison("is_acquired", True, False, "greater", alpha)
    rank_tests = mann_whitney_test(
        funded, "funding_total", comparison, segment_cols, exact_up_to=exact_up_to
    )
    return rank_tests.select(
        *segment_cols,
        col("n_a").alias("n_acquired"),
        col("n_b").alias("n_other"),
        *("u_statistic", "p_method", "p_value", "reject"),
    )


def startup_category_prices(
    spark: SparkSession, source: Source, *, top: int = 7
) -> DataFrame:
    """Return the top categories by median acquisition price, then by interquartile range."""
    participants = extract_market_participants(
        read_export(spark, source),
        "category_code",
        col("deals.price_amount").alias("prices"),
    )
    deals = participants.select(
        "category_code", explode("prices").alias("price")
    ).dropna()
    cleaned_deals = deals.withColumn("category_code", normalize_text("category_code"))
    category_stats = Distribution.of(
        cleaned_deals, "price", ["category_code"]
    ).summarize(
        deal_count=distribution.count(),
        q1=distribution.quantile(0.25),
        median_price=distribution.quantile(0.5),
        q3=distribution.quantile(0.75),
    )
    with_iqr = category_stats.withColumn("iqr", col("q3") - col("q1"))
    return top_k(
        with_iqr, top, [desc("median_price"), desc("iqr"), asc("category_code")]
    )


def startup_token_deal_outliers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List nominal-price acquisitions of funded companies, and flag upper outliers in funding.

    Each row includes the IQR fences of total funding across all such deals, and the percentile
    rank of each fence. Publishes ``token_deals``; the report counts the outliers and the export
    rows with no company ID.
    """
    job_output = JobOutput(spark, output)
    orphans = Observation()
    deals = materialize(_nominal_price_deals(read_export(spark, source), orphans))
    flagged = join_group_summary(deals, _funding_fences(deals)).select(
        *deals.columns,
        "lower_fence",
        "upper_fence",
        (col("funding_total") > col("upper_fence")).alias("is_outlier"),
        "lower_percentile",
        "upper_percentile",
    )
    outlier_count = count_if("is_outlier")
    outlier_metrics = Observation()
    published = job_output.publish(
        "token_deals",
        flagged.observe(
            outlier_metrics,
            outlier_count.alias("outliers"),
            ratio(outlier_count, count("*")).alias("outlier_share"),
        ),
    )
    job_output.report(
        "startup_token_deal_outliers", **orphans.get, **outlier_metrics.get
    )
    return published


def _nominal_price_deals(export_df: DataFrame, orphans: Observation) -> DataFrame:
    nominal_deals = F.filter(
        "deals", lambda deal: deal["price_amount"].isin(*NOMINAL_PRICES)
    )
    return (
        extract_market_participants(
            export_df, "funding_total", nominal_deals.alias("deals"), orphans=orphans
        )
        .filter(col("funding_total") > 0)
        .select("company_id", "funding_total", inline("deals"))
        .select("company_id", "deal_id", "price_amount", "funding_total")
    )


def _funding_fences(deals: DataFrame) -> DataFrame:
    funding = Distribution.of(deals, "funding_total")
    quartiles = funding.summarize(
        q1=distribution.quantile(0.25), q3=distribution.quantile(0.75)
    )
    lower, upper = distribution.iqr_fences("q1", "q3")
    return funding.extend(
        quartiles.withColumns(
            {"lower_fence": greatest(lower, lit(0.0)), "upper_fence": upper}
        ),
        lower_percentile=F.round(distribution.percentile_of_score("lower_fence")).cast(
            "int"
        ),
        upper_percentile=F.round(distribution.percentile_of_score("upper_fence")).cast(
            "int"
        ),
    )
