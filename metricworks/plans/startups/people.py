"""Data quality checks for the export's start-up staff records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    exists,
    explode,
    flatten,
    transform,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.bands import right_closed_band
from metricworks.functions.text import normalize_text
from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution
from metricworks.operators.profiling import profile_join_keys
from metricworks.operators.reshape import with_placeholder_rows
from metricworks.plans.startups.companies import extract_companies, read_export
from metricworks.sources.inputs import Source

# Company size groups, and the inclusive upper headcount bound of each except the last.
SIZE_GROUPS = ("single", "small", "medium", "large")
_SIZE_EDGES = (1, 2, 10)


def startup_headcount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the distribution of company headcount, on which the size groups are based."""
    headcounts = extract_companies(
        read_export(spark, source), array_size("staff").alias("people")
    )
    return Distribution.of_row_counts(
        headcounts.filter(col("people") > 0), "people"
    ).summarize(
        company_count=distribution.count(),
        min_people=distribution.minimum(),
        **{
            f"p{percentile}": distribution.quantile(percentile / 100)
            for percentile in (25, 50, 75, 99)
        },
        max_people=distribution.maximum(),
    )


def startup_education_gaps(
    spark: SparkSession, source: Source, *, count_records: bool = False
) -> DataFrame:
    """Compute the mean share of staff with missing education data, by company size group.

    Companies are weighted equally within a size group, and each person counts once per company.
    With ``count_records``, a person counts once per education record, as after a left join.
    """
    staff_institutions = col("staff.institutions")
    if count_records:
        staff_institutions = flatten(
            transform(staff_institutions, _one_entry_per_record)
        )
    headcounts = extract_companies(
        read_export(spark, source),
        array_size(staff_institutions).alias("people"),
        array_size(F.filter(staff_institutions, _has_any_institution)).alias(
            "educated"
        ),
    )
    people_count = col("people")
    with_size_group = headcounts.filter(people_count > 0).withColumn(
        "size_group", right_closed_band(people_count, _SIZE_EDGES, SIZE_GROUPS)
    )
    return (
        with_placeholder_rows(with_size_group, "size_group", SIZE_GROUPS)
        .groupBy("size_group")
        .agg(
            count(people_count).alias("company_count"),
            zeroifnull(F.sum(people_count)).alias("people_count"),
            avg(ratio(people_count - col("educated"), people_count)).alias(
                "share_without_edu"
            ),
        )
    )


def startup_username_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Profile username uniqueness and overlap as a join key between people and companies."""
    export_df = read_export(spark, source)
    staff = extract_companies(export_df, col("staff.network_username").alias("names"))
    people = staff.select(explode("names").alias("network_username"))
    username = normalize_text("network_username").alias("username")
    join_sides = {
        "companies": export_df.select(username),
        "people": people.select(username),
    }
    return profile_join_keys(join_sides, "username").withColumnsRenamed(
        {"distinct_keys": "distinct_names", "shared_keys": "shared_names"}
    )


def _has_any_institution(institutions: Column) -> Column:
    return exists(institutions, lambda institution: institution.isNotNull())


def _one_entry_per_record(institutions: Column) -> Column:
    records = transform(institutions, lambda institution: array(institution))
    return when(array_size(institutions) > 0, records).otherwise(array(institutions))
