"""Flatten the deal, staff and education records nested in the export's company rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, when

from metricworks.functions.text import normalize_text, parse_date
from metricworks.operators.duplicates import summarize_duplicates
from metricworks.operators.joins import join_group_summary
from metricworks.operators.reshape import union_with_label
from metricworks.operators.table_profile import profile_columns
from metricworks.plans.startups.companies import extract_companies, read_export
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.scratch import materialize


def startup_records_prepare(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Explode the export's arrays into the ``deals``, ``people`` and ``education`` tables.

    Only each company's first row is used, as the others repeat it. Labels are trimmed and
    lower-cased, and dates parsed. No records are dropped; instead the result gives each column's
    null and distinct counts, and the number of duplicate rows in its table.
    """
    companies = materialize(
        extract_companies(read_export(spark, source), "deals", "staff")
    )
    staff = companies.select("company_id", inline("staff"))
    institution = explode("institutions").alias("institution")
    education = staff.select("company_id", "person_id", institution)
    cleaned_deal_cols = {
        "term_code": normalize_text("term_code"),
        "acquired_at": parse_date("acquired_at"),
    }
    username = normalize_text("network_username").alias("network_username")
    published = JobOutput(spark, output).publish_all(
        deals=companies.select("company_id", inline("deals")).withColumns(
            cleaned_deal_cols
        ),
        people=staff.select("company_id", "person_id", username),
        education=education.withColumn("institution", normalize_text("institution")),
    )
    return union_with_label(
        {name: _summarize_quality_checks(df) for name, df in published.items()},
        "table_name",
    )


def _summarize_quality_checks(df: DataFrame) -> DataFrame:
    metric_to_finding = {"null_count": "nulls", "distinct_count": "distinct"}
    agg_exprs = [
        F.sum(when(col("finding") == finding, col("tally"))).alias(name)
        for name, finding in metric_to_finding.items()
    ]
    column_stats = profile_columns(df).groupBy("column_name").agg(*agg_exprs)
    summary = join_group_summary(column_stats, summarize_duplicates(df))
    return summary.select(
        "column_name", "row_count", "surplus_rows", *metric_to_finding
    )
