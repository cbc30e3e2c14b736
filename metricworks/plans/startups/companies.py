"""Extract companies from a denormalised export with one row per company and funding round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from metricworks.functions.columns import ColumnOrName
from metricworks.functions.text import normalize_text, parse_date
from metricworks.operators.duplicates import keep_first
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import COMPANY_ROUNDS

_COMPANY_COLUMNS = (
    "company_name",
    "category_code",
    "status",
    "founded_at",
    "closed_at",
    "web_domain",
    "network_username",
    "country_code",
    "investment_rounds",
    "funding_rounds",
    "funding_total",
    "milestones",
)
_COMPANY_DATES = ("founded_at", "closed_at")


def read_export(spark: SparkSession, source: Source) -> DataFrame:
    """Read the export, filling a null ``company_id`` with the funding round's company ID."""
    export_df = COMPANY_ROUNDS.read(spark, source)
    return export_df.withColumn(
        "company_id", coalesce("company_id", "company_id_incomplete")
    )


def extract_companies(
    export_df: DataFrame, *columns: ColumnOrName, orphans: Observation | None = None
) -> DataFrame:
    """Deduplicate by company, keeping the given columns of its first row, as later rows may differ.

    Once the result is written, ``orphans`` holds the ``lines_without_company`` count.
    """
    projected = export_df.select("company_id", "line_no", *columns)
    first_rows = keep_first(projected, ["company_id"], "line_no", _lines=count("*"))
    if orphans is not None:
        first_rows = first_rows.observe(
            orphans, _count_lines_without_company(col("_lines"))
        )
    return first_rows.filter(isnotnull("company_id")).drop("_lines")


def extract_market_participants(
    export_df: DataFrame, *columns: ColumnOrName, orphans: Observation | None = None
) -> DataFrame:
    """Like ``extract_companies``, but only those that raised funding, invested or were acquired."""
    is_participant = (
        (col("investment_rounds") > 0)
        | (col("funding_rounds") > 0)
        | (normalize_text("status") == "acquired")
    )
    flagged = extract_companies(
        export_df, *columns, is_participant.alias("takes_part"), orphans=orphans
    )
    return flagged.filter("takes_part").drop("takes_part")


def startup_companies_split(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the export into ``companies`` and ``funding_rounds`` tables and return ``companies``.

    The denormalised export repeats each company once per funding round, which biases any
    company-level statistic. The report counts the rows with no company ID.
    """
    job_output = JobOutput(spark, output)
    export_df = read_export(spark, source)
    orphans = Observation()
    observed = export_df.observe(orphans, _count_lines_without_company(lit(1)))
    published = job_output.publish_all(
        companies=_build_company_table(export_df),
        funding_rounds=_build_funding_round_table(observed),
    )
    job_output.report("startup_companies_split", **orphans.get)
    return published["companies"]


def startup_funding_rounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the export's funding rounds, each with its company ID and a parsed date."""
    return _build_funding_round_table(read_export(spark, source))


def _count_lines_without_company(line_count: Column) -> Column:
    return zeroifnull(F.sum(when(isnull("company_id"), line_count))).alias(
        "lines_without_company"
    )


def _build_company_table(export_df: DataFrame) -> DataFrame:
    company_rows = export_df.filter(isnotnull("company_id"))
    companies = keep_first(
        company_rows.select(
            "company_id", "line_no", *_COMPANY_COLUMNS, "funding_round_id"
        ),
        ["company_id"],
        "line_no",
        round_lines=count("funding_round_id"),
    ).drop("funding_round_id")
    cleaned_cols = {
        name: parse_date(name) if name in _COMPANY_DATES else normalize_text(name)
        for name, data_type in companies.dtypes
        if data_type == "string"
    }
    return companies.withColumns(cleaned_cols)


def _build_funding_round_table(export_df: DataFrame) -> DataFrame:
    return export_df.filter(isnotnull("funding_round_id")).select(
        "line_no",
        "funding_round_id",
        "company_id",
        parse_date("funded_at").alias("funded_at"),
        normalize_text("funding_round_type").alias("funding_round_type"),
        "raised_amount",
        "pre_money_valuation",
        "participants",
        "is_first_round",
        "is_last_round",
    )
