"""Cleaning of the video game catalogue, and reports on scores and platforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from metricworks.functions.bands import left_closed_band
from metricworks.functions.columns import any_null
from metricworks.functions.text import normalize_text, parse_number, strip_space
from metricworks.operators.cleaning import impute_group_mean
from metricworks.operators.duplicates import number_exact_duplicates
from metricworks.operators.exact_sums import ExactSums
from metricworks.operators.ordering import top_k
from metricworks.operators.profiling import summarize_row_loss
from metricworks.operators.reshape import explode_labelled_rows
from metricworks.plans.games.ingest import LOADED_CATALOG
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import GAME_CATALOG
from metricworks.sources.scratch import materialize

FIRST_YEAR, LAST_YEAR = 2000, 2013
NO_SCORE = -1
NO_RATING = "Unknown"
# A retired age rating that is not meaningful on the current scale.
_OBSOLETE_RATING = "K-A"
# Columns that must be non-null to identify a release.
_REQUIRED_COLUMNS = ("game_name", "genre", "year_of_release")
# Nullable sales columns, and the grouping keys used for mean imputation.
_IMPUTED_SALES = ["eu_sales", "jp_sales"]
_SALES_GROUP = ["platform", "year_of_release"]
# Score band labels, and the bin edges for user and critic scores.
_SCORE_GROUPS = ("low", "medium", "high")
_SCORE_EDGES = {"user": (0, 3, 8, 10), "critic": (0, 30, 80, 100)}


def game_catalog_prepare(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Publish ``prepared_game_catalog``: the period's releases, typed, complete and deduplicated.

    Missing regional sales are imputed with the mean for the platform and year, missing scores are
    set to -1, and both scores are binned into bands. The report includes the raw table's null
    counts and the number of rows dropped at each step.
    """
    job_output = JobOutput(spark, output)
    raw_games = _read_raw_catalog(spark, source)
    raw_observation = Observation()
    dedup_observation = Observation()
    observed_games = raw_games.observe(
        raw_observation,
        count("*").alias("raw"),
        count_if(~any_null(_REQUIRED_COLUMNS)).alias("complete"),
        *[count_if(isnull(name)).alias(name) for name in raw_games.columns],
    )
    in_period = _released_in(first_year, last_year)
    # Materialize first: metrics observed before a shuffle are lost if no rows reach it.
    complete_games = materialize(observed_games.filter(~any_null(_REQUIRED_COLUMNS)))
    games = _deduplicate_games(complete_games).observe(
        dedup_observation,
        count("*").alias("deduplicated"),
        count_if(in_period).alias("in_period"),
    )
    prepared_games = job_output.publish(
        "prepared_game_catalog", games.filter(in_period)
    )

    row_counts = {
        step: raw_observation.get[step] for step in ("raw", "complete")
    } | dedup_observation.get
    row_loss = summarize_row_loss(
        spark.range(1).select(*[lit(n).alias(step) for step, n in row_counts.items()])
    )
    job_output.report(
        "game_catalog_prepare",
        missing_values={name: raw_observation.get[name] for name in raw_games.columns},
        steps=[step.asDict() for step in row_loss.collect()],
    )
    return prepared_games


def game_catalog_duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List rows that are exact duplicates after cleaning, across all years, for review.

    Deduplication in ``game_catalog_prepare`` drops exactly the rows with ``copy_no`` above 1.
    """
    return number_exact_duplicates(_clean_games(_read_raw_catalog(spark, source)))


def game_sales_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the imputed sales values per platform and year, with known and missing counts.

    The counts indicate reliability: a mean of two values is a weak basis for filling 200 nulls.
    If a group has no known values, the fill value is null and nothing is imputed.
    """
    games = _parse_games(_read_raw_catalog(spark, source)).dropna(subset=_SALES_GROUP)
    return (
        ExactSums.of(games, _IMPUTED_SALES, _SALES_GROUP)
        .totals()
        .select(
            *_SALES_GROUP,
            "column_name",
            col("count").alias("known_count"),
            col("nulls").alias("missing_count"),
            col("mean").alias("fill_value"),
        )
    )


def game_score_bands(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count the period's releases in each user score band and each critic score band."""
    games = _deduplicate_games(_read_raw_catalog(spark, source))
    band_columns = {
        kind: {"score_group": col(f"{kind}_score_group")} for kind in _SCORE_EDGES
    }
    return (
        explode_labelled_rows(
            games.filter(_released_in(first_year, last_year)),
            "score_kind",
            band_columns,
        )
        .groupBy("score_kind", "score_group")
        .agg(count("*").alias("game_count"))
    )


def game_top_platforms(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    top: int = 7,
) -> DataFrame:
    """Return the top platforms by number of releases in the period."""
    platform_counts = (
        _deduplicate_games(_read_raw_catalog(spark, source))
        .filter(_released_in(first_year, last_year) & isnotnull("platform"))
        .groupBy("platform")
        .agg(count("*").alias("game_count"))
    )
    return top_k(platform_counts, top, [desc("game_count"), asc("platform")])


def _read_raw_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw table, falling back to the CSV ingest output with its ``name`` column renamed."""
    if LOADED_CATALOG.is_in(spark, source) and not GAME_CATALOG.is_in(spark, source):
        ingested_games = LOADED_CATALOG.read(spark, source).withColumnRenamed(
            "name", "game_name"
        )
        source = {GAME_CATALOG.name: ingested_games}
    return GAME_CATALOG.read(spark, source)


def _released_in(first_year: int, last_year: int) -> Column:
    return col("year_of_release").between(first_year, last_year)


def _deduplicate_games(raw_games: DataFrame) -> DataFrame:
    band_columns = {
        f"{kind}_score_group": left_closed_band(f"{kind}_score", edges, _SCORE_GROUPS)
        for kind, edges in _SCORE_EDGES.items()
    }
    return _clean_games(raw_games).distinct().withColumns(band_columns)


def _parse_games(raw_games: DataFrame) -> DataFrame:
    numeric_columns = {
        name: parse_number(name) for name in (*_IMPUTED_SALES, "user_score")
    }
    return raw_games.filter(~any_null(_REQUIRED_COLUMNS)).withColumns(numeric_columns)


def _clean_games(raw_games: DataFrame) -> DataFrame:
    """Drop incomplete rows, fill missing values, and normalize text and types.

    Sales are imputed before text normalization and deduplication, so duplicates affect the means.
    """
    imputed_games = impute_group_mean(
        _parse_games(raw_games), _IMPUTED_SALES, _SALES_GROUP
    )
    rating = coalesce(nullif("rating", lit(_OBSOLETE_RATING)), lit(NO_RATING))
    normalized_columns = {
        "game_name": normalize_text("game_name"),
        "genre": normalize_text("genre"),
        "platform": strip_space("platform"),
        "rating": strip_space(rating),
        "year_of_release": col("year_of_release").try_cast("int"),
        "critic_score": coalesce("critic_score", lit(NO_SCORE)).try_cast("int"),
        "user_score": coalesce("user_score", lit(NO_SCORE)),
    }
    return imputed_games.withColumns(normalized_columns)
