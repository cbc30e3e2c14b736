"""Logistic regression model that predicts which listings will be slow to sell.

The strongest predictor is a price above the local average, so the model stores a lookup table of
price per square metre by locality alongside its coefficients. Scoring uses only native column
expressions.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    rint,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import alias_columns
from metricworks.operators import distribution
from metricworks.operators.distribution import Distribution
from metricworks.operators.joins import join_lookup
from metricworks.operators.reshape import melt
from metricworks.operators.significance import Comparison, mann_whitney_test
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.published import PublishedTable
from metricworks.sources.schemas import FLAT_LISTINGS
from metricworks.sources.scratch import materialize

MODEL_TABLE = "slow_sale_model"
# Clip features to these quantiles to limit the effect of data entry errors without dropping rows.
_CLIP_QUANTILES = (0.02, 0.98)
# Pseudo-count used to smooth each locality's mean price towards the global median.
_PRIOR_LISTINGS = 1
_REGULARISATION = 1e-3
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def listing_slow_sale_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    train_before: date = date(2018, 1, 1),
    slow_days: int = 90,
) -> DataFrame:
    """Train the slow-sale model on older closed listings, then score newer and open listings.

    Publishes the model as ``slow_sale_model`` and the scores as ``slow_sale_scores``. The report
    includes the ROC AUC on the scored listings that have a known label.
    """
    job_output = JobOutput(spark, output)
    listings = FLAT_LISTINGS.read(spark, source).withColumn(
        "is_slow", col("days_exposition") > slow_days
    )
    is_training = isnotnull("is_slow") & (col("first_day_exposition") < train_before)
    model = SlowSaleModel.fit(listings.filter(is_training))
    model.save(job_output.table(MODEL_TABLE))
    scored_listings = model.score(listings.filter(~is_training))
    scores = job_output.publish(
        "slow_sale_scores",
        scored_listings.select("listing_id", "is_slow", "slow_probability"),
    )
    job_output.report(
        "listing_slow_sale_model", weights=model.weights, **_evaluate_holdout(scores)
    )
    return scores


def listing_slow_sale_scores(
    spark: SparkSession, source: Source, *, model_output: str
) -> DataFrame:
    """Score open listings with the model previously saved to ``model_output``."""
    model = SlowSaleModel.load(JobOutput(spark, model_output).table(MODEL_TABLE))
    open_listings = FLAT_LISTINGS.read(spark, source).filter(isnull("days_exposition"))
    return model.score(open_listings).select("listing_id", "slow_probability")


@dataclass(frozen=True)
class FeatureRange:
    """A feature's clipping bounds and median, computed from the training set."""

    low: float = 0.0
    median: float = 0.0
    high: float = 0.0

    def tame(self, value: Column) -> Column:
        """Impute nulls with the median and clip the value to ``[low, high]``."""
        imputed = coalesce(value, lit(self.median))
        return least(greatest(imputed, lit(self.low)), lit(self.high))


@dataclass(frozen=True)
class SlowSaleModel:
    """A fitted slow-sale classifier. ``intercept`` is None if the training set was empty."""

    ranges: dict[str, FeatureRange]
    localities: DataFrame
    intercept: float | None = None
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame) -> SlowSaleModel:
        """Fit the model on listings with the boolean label ``is_slow``."""
        ranges = _compute_feature_ranges(train_df)
        localities = materialize(
            _compute_city_stats(train_df, ranges["log_unit_price"])
        )
        model = cls(ranges, localities)
        n_total, n_slow = localities.agg(
            F.sum("local_listings"), F.sum("local_slow")
        ).first()
        if not n_total:
            return model
        if n_slow in (0, n_total):
            return replace(
                model, intercept=math.log((n_slow + 1) / (n_total - n_slow + 1))
            )

        features = model._features()
        assembled_df = model._with_localities(train_df).select(
            array_to_vector(array(*features.values())).alias("features"),
            col("is_slow").cast("double").alias("label"),
        )
        lr_model = LogisticRegression(
            regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(assembled_df)
        weights = dict(zip(features, lr_model.coefficients.toArray().tolist()))
        return replace(model, intercept=lr_model.intercept, weights=weights)

    @classmethod
    def load(cls, table: PublishedTable) -> SlowSaleModel:
        """Load the latest model version from ``table``."""
        localities = table.read()
        properties = table.properties
        ranges = {
            name: FeatureRange(**bounds)
            for name, bounds in properties["ranges"].items()
        }
        return cls(ranges, localities, properties["intercept"], properties["weights"])

    def save(self, table: PublishedTable) -> None:
        """Save the locality lookup and model parameters as a single version of ``table``."""
        table.replace(
            self.localities,
            ranges={name: asdict(bounds) for name, bounds in self.ranges.items()},
            intercept=self.intercept,
            weights=self.weights,
        )

    def score(self, listings: DataFrame) -> DataFrame:
        """Add ``slow_probability`` to every listing."""
        features = self._features()
        log_odds = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept).cast("double"),
        )
        probability = (1 / (1 + exp(-log_odds))).alias("slow_probability")
        return self._with_localities(listings).select(*listings.columns, probability)

    def _with_localities(self, listings: DataFrame) -> DataFrame:
        return join_lookup(
            listings, self.localities, ["city"], "left", spread_by="listing_id"
        )

    def _features(self) -> dict[str, Column]:
        clipped = {
            name: self.ranges[name].tame(expr)
            for name, expr in _numeric_features().items()
        }
        return {
            **clipped,
            "price_above_local": zeroifnull(
                clipped["log_unit_price"] - col("local_price")
            ),
            "log_local_listings": log1p(zeroifnull("local_listings")),
            "is_town": equal_null("settlement_type", lit("town")).cast("double"),
        }


def _numeric_features() -> dict[str, Column]:
    """Return the numeric feature expressions. Logs of non-positive values are null (missing)."""
    return {
        "log_unit_price": log(ratio("last_price", "total_area")),
        "log_area": log("total_area"),
        "rooms": col("rooms").cast("double"),
        "log_airport_distance": log("airports_nearest"),
    }


def _compute_feature_ranges(train_df: DataFrame) -> dict[str, FeatureRange]:
    features_df = train_df.select(*alias_columns(_numeric_features()))
    feature_values = melt(
        features_df, features_df.columns, [], "name", "value", "double"
    ).dropna()
    # Two decimal places are precise enough for clipping and keep the frequency table small.
    rounded_dist = Distribution.of(
        feature_values, rint(col("value") * 100) / 100, ["name"]
    )
    lower_quantile, upper_quantile = _CLIP_QUANTILES
    bounds_df = rounded_dist.summarize(
        low=distribution.discrete_quantile(lower_quantile),
        median=distribution.discrete_quantile(0.5),
        high=distribution.discrete_quantile(upper_quantile),
    )
    ranges = {
        name: FeatureRange(*quantiles) for name, *quantiles in bounds_df.collect()
    }
    return {name: ranges.get(name, FeatureRange()) for name in features_df.columns}


def _compute_city_stats(train_df: DataFrame, price_range: FeatureRange) -> DataFrame:
    log_price = price_range.tame(_numeric_features()["log_unit_price"])
    listing_count = count("*")
    smoothed_mean = (F.sum(log_price) + _PRIOR_LISTINGS * price_range.median) / (
        listing_count + _PRIOR_LISTINGS
    )
    return train_df.groupBy("city").agg(
        smoothed_mean.alias("local_price"),
        listing_count.alias("local_listings"),
        count_if("is_slow").alias("local_slow"),
    )


def _evaluate_holdout(scores: DataFrame) -> dict[str, float | None]:
    """Return holdout class counts and ROC AUC, computed as Mann-Whitney U / (n_a * n_b)."""
    labelled_scores = scores.filter(isnotnull("is_slow"))
    u_test = mann_whitney_test(
        labelled_scores, "slow_probability", Comparison("is_slow", True, False)
    )
    metrics = u_test.select(
        col("n_a").alias("held_out_slow"),
        col("n_b").alias("held_out_quick"),
        ratio(ratio("u_statistic", "n_a"), "n_b").alias("held_out_auc"),
    )
    return metrics.first().asDict()
