"""Readouts for experiments that measure conversion to purchase soon after registration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    zeroifnull,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.dates import elapsed_days
from metricworks.functions.power import sample_size
from metricworks.operators.adjustment import StratifiedFit, fit_stratified_odds
from metricworks.operators.assignment import drop_mixed_units, drop_mixed_units_observed
from metricworks.operators.attribution import AttributionWindow
from metricworks.operators.joins import join_group_summary
from metricworks.operators.reshape import explode_labelled_rows
from metricworks.operators.segments import percent_of_group, group_total
from metricworks.operators.significance import (
    Comparison,
    proportion_test,
    with_proportion_test,
)
from metricworks.plans.conversion.enrolment import (
    ARM_KEY,
    CONTROL,
    count_users_per_arm,
    classify_participants,
    join_enrolled_devices,
)
from metricworks.plans.conversion.events import REGISTRATION, EventLog
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import AB_PARTICIPANTS
from metricworks.sources.scratch import materialize

EXPERIMENT = "checkout_test"
TREATMENT = "B"
GOAL = "purchase"
FUNNEL_STEPS = (REGISTRATION, "login", "product_page", "product_cart", GOAL)
WINDOW_DAYS = 7


def after_registration(days: int) -> AttributionWindow:
    """Return an attribution window that starts at each user's earliest registration."""
    return AttributionWindow(
        "user_id", "event_dt", col("event_name") == REGISTRATION, days
    )


def attribution_window_events(
    spark: SparkSession,
    source: Source,
    *,
    days: int = WINDOW_DAYS,
    cleaned: str | None = None,
) -> DataFrame:
    """Return participants' cleaned events in the attribution window, with account age in days.

    A fixed window length makes users comparable regardless of when they registered.
    """
    enrolled_users = AB_PARTICIPANTS.read(spark, source).select("user_id").distinct()
    log = EventLog.read(spark, source, cleaned)
    window = after_registration(days)
    window_starts = log.without_heavy_users(window.openings(log.actions)).join(
        enrolled_users, "user_id"
    )
    return (
        window.events_inside(log.actions, materialize(window_starts))
        .distinct()
        .withColumnRenamed("opened_at", "registration_dt")
        .withColumn("lifetime_days", elapsed_days("registration_dt", "event_dt"))
    )


def conversion_experiment_plan(
    spark: SparkSession,
    source: Source,
    *,
    gain: float = 0.03,
    alpha: float = 0.05,
    power: float = 0.8,
    goal: str = GOAL,
    days: int = WINDOW_DAYS,
    cleaned: str | None = None,
) -> DataFrame:
    """Check whether each experiment has enough users to detect a lift over its control rate.

    ``gain`` is the absolute minimum detectable effect: 0.03 takes a rate of 30% to 33%. If the
    smallest arm is below the required sample size, the test is underpowered and a non-significant
    result is inconclusive. An arm whose users were all removed by cleaning has size 0.
    """
    participants = AB_PARTICIPANTS.read(spark, source)
    log = EventLog.read(spark, source, cleaned)
    units = _with_outcome(
        drop_mixed_units(classify_participants(participants)), log, goal, days
    )
    required_size = sample_size(
        "control_rate", col("control_rate") + gain, alpha, power
    )
    return (
        count_users_per_arm(units, participants, rate=avg(col("converted").cast("int")))
        .groupBy("ab_test")
        .agg(
            F.max(when(col("test_group") == CONTROL, col("rate"))).alias(
                "control_rate"
            ),
            F.min("users").alias("smallest_arm"),
        )
        .withColumn("needed_per_arm", ceil(required_size))
        .withColumn("enough_users", col("smallest_arm") >= col("needed_per_arm"))
    )


def conversion_experiment_readout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    experiment: str = EXPERIMENT,
    goal: str = GOAL,
    days: int = WINDOW_DAYS,
    alpha: float = 0.05,
    planned_baseline: float = 0.30,
    planned_gain: float = 0.03,
    cleaned: str | None = None,
) -> DataFrame:
    """Run a one-sided proportion test of whether arm B has a higher conversion rate than arm A.

    Contaminated users are excluded. Heavy users and users with no events stay in the sample as
    non-converters. ``enough_users`` checks both arms against the sample size required to detect
    ``planned_gain`` over ``planned_baseline``. Publishes the test result and each arm's device
    distribution. The report also includes the removal counts from cleaning.
    """
    job_output = JobOutput(spark, output)
    participants = AB_PARTICIPANTS.read(spark, source)
    log = EventLog.read(spark, source, cleaned)
    classified_users = classify_participants(
        participants, enrolled=bool_or(_in_experiment(experiment))
    )
    clean_units, contamination_observation = drop_mixed_units_observed(
        classified_users.filter("enrolled")
    )
    units = materialize(clean_units)

    comparison = Comparison("test_group", CONTROL, TREATMENT, "less", alpha)
    test_result = proportion_test(
        _with_outcome(units, log, goal, days), "converted", comparison
    )
    required_size = sample_size(
        lit(planned_baseline), lit(planned_baseline + planned_gain), alpha
    )
    readout = test_result.select(
        col("n_a").alias("users_a"),
        col("n_b").alias("users_b"),
        col("successes_a").alias("converters_a"),
        col("successes_b").alias("converters_b"),
        "rate_a",
        "rate_b",
        "z_statistic",
        "p_value",
        "reject",
        (least("n_a", "n_b") >= required_size).alias("enough_users"),
    )
    published = job_output.publish_all(
        conversion_verdict=readout,
        conversion_device_mix=_device_distribution(units, participants),
    )
    job_output.report(
        "conversion_experiment_readout",
        experiment=experiment,
        **log.removals(),
        contaminated_users_removed=contamination_observation.get["units"],
        verdict=published["conversion_verdict"].first().asDict(),
        device_mix=job_output.for_report("conversion_device_mix"),
    )
    return published["conversion_verdict"]


def conversion_tests_by_segment(
    spark: SparkSession,
    source: Source,
    *,
    goal: str = GOAL,
    days: int = WINDOW_DAYS,
    alpha: float = 0.05,
    cleaned: str | None = None,
) -> DataFrame:
    """Test each treatment arm against its control, per device, across all experiments.

    The p-values are not corrected for multiple comparisons, so treat the results as exploratory.
    """
    participants = AB_PARTICIPANTS.read(spark, source)
    log = EventLog.read(spark, source, cleaned)
    units = _with_outcome(
        drop_mixed_units(classify_participants(participants)), log, goal, days
    )
    segment_counts = (
        join_enrolled_devices(units, participants.dropna(subset="device"))
        .groupBy(*ARM_KEY, "device")
        .agg(count("*").alias("n_b"), count_if("converted").alias("successes_b"))
    )
    is_control = col("test_group") == CONTROL
    control_totals = {
        f"{metric}_a": group_total(
            when(is_control, col(f"{metric}_b")).otherwise(0), ["ab_test", "device"]
        )
        for metric in ("n", "successes")
    }
    comparison = Comparison("test_group", CONTROL, TREATMENT, "less", alpha)
    return with_proportion_test(
        segment_counts.withColumns(control_totals).filter(~is_control), comparison
    ).select(
        *ARM_KEY,
        "device",
        col("n_b").alias("users"),
        col("successes_b").alias("converters"),
        col("n_a").alias("control_users"),
        col("successes_a").alias("control_converters"),
        "lift",
        "z_statistic",
        "p_value",
        "reject",
        "sample_ok",
    )


def conversion_funnel_by_arm(
    spark: SparkSession,
    source: Source,
    *,
    days: int = WINDOW_DAYS,
    cleaned: str | None = None,
) -> DataFrame:
    """Count users per arm at each purchase funnel step, to show which steps a change affects.

    This is an open funnel: the shop lets users skip steps, so earlier steps are not required.
    """
    units = drop_mixed_units(classify_participants(AB_PARTICIPANTS.read(spark, source)))
    conversions = _find_conversions(
        units, EventLog.read(spark, source, cleaned), FUNNEL_STEPS, days
    )
    user_step_flags = conversions.groupBy("user_id").agg(
        *[bool_or(col("goal") == step).alias(step) for step in FUNNEL_STEPS]
    )
    arm_counts = (
        units.join(user_step_flags, "user_id", "left")
        .groupBy(*ARM_KEY)
        .agg(
            count("*").alias("size"),
            *[count_if(step).alias(step) for step in FUNNEL_STEPS],
        )
    )
    step_columns = {
        step: {
            "step_no": lit(step_no),
            "users": col(step),
            "arm_share": ratio(step, "size"),
        }
        for step_no, step in enumerate(FUNNEL_STEPS, 1)
    }
    return explode_labelled_rows(arm_counts, "step", step_columns, keep=ARM_KEY)


def conversion_adjusted_effect(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    experiment: str = EXPERIMENT,
    goal: str = GOAL,
    days: int = WINDOW_DAYS,
    cleaned: str | None = None,
) -> DataFrame:
    """Estimate arm B's odds ratio, controlling for device in case the arms are imbalanced.

    Returns the terms of a logistic model fitted on users with exactly one known device. The first
    device in sort order is the reference category. Terms without a finite estimate are null. The
    report records convergence of the full fit (all terms) and of the treatment term separately.
    """
    participants = AB_PARTICIPANTS.read(spark, source)
    log = EventLog.read(spark, source, cleaned)
    single_device = when(F.min("device") == F.max("device"), F.min("device"))
    units = drop_mixed_units(classify_participants(participants, device=single_device))
    eligible_units = units.filter(_in_experiment(experiment)).dropna(subset="device")
    fit = fit_stratified_odds(
        _with_outcome(eligible_units, log, goal, days),
        "device",
        col("test_group") == TREATMENT,
        col("converted"),
    )
    JobOutput(spark, output).report(
        "conversion_adjusted_effect",
        experiment=experiment,
        converged=fit.converged,
        arm_converged=fit.odds_ratio is not None,
        newton_steps=fit.steps,
    )
    return _model_terms(fit)


def _in_experiment(experiment: str) -> Column:
    return (col("ab_test") == experiment) & col("test_group").isin(CONTROL, TREATMENT)


def _find_conversions(
    units: DataFrame, log: EventLog, goals: Sequence[str], days: int
) -> DataFrame:
    conversions = after_registration(days).goals_reached(
        log.actions, "event_name", goals, among=units
    )
    return log.without_heavy_users(conversions)


def _with_outcome(units: DataFrame, log: EventLog, goal: str, days: int) -> DataFrame:
    conversions = _find_conversions(units, log, [goal], days)
    return units.join(conversions, "user_id", "left").withColumn(
        "converted", isnotnull("goal")
    )


def _device_distribution(units: DataFrame, participants: DataFrame) -> DataFrame:
    return (
        join_enrolled_devices(units, participants.dropna(subset="device"))
        .groupBy(*ARM_KEY, "device")
        .agg(count("*").alias("user_count"))
        .withColumn("device_percent", percent_of_group("user_count", ARM_KEY))
    )


def _model_terms(fit: StratifiedFit) -> DataFrame:
    fit_summary = fit.strata.agg(
        zeroifnull(F.sum("units")).alias("all_units"),
        zeroifnull(F.sum("treated")).alias("all_treated"),
        F.min("stratum").alias("base_device"),
        min_by("base_odds", "stratum").alias("intercept"),
    )
    shared_terms = {
        "intercept": {"unit_count": col("all_units"), "odds_ratio": col("intercept")},
        "arm_b": {"unit_count": col("all_treated"), "odds_ratio": lit(fit.odds_ratio)},
    }
    device_terms = (
        join_group_summary(fit.strata, fit_summary)
        .filter(col("stratum") != col("base_device"))
        .select(
            concat(lit("device_"), "stratum").alias("term"),
            col("units").alias("unit_count"),
            ratio("base_odds", "intercept").alias("odds_ratio"),
        )
    )
    return explode_labelled_rows(fit_summary, "term", shared_terms).unionByName(
        device_terms
    )
