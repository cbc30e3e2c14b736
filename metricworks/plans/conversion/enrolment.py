"""Experiment setup checks: user assignment, enrolment periods and device mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    lit,
    max_by,
    nullif,
    var_pop,
    when,
)

from metricworks.functions.arithmetic import ratio
from metricworks.functions.columns import alias_columns
from metricworks.functions.probability import chi_square_tail
from metricworks.operators.assignment import (
    audience_overlap,
    classify_units,
    drop_mixed_units,
    size_difference_percent,
    with_overlap_counts,
)
from metricworks.operators.joins import join_lookup
from metricworks.operators.segments import percent_of_group, group_total
from metricworks.plans.conversion.events import REGISTRATION, EventLog
from metricworks.sources.inputs import Source
from metricworks.sources.outputs import JobOutput
from metricworks.sources.schemas import AB_PARTICIPANTS, AB_PLAN

CONTROL = "A"
ARM_KEY = ("ab_test", "test_group")


def classify_participants(participants: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per user with their experiment and arm; ``is_mixed`` flags contamination."""
    return classify_units(participants, "user_id", ARM_KEY, **aggregates)


def count_users_per_arm(
    units: DataFrame, participants: DataFrame, **aggregates: Column
) -> DataFrame:
    """Count ``units`` as ``users`` for every arm in ``participants``, with 0 for empty arms."""
    sizes = units.groupBy(*ARM_KEY).agg(
        count("*").alias("users"), *alias_columns(aggregates)
    )
    return (
        participants.select(*ARM_KEY)
        .distinct()
        .join(sizes, list(ARM_KEY), "left")
        .fillna({"users": 0})
    )


def join_enrolled_devices(users: DataFrame, participants: DataFrame) -> DataFrame:
    """Join each user to every distinct device they enrolled on, including a null device."""
    return users.join(participants.select("user_id", "device").distinct(), "user_id")


def experiment_contaminated_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List users in multiple experiments or arms, who cannot be attributed to a single treatment.

    Publishes them as ``contaminated_users``, and all other enrolments as ``clean_participants``.
    """
    out = JobOutput(spark, output)
    participants = AB_PARTICIPANTS.read(spark, source)
    in_multiple_tests = col("test_count") > 1
    in_multiple_arms = col("max_arms") > 1
    reason = (
        when(in_multiple_tests & in_multiple_arms, "both")
        .when(in_multiple_tests, "several_tests")
        .otherwise("several_arms")
    )
    contaminated = out.publish(
        "contaminated_users",
        participants.groupBy("user_id", "ab_test")
        .agg(count_distinct("test_group").alias("arms"))
        .groupBy("user_id")
        .agg(count("*").alias("test_count"), F.max("arms").alias("max_arms"))
        .filter(in_multiple_tests | in_multiple_arms)
        .withColumn("reason", reason),
    )
    clean_participants = join_lookup(
        participants, contaminated.select("user_id"), ["user_id"], "anti"
    )
    out.publish("clean_participants", clean_participants)
    return contaminated


def experiment_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute user overlap counts for each pair of experiments."""
    overlap = audience_overlap(
        AB_PARTICIPANTS.read(spark, source), "user_id", "ab_test"
    )
    return overlap.withColumnsRenamed(
        {"left": "left_test", "right": "right_test", "shared": "shared_users"}
    )


def experiment_arm_balance(
    spark: SparkSession, source: Source, *, control: str = CONTROL
) -> DataFrame:
    """Compare each arm's size and device mix with the control, excluding contaminated users."""
    participants = AB_PARTICIPANTS.read(spark, source)
    users = drop_mixed_units(
        classify_participants(participants, first_device=F.min("device"))
    )
    # counted_here attributes each user to a single device, so it sums to the arm size.
    device_counts = (
        join_enrolled_devices(users, participants)
        .groupBy(*ARM_KEY, "device")
        .agg(
            count("*").alias("user_count"),
            count_if(equal_null("device", "first_device")).alias("counted_here"),
        )
    )
    control_count = when(col("test_group") == control, col("counted_here"))
    with_arm_sizes = device_counts.withColumns(
        {
            "control_users": group_total(control_count, ["ab_test"]),
            "arm_users": group_total("counted_here", ARM_KEY),
        }
    )
    return with_arm_sizes.dropna(subset="device").select(
        *ARM_KEY,
        "device",
        "user_count",
        percent_of_group("user_count", ARM_KEY).alias("device_percent"),
        "arm_users",
        size_difference_percent("control_users", "arm_users").alias(
            "size_diff_percent"
        ),
    )


def experiment_sample_ratio_check(
    spark: SparkSession, source: Source, *, alpha: float = 0.001
) -> DataFrame:
    """Flag experiments with a sample ratio mismatch (SRM) against an even split.

    A mismatch means that assignment, logging or the removal of contaminated users is biased towards
    an arm, which invalidates the results. An arm with no remaining users counts as size 0. The
    default ``alpha`` is strict because the chi-square test runs on every experiment.
    """
    participants = AB_PARTICIPANTS.read(spark, source)
    arm_count, arm_size = count("*"), col("users")
    chi_square = when(
        arm_count > 1, ratio(arm_count * var_pop(arm_size), avg(arm_size))
    )
    return (
        count_users_per_arm(
            drop_mixed_units(classify_participants(participants)), participants
        )
        .groupBy("ab_test")
        .agg(
            arm_count.alias("arm_count"),
            F.min(arm_size).alias("smallest_arm"),
            F.max(arm_size).alias("largest_arm"),
            chi_square.alias("chi_square"),
        )
        .withColumn("p_value", chi_square_tail(col("chi_square"), col("arm_count") - 1))
        .withColumn("is_mismatched", col("p_value") <= alpha)
    )


def experiment_planned_split_check(
    spark: SparkSession, source: Source, *, alpha: float = 0.001
) -> DataFrame:
    """Test each arm's uncontaminated user count against the planned split, which may be uneven.

    An arm's weight is its latest entry in ``ab_plan``, or 0 if it has none. The chi-square test
    covers arms with positive weight. An experiment is mismatched if that test is significant or any
    other arm has users. Planned arms with no users are included in the result.
    """
    participants = AB_PARTICIPANTS.read(spark, source)
    latest_weight = max_by("weight", "plan_id").alias("weight")
    plan = AB_PLAN.read(spark, source).groupBy(*ARM_KEY).agg(latest_weight)
    observed = col("users")
    weight = col("weight")
    expected = col("expected_users")

    def sum_planned_arms(value: Column) -> Column:
        return group_total(when(weight > 0, value), ["ab_test"])

    planned_size = when(
        weight > 0, weight / sum_planned_arms(weight) * sum_planned_arms(observed)
    ).otherwise(0.0)
    arm_stats = (
        count_users_per_arm(
            drop_mixed_units(classify_participants(participants)), participants
        )
        .join(plan, list(ARM_KEY), "full")
        .fillna({"users": 0, "weight": 0})
        .withColumn("expected_users", planned_size)
        .withColumn(
            "chi_square", sum_planned_arms(ratio((observed - expected) ** 2, expected))
        )
        .withColumn("freedom", nullif(sum_planned_arms(lit(1)) - 1, lit(0)))
        .withColumn("p_value", chi_square_tail(col("chi_square"), col("freedom")))
    )
    has_unplanned_users = group_total(when(weight <= 0, observed), ["ab_test"]) > 0
    is_mismatched = coalesce(
        has_unplanned_users | (col("p_value") <= alpha), lit(False)
    )
    return arm_stats.withColumn("is_mismatched", is_mismatched).drop("freedom")


def experiment_enrolment_periods(
    spark: SparkSession, source: Source, *, cleaned: str | None = None
) -> DataFrame:
    """Return each experiment's registration period and the number of overlapping experiments."""
    participants = AB_PARTICIPANTS.read(spark, source)
    event_log = EventLog.read(spark, source, cleaned)
    registrations = event_log.without_heavy_users(
        event_log.actions.filter(col("event_name") == REGISTRATION)
        .groupBy("user_id")
        .agg(F.min("event_dt").alias("earliest"), F.max("event_dt").alias("latest"))
    )
    periods = (
        participants.select("ab_test", "user_id")
        .distinct()
        .join(registrations, "user_id", "left")
        .groupBy("ab_test")
        .agg(
            count("*").alias("user_count"),
            count("earliest").alias("registered_users"),
            F.min("earliest").alias("first_registration"),
            F.max("latest").alias("last_registration"),
        )
    )
    return with_overlap_counts(
        periods,
        "ab_test",
        "first_registration",
        "last_registration",
        "concurrent_tests",
    )
