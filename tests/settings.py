"""Spark settings for the tests."""

from metricworks.session import ROWS_PER_TASK

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with DST exposes incorrect conversions of timezone-naive timestamps.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Tests run many tiny queries, for which full JIT compilation costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

# Force small tables through the code paths used for large tables.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_TASK: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
