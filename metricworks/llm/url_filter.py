"""Host and path allowlists and blocklists, applied by an equi-join on hashed lookup keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from metricworks.llm.tables import pack_row
from metricworks.operators.joins import equi_join, join_lookup
from metricworks.sources.scratch import materialize_observed

ALLOW, BLOCK = "allow", "block"
RULES_DDL = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    key: str = "page_id",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block, and may be of any
    size. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then the longer host, then block. If none matches, ``rule`` is
    null and the verdict is ``default``. A null rule path matches every path, and a null rule host
    matches nothing.

    Each URL is exploded into its host suffixes and path prefixes, limited to the label counts and
    path lengths that occur in the rules. These are joined to the rules on the first
    ``prefix_bytes`` of their SHA-256, and candidate matches are verified against the full digest.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    ``key`` is used to distribute the join; rows with a null or duplicate key still get a verdict.
    URLs may be of any length, empty input gives empty output, and the new columns overwrite
    existing columns with the same names.
    """
    hashed_rules, rule_stats = materialize_observed(
        _hash_rules(rules, prefix_bytes),
        labels=collect_set("labels"),
        lengths=collect_set("path_length"),
        invalid=count_if(isnull("verdict") | ~col("verdict").isin(ALLOW, BLOCK)),
    )
    if rule_stats["invalid"] or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")

    def extract_url_part(group: int) -> Column:
        return coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))

    parsed = pages.withColumns(
        {"host": _ascii_lower(extract_url_part(1)), "path": extract_url_part(2)}
    )
    join_keys = ["key", "host", "path"]
    urls = pack_row(parsed, col(key).alias("key"), "host", "path")
    lookup_keys = _explode_lookup_keys(
        urls.select(*join_keys), rule_stats["labels"], rule_stats["lengths"]
    )
    candidates = join_lookup(
        lookup_keys.withColumn("prefix", substring("digest", 1, prefix_bytes)),
        hashed_rules.select("prefix", "rule_digest", "precedence"),
        ["prefix"],
        spread_by="key",
    )
    best_matches = (
        candidates.filter(col("digest") == col("rule_digest"))
        .groupBy(*join_keys)
        .agg(F.max("precedence").alias("best"))
    )
    output_row = col("row").withField("rule", col("best.rule"))
    output_row = output_row.withField("verdict", coalesce("best.verdict", lit(default)))
    joined = equi_join(urls, best_matches, join_keys, "left", match_nulls=True)
    return joined.select(output_row.alias("row")).select("row.*")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    return rules.filter(isnotnull("host")).select(
        substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        _count_host_labels(host).alias("labels"),
        length(path).alias("path_length"),
        "verdict",
        struct(
            length(rule).alias("length"),
            length(host).alias("host_length"),
            "verdict",
            rule.alias("rule"),
        ).alias("precedence"),
    )


def _explode_lookup_keys(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one row per (host suffix, path prefix) pair, with its ``digest``."""

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return explode(
            F.filter(lit(sorted(values)).cast("array<int>"), lambda n: n <= max_value)
        )

    suffix = call_function("substring_index", col("host"), lit("."), -col("labels"))
    return (
        urls.withColumn(
            "labels", explode_up_to(label_counts, _count_host_labels(col("host")))
        )
        .withColumn("length", explode_up_to(path_lengths, length("path")))
        .select(*urls.columns, _digest(suffix, left("path", "length")).alias("digest"))
    )


def _digest(host: Column, path: Column) -> Column:
    # "?" is a safe separator because it cannot occur in a URL's host or path.
    return unhex(sha2(concat_ws("?", host, path), 256))


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
