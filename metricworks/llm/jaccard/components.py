"""Connected components by alternating star contractions, after Kiveris et al. (2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
)

from metricworks.functions.columns import alias_columns
from metricworks.operators.joins import join_lookup
from metricworks.sources.scratch import materialize, materialize_observed


def connected_components(links: DataFrame) -> DataFrame:
    """Each ``node`` with the ``component``, its smallest reachable node, if that is another.

    ``links`` has two columns of ids. The edges never grow in number, a long chain takes about the
    logarithm of its length in passes, and a node's neighbours are never gathered in one place.
    Every pass is stored. Runs jobs when called.
    """
    edges = _materialize_edges(links)
    for contract in cycle([_large_star, _small_star]):
        # The graph is done when every node that has a smaller neighbour has no other.
        least, found = materialize_observed(
            _smallest_neighbours(edges), unfinished=count_if(col("degree") > 1)
        )
        if not found["unfinished"]:
            return edges.toDF("node", "component")
        edges = _materialize_edges(contract(edges, least.drop("degree")))


def merge_set_components(linked: DataFrame, **aggregates: Column) -> DataFrame:
    """One row per ``set_id``, whose ``root`` is now the smallest set that it reaches at all.

    Most components lie within one task. Only the roots that a set joins across tasks go on to the
    search for components. ``aggregates`` over each set's rows are added.
    """
    roots = collect_set("root").alias("roots")
    per_set = materialize(
        linked.groupBy("set_id").agg(
            roots, F.min("root").alias("node"), *alias_columns(aggregates)
        )
    )
    components = connected_components(per_set.select("node", explode("roots")))
    return join_lookup(
        per_set, components, ["node"], "left", spread_by="set_id"
    ).select("set_id", coalesce("component", "node").alias("root"), *aggregates)


def _materialize_edges(links: DataFrame) -> DataFrame:
    ends = links.toDF("one", "other").filter(col("one") != col("other"))
    ordered = ends.select(greatest("one", "other"), F.least("one", "other"))
    return materialize(ordered.toDF("high", "low").distinct())


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Each ``node`` that has a smaller neighbour, with the ``least`` of them and its ``degree``."""
    return (
        edges.select("low", explode(array("low", "high")).alias("node"))
        .groupBy("node")
        .agg(F.min("low").alias("least"), count("*").alias("degree"))
        .filter(col("least") < col("node"))
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Hand each node's larger neighbours over to its smallest one."""
    joined = join_lookup(
        edges.toDF("other", "node"), least, ["node"], "left", spread_by="other"
    )
    return joined.select("other", coalesce("least", "node"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Hand each node and its smaller neighbours over to the smallest of them."""
    joined = join_lookup(
        edges.toDF("node", "other"), least, ["node"], spread_by="other"
    )
    return joined.select(explode(array("node", "other")), "least")
