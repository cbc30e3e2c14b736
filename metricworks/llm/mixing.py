"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from metricworks.functions.columns import alias_columns
from metricworks.llm.tables import pack_row, text_or_empty
from metricworks.operators.joins import join_lookup, join_group_summary
from metricworks.operators.ordering import (
    range_partitioned_running_totals,
    running_totals,
)
from metricworks.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimals add up exactly, so no document gains or loses a copy to rounding or partitioning.
_COPIES_TYPE = "decimal(18,9)"
# Rows that agree in all of these are one document listed several times.
_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """How many words a mix takes from each source.

    ``weights`` maps sources to weights, others getting none, or is a pattern that repeats over the
    sources in code-point order, null last. The sources share ``budget`` times the corpus's words.
    None gives more than ``max_repeats`` times its own words, and what it cannot give is shared
    among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per document with the number of ``copies`` that the mix takes of it.

    Also returns ``doc_id``, ``source``, ``size`` in words, and the source's ``source_size`` and
    ``target``. A document is expected ``target / source_size`` times. Expectations are summed along
    the source from one random offset, and each whole number passed gives a copy. Documents stand in
    order of size, so a source misses its target by less than its largest document.

    Null text has size 0, null is a source and an id like any other, and a source without words
    gives nothing. Ties in size fall in an order drawn from the seed, so reruns agree however the
    rows are partitioned. Repeated rows are one document. A text of any length is counted and taken
    whole, other columns are ignored, and an empty table gives no rows. Runs jobs when called.
    """
    return _build_plan(docs, recipe).drop("text_hash")


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mixed corpus: each document's row, unchanged, as many times as ``plan_mix`` takes it."""
    # With keys that are never null, one shuffle both merges repeated rows and meets the plan.
    keys = {"id": zeroifnull("doc_id"), "hash": xxhash64(*_DOCUMENT_KEY)}
    copies = (
        _build_plan(docs, recipe)
        .filter(col("copies") > 0)
        .select(*alias_columns(keys), "copies")
    )
    rows = (
        pack_row(docs, *_document_key_columns())
        .select(*alias_columns(keys), "row")
        .repartition(*keys)
    )
    taken = rows.dropDuplicates(list(keys)).join(materialize(copies), list(keys))
    return taken.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Resharing ends at one level of words per unit of weight. With the sources in the order in which
    they fill up, each proposes the level that would hold if those before it were full, and the
    highest proposal is the true level. This needs no iteration, however many sources there are.
    """
    one = lit(1)
    ranked = running_totals(
        sizes.withColumn("one", one), ["one", "source_size"], ["source"]
    )
    cap, weight = col("cap"), col("weight")
    sources = ranked.select(
        "source",
        "source_size",
        (col("source_size") * float(recipe.max_repeats)).alias("cap"),
        (col("source_size_total") * float(recipe.budget)).alias("budget"),
        _source_weight(recipe.weights, col("one_through") - 1).alias("weight"),
    ).withColumn("full_at", try_divide(cap, weight))
    summed = running_totals(sources, ["cap", "weight"], ["full_at", "source"])
    words_left = col("budget") - (col("cap_through") - cap)
    weight_left = col("weight_total") - (col("weight_through") - weight)
    level = summed.agg(F.max(when(weight > 0, words_left / weight_left)).alias("level"))
    target = least(cap, weight * zeroifnull("level"))
    return join_group_summary(summed, level).select(
        "source", "source_size", target.alias("target")
    )


def _build_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    sized = materialize(
        docs.select(*_document_key_columns(), size.alias("size")).distinct()
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, recipe))
    seed = lit(recipe.seed)
    expected = join_lookup(
        sized, targets, ["source"], match_nulls=True, spread_by="doc_id"
    ).select(
        "*",
        zeroifnull(try_divide("target", "source_size"))
        .cast(_COPIES_TYPE)
        .alias("expected"),
        xxhash64(seed, *_DOCUMENT_KEY).alias("draw"),
    )
    summed = range_partitioned_running_totals(
        expected, ["expected"], ["size", "draw", "doc_id"], ["source"]
    )
    offset = (pmod(xxhash64(seed, "source"), lit(10**9)) / 10**9).cast(_COPIES_TYPE)
    reached = col("expected_through") + offset
    copies = (floor(reached) - floor(reached - col("expected"))).cast("bigint")
    return summed.select(
        *_DOCUMENT_KEY, "size", "source_size", "target", copies.alias("copies")
    )


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), col("source"), xxhash64(text_or_empty()).alias("text_hash")]


def _source_weight(
    weights: Mapping[str | None, float] | Sequence[float], rank: Column
) -> Column:
    if not isinstance(weights, Mapping):
        pattern = lit([float(weight) for weight in weights])
        return get(pattern, (rank % len(weights)).cast("int"))
    names = [name for name in weights if name is not None]
    named = map_from_arrays(
        lit(names).cast("array<string>"),
        lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    listed = coalesce(try_element_at(named, "source"), lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(listed)
