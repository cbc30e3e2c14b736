"""Candidate filtering and exact Jaccard verification in tasks of bounded size.

Sets are partitioned into blocks by family (a MinHash blocking key), and large families are split
across several blocks. Within a block, sets with the same size and prefix form a group that is
filtered as a unit. A group probes another block, the host, only if it passes the filters against
that block. Pairs exist only as matrix cells inside a task, and each pair is evaluated once.

In a large family, nearly every set would probe every block. That is required for counting links,
but not for finding components: once a few representatives have connected the blocks, probes within
a component can be skipped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    explode,
    format_string,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from metricworks.llm.batches import segment_ids
from metricworks.llm.jaccard.components import merge_set_components
from metricworks.llm.jaccard.similarity import Similarity
from metricworks.operators.joins import join_lookup
from metricworks.operators.ordering import top_k
from metricworks.sources.scratch import materialize, materialize_observed

# A set occupies one block slot per this many shingles. The "places" column counts slots.
_SHINGLES_PER_SLOT = 2000
# Families with more slots than this are probed by smaller families instead of probing them.
_SMALL_FAMILY_SIZE = 8
_COLUMN_BATCH_SIZE = 4096
# A second pass doubles the stage count, so it only pays off for families with more blocks than this.
_BLOCKS_VISITED_IN_FULL = 16
_REPRESENTATIVES_PER_BLOCK = 6


class Blocks:
    """Materialized ``sets`` and their ``prefixes``, partitioned into blocks of ``block_sets``.

    Both search methods return one row with ``set_id`` and ``root`` for each task in which a set has
    links. The root is reachable from the set, so the rows form the same components as the links.
    """

    def __init__(
        self,
        sets: DataFrame,
        prefixes: DataFrame,
        similarity: Similarity,
        block_sets: int,
    ):
        self._sets = sets
        self._similarity = similarity
        self._block_sets = block_sets
        prefixes = materialize(prefixes)
        is_large = col("places") > min(_SMALL_FAMILY_SIZE, block_sets)
        large_families, metrics = materialize_observed(
            prefixes.groupBy("family").agg(_places()).filter(is_large),
            blocks=zeroifnull(_parts(F.max("places"), block_sets)),
        )
        self._most_blocks = metrics["blocks"]
        self._groups = materialize(_groups(prefixes, large_families, block_sets))

    def all_links(self) -> DataFrame:
        """Verify every candidate pair once. ``partners`` counts the documents linked to a set."""
        singletons = self._groups.withColumns(
            {"component": col("group"), "stays": lit(False)}
        )
        return self._verified(
            _find_candidate_blocks(_explode_prefixes(singletons), self._similarity),
            among_hosts=True,
        )

    def connecting_links(self) -> DataFrame:
        """Verify every candidate pair whose sets are not already known to be connected.

        The first pass verifies each block internally and against a few representatives. In the
        second pass, only sets outside the largest component for each shingle probe other blocks.
        """
        if self._most_blocks <= _BLOCKS_VISITED_IN_FULL:
            return self.all_links()
        representatives = _select_representatives(_explode_prefixes(self._groups))
        known_components = materialize(
            merge_set_components(self._verified(representatives, among_hosts=True))
        )
        labels = (
            self._groups.select("group", explode("members").alias("set_id"))
            .join(known_components, "set_id", "left")
            .select("group", coalesce("root", "set_id").alias("component"))
            .distinct()
        )
        postings = _explode_prefixes(
            materialize(self._groups.drop("members").join(labels, "group"))
        )
        cross_component_shingles = (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("component", "count").alias("largest"),
                F.count("*").alias("components"),
            )
            .filter(col("components") > 1)
        )
        unresolved_postings = join_lookup(
            postings,
            materialize(cross_component_shingles),
            ["shingle"],
            spread_by="group",
        )
        in_largest_component = col("component") == col("largest")
        probes = _find_candidate_blocks(
            unresolved_postings.withColumn("stays", in_largest_component),
            self._similarity,
        )
        return known_components.unionByName(
            self._verified(probes, among_hosts=False).drop("partners")
        )

    def _verified(self, probes: DataFrame, among_hosts: bool) -> DataFrame:
        verify = partial(
            _verify_candidates, similarity=self._similarity, among_hosts=among_hosts
        )
        return (
            self._seats(materialize(probes), among_hosts)
            .join(self._sets, "set_id")
            .groupBy("host", "shift")
            .applyInArrow(
                lambda rows: verify(rows), "set_id bigint, root bigint, partners bigint"
            )
        )

    def _seats(self, probes: DataFrame, among_hosts: bool) -> DataFrame:
        """Return one row per assignment of a set to a verification task."""
        hosts = self._groups.select("group", col("block").alias("host"))
        if not among_hosts:
            hosts = hosts.join(probes.select("host").distinct(), "host", "semi")
        # Salt heavily probed blocks, replicating the host block for each salt value ("shift").
        required_salts = _parts(F.sum("places"), self._block_sets).alias("shifts")
        skewed_hosts = materialize(
            probes.groupBy("host").agg(required_salts).filter(col("shifts") > 1)
        )
        assignments = probes.select("group", "host").unionByName(hosts)
        is_host = col("host") == col("block")
        num_salts = coalesce("shifts", lit(1))
        probe_salt = array(pmod(F.hash("set_id", "host"), num_salts))
        return (
            join_lookup(assignments, skewed_hosts, ["host"], "left", spread_by="group")
            .join(self._groups, "group")
            .withColumn("set_id", explode("members"))
            .withColumn(
                "shift",
                explode(when(is_host, _index_range(num_salts)).otherwise(probe_salt)),
            )
            .withColumn("is_host", is_host)
            .select("host", "shift", "is_host", "group", "set_id", "shared", "prefix")
        )


def _parts(total: Column, part_size: int) -> Column:
    return ceil(total / part_size).cast("int")


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _places() -> Column:
    return F.sum(_parts(col("size"), _SHINGLES_PER_SLOT)).alias("places")


def _groups(
    prefixes: DataFrame, large_families: DataFrame, block_sets: int
) -> DataFrame:
    """Return one row per ``group`` with its ``members``. Block keys sort by family size."""
    family_slots = coalesce("places", lit(1))
    block_index = pmod(xxhash64("set_id"), _parts(family_slots, block_sets))
    block_key = format_string("%012x %016x %x", family_slots, "family", block_index)
    return (
        join_lookup(prefixes, large_families, ["family"], "left", spread_by="set_id")
        .groupBy(block_key.alias("block"), "size", "shared", "prefix")
        .agg(
            F.min("set_id").alias("group"),
            collect_list("set_id").alias("members"),
            _places(),
        )
    )


def _explode_prefixes(groups: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``; ``rest`` counts the shingles from that position on."""
    postings = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    return postings.withColumn("rest", col("shared") - col("position")).drop("prefix")


def _select_representatives(postings: DataFrame) -> DataFrame:
    """Select representative groups for the most frequent prefix shingles of each ``host`` block.

    A shingle's representative (``envoy``) is the group with the highest ``rest / size`` ratio. It
    has the smallest fraction of rarer shingles and is therefore the most likely to link.
    """
    score = struct(col("rest") / col("size"), xxhash64("shingle", "group"))
    representative = max_by(struct("group", "places", "block"), score).alias("envoy")
    shingle_stats = postings.groupBy("shingle").agg(
        representative, F.count("*").alias("groups")
    )
    candidates = (
        postings.select("shingle", col("block").alias("host"))
        .distinct()
        .join(shingle_stats.filter(col("groups") > _SMALL_FAMILY_SIZE), "shingle")
        .filter(col("envoy.block") != col("host"))
        .groupBy("host", "envoy")
        .agg(F.max("groups").alias("groups"))
    )
    selected = top_k(
        candidates, _REPRESENTATIVES_PER_BLOCK, [desc("groups"), asc("envoy")], ["host"]
    )
    return selected.select("envoy.group", "envoy.places", "host")


def _find_candidate_blocks(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``host`` blocks each group must probe for links to other components.

    Of two postings for a shingle, the one in the earlier block probes the other, unless it is
    marked ``stays``. If a shingle is the first that two sets share, their overlap is at most the
    smaller ``rest``. This positional filter is checked against the host's minimum size and maximum
    ``rest`` for the shingle.
    """
    component = col("component")
    inverted_index = postings.groupBy("shingle", col("block").alias("host")).agg(
        F.min("size").alias("host_size"),
        F.max("rest").alias("host_rest"),
        bool_or("stays").alias("host_stays"),
        when(F.min(component) == F.max(component), F.min(component)).alias(
            "host_component"
        ),
    )
    host, block = col("host"), col("block")
    should_probe = (host > block) | col("host_stays") & (host != block)
    may_link = similarity.links(
        least("rest", "host_rest"), col("size"), col("host_size")
    )
    return (
        postings.filter(~col("stays"))
        .join(inverted_index, "shingle")
        .filter(should_probe & may_link & ~equal_null("host_component", component))
        .select("group", "places", "host")
        .distinct()
    )


def _verify_candidates(
    rows: pa.Table, similarity: Similarity, among_hosts: bool
) -> pa.Table:
    rows = rows.sort_by("set_id")
    ids, sizes, shared, copies, is_host = (
        rows[name].to_numpy()
        for name in ("set_id", "size", "shared", "copies", "is_host")
    )
    _, first_rows, group_index = np.unique(
        rows["group"].to_numpy(), return_index=True, return_inverse=True
    )
    max_overlap = np.minimum.outer(shared[first_rows], shared[first_rows])
    group_pairs = similarity.links(
        max_overlap, sizes[first_rows, None], sizes[first_rows]
    )
    group_pairs &= (
        _intersection_sizes(rows["prefix"].combine_chunks(), first_rows, first_rows) > 0
    )

    # Compare host sets with every probe, but with each other at most once (for salt 0 only).
    host_pairs = np.greater.outer(ids, ids) & (
        among_hosts and rows["shift"][0].as_py() == 0
    )
    candidates = (
        group_pairs[np.ix_(group_index, group_index)]
        & is_host
        & (~is_host[:, None] | host_pairs)
    )
    left = np.flatnonzero(candidates.any(axis=1))
    right = np.flatnonzero(candidates.any(axis=0))
    overlaps = _intersection_sizes(rows["shingles"].combine_chunks(), left, right)
    candidates[np.ix_(left, right)] &= similarity.links(
        overlaps, sizes[left, None], sizes[right]
    )

    adjacency = candidates | candidates.T
    result = pa.table(
        {
            "set_id": ids,
            "root": ids[_find_component_roots(adjacency)],
            "partners": adjacency @ copies,
        }
    )
    return result.filter(adjacency.any(axis=1))


def _intersection_sizes(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``."""
    set_indices = np.union1d(left, right)
    selected = sets.take(set_indices)
    values = selected.flatten().to_numpy()
    row_index = segment_ids(selected.value_lengths().to_numpy())
    order = np.argsort(values)
    values = values[order]
    row_index = row_index[order]
    is_first = np.append(True, values[1:] != values[:-1])[: len(values)]
    is_shared = ~(is_first & np.append(is_first[1:], True)[: len(values)])
    column_index = np.cumsum(is_first[is_shared]) - 1
    row_index = row_index[is_shared]

    find_rows = partial(np.searchsorted, set_indices)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_columns = int(column_index.max(initial=-1)) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(column_index, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(set_indices), min(num_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[row_index[batch], column_index[batch] - start] = 1
        overlaps += (incidence[find_rows(left)] @ incidence[find_rows(right)].T).astype(
            np.int64
        )
    left_sizes = sets.value_lengths().to_numpy()[left, None]
    return np.where(np.equal.outer(left, right), left_sizes, overlaps)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node index for each node of a small graph."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
