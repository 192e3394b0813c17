"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

Duplicate texts are first collapsed into one shingle set, and a prefix is computed for each set
(:mod:`tallybarn.llm.shingles`). Prefixes are joined on shingle, a pair becomes a candidate once it reaches the lower
of the two sets' required match counts, and candidates are verified against their full sets. Shingles are compared by
64-bit fingerprint.

A cluster of n near duplicates has O(n^2) edges, but n - 1 are enough to connect it, so the join runs in passes. Early
passes index only the few most central sets (hubs) per shingle, which costs a multiple of the number of prefix entries
and connects the large clusters. The final pass indexes everything and skips pairs that are already connected. The
resulting components are identical to those of the full join. As in any exact method, pairwise work is still needed
when many texts all fall just below the similarity threshold; that work is distributed across tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.llm.frames import (
    select_texts_with_id,
    filter_documents_by_id,
    checkpoint_and_release_shuffle,
)
from tallybarn.llm.shingles import build_shingle_sets, compute_text_digests
from tallybarn.operators.components import connected_components
from tallybarn.operators.joins import join_dimension

_HUB_GROWTH_FACTOR = 8


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    max_matches: int = 4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for every row.

    A text's shingle set is its distinct sequences of ``width`` words, split on ASCII whitespace with A-Z lowercased;
    a shorter text is a single shingle. Two texts share an edge if their Jaccard similarity is at least ``threshold``.

    Null and blank texts have empty sets and no edges, and texts are compared in full regardless of length. Duplicate
    rows get the same result. Rows with a null id are dropped. Empty input produces empty output.
    """
    texts, sets, threshold_ratio = _prepare_shingle_sets(
        documents, threshold, width, max_matches, block_bytes
    )
    set_components = _join_component_ids(
        sets.select("wording", "node", "size"),
        _find_components(sets.filter("prefix > 0"), threshold_ratio),
    )
    members = checkpoint_and_release_shuffle(
        join_dimension(compute_text_digests(texts), set_components, ["wording"]).select(
            "doc_id", "size", "component"
        )
    )
    representatives = (
        members.filter("size > 0")
        .groupBy("component")
        .agg(F.min("doc_id").alias("leader"))
    )
    return join_dimension(members, representatives, ["component"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return one full row per component of :func:`group_near_duplicates`, keeping the smallest id."""
    return filter_documents_by_id(
        documents,
        group_near_duplicates(documents, threshold, width).filter(
            "doc_id = component_id"
        ),
    )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    max_matches: int = 4,
    block_bytes: int = 8 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct normalised texts, and a mapping from documents to those texts.

    The pairs have ``left_id`` < ``right_id`` and their ``similarity``. The mapping has ``doc_id`` and the
    ``representative_id`` that identifies its text in the pairs. Shingling and edge cases are handled as in
    :func:`group_near_duplicates`; use that function when clusters are too large to list all their pairs.
    """
    texts, sets, threshold_ratio = _prepare_shingle_sets(
        documents, threshold, width, max_matches, block_bytes
    )
    members = checkpoint_and_release_shuffle(
        join_dimension(
            compute_text_digests(texts),
            sets.select("wording", "node", "size"),
            ["wording"],
        )
    )
    representatives = (
        members.filter("size > 0").groupBy("node").agg(F.min("doc_id").alias("leader"))
    )
    sets_with_prefix = sets.filter("prefix > 0")
    entries = _entries(
        sets_with_prefix,
        representatives.withColumnRenamed("leader", "component"),
        threshold_ratio,
    )
    matches = join_dimension(
        entries,
        _prefix_other_columns(entries.filter(_is_indexed())),
        ["shingle"],
        "inner",
    )
    edges = _verify(
        matches.filter(_is_candidate_pair() & _other_sorts_first()),
        sets_with_prefix,
        threshold_ratio,
    )
    return (
        edges.select(
            F.least("a", "b").alias("left_id"),
            F.greatest("a", "b").alias("right_id"),
            "similarity",
        ),
        join_dimension(members, representatives, ["node"]).select(
            "doc_id", F.coalesce("leader", "doc_id").alias("representative_id")
        ),
    )


def _prepare_shingle_sets(
    documents: DataFrame,
    threshold: float,
    width: int,
    max_matches: int,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame, Fraction]:
    if not 0 < threshold <= 1 or width < 1 or max_matches < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and width and max_matches at least 1"
        )
    texts = select_texts_with_id(documents)
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    return (
        texts,
        checkpoint_and_release_shuffle(
            build_shingle_sets(texts, width, threshold_ratio, max_matches, block_bytes)
        ),
        threshold_ratio,
    )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node`` and ``component`` for every set that has an edge.

    Hub passes repeat with more hubs for as long as another one is cheaper than the final exhaustive pass.
    """
    components = sets.select("node", F.col("node").alias("component")).limit(0)
    n_entries = sets.agg(F.sum("prefix")).first()[0]
    if not n_entries:
        return components
    entries = _entries(sets, components, threshold)
    n_hubs = 1
    while True:
        components = _merge_components(
            components, _verify(_find_hub_matches(entries, n_hubs), sets, threshold)
        )
        entries = _entries(sets, components, threshold)
        n_hubs = n_hubs * _HUB_GROWTH_FACTOR
        cells = checkpoint_and_release_shuffle(_find_cross_component_cells(entries))
        n_comparisons = cells.agg(F.sum("rivals")).first()[0]
        if not n_comparisons:
            return components
        if n_comparisons <= n_hubs * n_entries:
            return _merge_components(
                components,
                _verify(_find_remaining_matches(entries, cells), sets, threshold),
            )


def _join_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _entries(sets: DataFrame, components: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one row per prefix shingle.

    ``reach`` is the size of the largest set for which the shingle can be one of the required matches. If it is among
    the first ``matches`` common shingles, the overlap is bounded by those plus all the shingles that follow it.
    """
    prefixes = sets.withColumns(
        {
            "n_shared": F.size("shared"),
            "prefix": F.expr("slice(shared, 1, int(prefix))"),
        }
    )
    max_overlap = F.col("n_shared") - F.greatest(
        F.col("position") - F.col("matches") + 1, F.lit(0)
    )
    max_other_size = F.floor(
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    ) - F.col("size")
    return (
        _join_component_ids(prefixes, components)
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .select(
            "shingle",
            "node",
            "component",
            "size",
            "matches",
            "centrality",
            max_other_size.alias("reach"),
        )
    )


def _is_indexed() -> Column:
    """Check whether an entry belongs in the index.

    The larger set of a pair probes for the smaller, so only entries with ``reach`` >= ``size`` are indexed.
    """
    return F.col("reach") >= F.col("size")


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "shingle"}
    )


def _is_candidate_pair() -> Column:
    return F.expr(
        "component <> other_component AND size <= other_reach AND other_size <= reach"
    )


def _other_sorts_first() -> Column:
    return F.expr("other_size < size OR other_size = size AND other_node < node")


def _find_hub_matches(entries: DataFrame, n_hubs: int) -> DataFrame:
    """Match each entry against the ``n_hubs`` most central sets indexed under its shingle."""
    centrality_window = Window.partitionBy("shingle").orderBy(
        F.desc("centrality"), "node"
    )
    index = entries.filter(_is_indexed()).withColumn(
        "place", F.row_number().over(centrality_window)
    )
    index = index.filter(F.col("place") <= n_hubs).drop("place")
    return join_dimension(
        entries, _prefix_other_columns(index), ["shingle"], "inner"
    ).filter(_is_candidate_pair())


def _find_cross_component_cells(entries: DataFrame) -> DataFrame:
    """Return the size bounds of the indexed entries in each (shingle, component) cell.

    Only shingles found in multiple components are included. ``rivals`` counts the shingle's entries in the other
    components.
    """
    cells = entries.groupBy("shingle", "component").agg(
        F.min(F.when(_is_indexed(), F.col("size"))).alias("size"),
        F.max(F.when(_is_indexed(), F.col("reach"))).alias("reach"),
        F.count("*").alias("own"),
    )
    shingle_totals = entries.groupBy("shingle").agg(
        F.count("*").alias("total"),
        (F.min("component") < F.max("component")).alias("contested"),
    )
    cells = join_dimension(
        cells.filter("size IS NOT NULL"),
        shingle_totals.filter("contested"),
        ["shingle"],
        "inner",
    )
    return cells.select(
        "shingle",
        "component",
        "size",
        "reach",
        (F.col("total") - F.col("own")).alias("rivals"),
    )


def _find_remaining_matches(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Find all cross-component matches, joining an entry to a component's members only if it is within their bounds."""
    probes = join_dimension(
        entries, _prefix_other_columns(cells.drop("rivals")), ["shingle"], "inner"
    )
    probes = (
        probes.filter(_is_candidate_pair())
        .filter("other_size <= size")
        .drop("other_size", "other_reach")
    )
    matches = join_dimension(
        probes,
        _prefix_other_columns(entries.filter(_is_indexed())),
        ["shingle", "other_component"],
        "inner",
    )
    return matches.filter(_is_candidate_pair() & _other_sorts_first())


def _verify(matches: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a component edge (``a``, ``b``) for each pair of sets with enough matches that meets the threshold."""
    candidates = (
        matches.groupBy("node", "other_node", "component", "other_component")
        .agg(
            (F.count("*") >= F.min(F.least("matches", "other_matches"))).alias("enough")
        )
        .filter("enough")
    )
    full_sets = sets.select("node", "size", "shared")
    pairs = join_dimension(
        join_dimension(candidates, full_sets, ["node"], "inner"),
        _prefix_other_columns(full_sets),
        ["other_node"],
        "inner",
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    total_size = F.col("size") + F.col("other_size")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    similarity = (overlap / (total_size - overlap)).alias("similarity")
    return pairs.filter(is_similar).select(
        F.col("component").alias("a"), F.col("other_component").alias("b"), similarity
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node-to-component mapping."""
    edges = checkpoint_and_release_shuffle(edges.select("a", "b"))
    if edges.isEmpty():
        return components
    merged = connected_components(edges)
    component_mapping = merged.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    remapped = join_dimension(
        components.filter("node <> component"), component_mapping, ["component"]
    )
    return checkpoint_and_release_shuffle(
        merged.unionByName(
            remapped.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    )
