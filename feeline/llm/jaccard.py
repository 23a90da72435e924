"""Exact Jaccard similarity self-join on word shingles, with connected components of the matches.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. A probe (a prefix of each set) prunes most classes, which share too few shingles with any other.
   A lossless prefix filter on the full sets assigns the rest to neighbourhoods, so that every
   matching pair (a link) shares at least one.
3. Each neighbourhood is bucketed by set size and split into bounded blocks, and blocks with
   compatible size ranges are paired. In oversized buckets, classes close to a common centroid are
   guaranteed to match. Links in such a clique are counted without pairing its blocks.
4. For each block pair, a task traverses two signature trees together. For each class, it returns
   only the link count and the smallest reachable id.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from feeline.frames import ROWS_BEFORE_CURRENT, extend, over, project, summarize
from feeline.llm.arrays import lengths_to_offsets, row_sums
from feeline.llm.columns import named, text_of
from feeline.llm.components import connected_components
from feeline.llm.runtime import (
    MIN_HOT_DOCUMENTS,
    with_arrow_columns,
    releasing_shuffles,
)
from feeline.llm.shingles import hash_shingle_set, shingle_sets
from feeline.llm.signature_tree import (
    TreeLevel,
    build_overlap_bitmaps,
    find_similar_pairs,
)
from feeline.operators.skew import join_lookup, with_group_totals
from feeline.sources.scratch import stage_to_parquet

_LINKS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "id": pa.int64(), "root": pa.int64(), "n": pa.int64()}
)
_CLIQUES_SCHEMA = pa.schema({"digest": pa.binary(), "clique": pa.int64()})
# Total shingles in a group of classes. The per-class minimum also bounds a block's row count.
_WEIGHT = "sum(greatest(size, 512))"
# A probe extends the shortest lossless prefix by 1 / _PROBE_MARGIN of the set size.
_PROBE_MARGIN = 8


def jaccard_join(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id
    in its connected component; ``class_id``, the smallest id with an identical set; and
    ``n_links``, the number of other rows it matches. Shingles come from ``shingle_sets`` and are
    compared by 64-bit hash. ``block_shingles`` bounds task memory and does not affect the result.
    Cost is linear in the size of a group of exact or very close duplicates. Because every link is
    counted, less similar members are compared with the entire group.

    Rows with null text, no words or a null id match nothing; a null id also gives a null
    component. A duplicate row counts as another copy. Distinct sets with the same class id, which
    is only possible if ids are not unique, share a component. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("need 0 < threshold <= 1 and at least one word per shingle")
    measure = _JaccardKernel(
        shingle_words, Fraction(threshold).limit_denominator(10**6), block_shingles
    )
    texts = docs.select(
        named(id_col).cast("long").alias("id"), text_of(text_col).alias("text")
    )
    with releasing_shuffles(docs.sparkSession):
        sketches = _build_sketches(texts, measure, whole=False)
        members = extend(sketches, digest="IF(id IS NULL, NULL, digest)").drop("probe")
        members = stage_to_parquet(
            _with_totals(members, "digest", class_id="min(id)", copies="count(*)")
        )
        classes = members.where("id = class_id").drop("class_id")
        candidates = stage_to_parquet(
            texts.join(
                _find_candidates(sketches, classes), "id", "left_semi"
            ).distinct()
        )
        neighbours = stage_to_parquet(
            _assign_neighbourhoods(
                _build_sketches(candidates, measure, whole=True), classes
            )
        )
        neighbours = stage_to_parquet(_with_cliques(neighbours, candidates, measure))
        block_pairs = _visits(neighbours, candidates, measure).groupBy(
            "first", "second"
        )
        block_links = block_pairs.applyInArrow(
            lambda pair: measure.link(pair), from_arrow_schema(_LINKS_SCHEMA)
        )
        links = stage_to_parquet(block_links.unionByName(_clique_links(neighbours)))
        components = connected_components(links, "id", "root").toDF(
            "id", "component_id"
        )
        link_counts = summarize(links, ["digest"], n_others="sum(n)")
        class_results = (
            classes.join(components, "id").select("digest", "component_id").distinct()
        )
        class_results = stage_to_parquet(
            class_results.join(link_counts, "digest", "full")
        )
    return project(
        join_lookup(members, class_results, "digest", "id", MIN_HOT_DOCUMENTS),
        doc_id="id",
        n_shingles="size",
        component_id="coalesce(component_id, class_id, id)",
        class_id="coalesce(class_id, id)",
        n_links="coalesce(copies - 1, 0) + coalesce(n_others, 0)",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each component of ``jaccard_join(**options)``.

    All columns are preserved. Rows sharing a retained id are deduplicated to one. Rows with a null
    id or no words match nothing, so they are all kept.
    """
    components = jaccard_join(docs, id_col=id_col, **options)
    canonical_ids = components.where("doc_id = component_id").select("doc_id")
    docs_with_id = docs.where(named(id_col).isNotNull())
    deduplicated = docs_with_id.join(
        canonical_ids.toDF(id_col), id_col, "left_semi"
    ).dropDuplicates([id_col])
    return docs.where(named(id_col).isNull()).unionByName(deduplicated)


@dataclass(frozen=True)
class _JaccardKernel:
    """Join configuration and the computations that run on executors."""

    shingle_words: int
    threshold: Fraction
    block_shingles: int

    @property
    def n_parts(self) -> str:
        """SQL aggregate expression for the number of blocks a group of classes needs."""
        return f"ceil({_WEIGHT} / {self.block_shingles})"

    def sketch(self, texts: pa.Array, whole: bool) -> list:
        """Compute each set's digest, size, required overlap and probe.

        The probe holds the smallest hashes, or the full set if ``whole`` is true. A matching set
        lacks at most ``size - min_overlap`` of the shingles, so a probe longer than that by
        ``margin`` contains the first ``margin`` shared shingles. The two probes therefore share at
        least ``n_needed`` shingles, the margin of the smallest possible matching set.
        """
        rows = []
        for shingles in shingle_sets(texts, self.shingle_words):
            size = len(shingles)
            min_overlap = ceil(size * self.threshold)
            probe = (
                shingles
                if whole
                else shingles[: size - min_overlap + self._margin(size)]
            )
            digest = hash_shingle_set(shingles) if size else None
            rows.append(
                (
                    digest,
                    size,
                    min_overlap if whole else self._margin(min_overlap),
                    probe,
                )
            )
        return list(zip(*rows))

    def clique(self, block: pa.Table) -> pa.Table:
        """Return the classes close to the block's centroid, the shingles present in most classes.

        The intersection of two sets includes every centroid shingle that neither lacks, and their
        union is at most the centroid plus their extra shingles. So any two match if each uses at
        most half of the threshold's slack. This also holds across blocks with the same centroid.
        """
        block, sets = self._classes(block)
        sizes = np.array([len(shingles) for shingles in sets])
        unique = np.unique_all(np.concatenate(sets))
        is_majority = 2 * unique.counts > len(sets)
        centroid = unique.values[is_majority]
        overlap = row_sums(
            is_majority[unique.inverse_indices].astype(np.int64),
            lengths_to_offsets(sizes),
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        distance = denominator * (len(centroid) - overlap) + numerator * (
            sizes - overlap
        )
        clique_ids = np.full(
            len(sets), int.from_bytes(hash_shingle_set(centroid)[:8], signed=True)
        )
        members = pa.table([block["digest"], clique_ids], schema=_CLIQUES_SCHEMA)
        return members.filter(2 * distance <= (denominator - numerator) * len(centroid))

    def link(self, block_pair: pa.Table) -> pa.Table:
        """Compare classes across two blocks, or within one, and return link counts and roots."""
        block_pair, sets = self._classes(block_pair)
        is_second = block_pair["is_second"].to_numpy()
        # Sets with the same minimum hash tend to be similar, so sort each block to share tree nodes.
        order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets], is_second))
        block_pair = block_pair.take(order)
        leaves = TreeLevel.leaves([sets[row] for row in order])
        ids = block_pair["id"].to_numpy()
        copies = block_pair["copies"].to_numpy()
        left, right, offset = leaves, None, 0
        if block_pair["first"][0].as_py() != block_pair["second"][0].as_py():
            offset = np.count_nonzero(~is_second)
            left = leaves.part(slice(offset))
            right = leaves.part(slice(offset, None))
        prior_bitmaps = build_overlap_bitmaps(block_pair["earlier"].to_numpy())

        counts = np.zeros(len(ids), np.int64)
        parents = np.arange(len(ids))
        for a, b in find_similar_pairs(left, right, self.threshold):
            is_new = ~(prior_bitmaps[a] & prior_bitmaps[b + offset]).any(axis=1)
            a, b = a[is_new], b[is_new] + offset
            np.add.at(counts, np.append(a, b), copies[np.append(b, a)])
            _union_pairs(parents, a, b)
        roots = ids.copy()
        np.minimum.at(roots, parents, ids)
        links = pa.table(
            [block_pair["digest"], ids, roots[parents], counts], schema=_LINKS_SCHEMA
        )
        return links.filter(counts > 0)

    def _classes(self, rows: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        """Return one row and shingle set per class; joining on a duplicate id fetches all its texts."""
        sets = shingle_sets(rows["text"].combine_chunks(), self.shingle_words)
        digests = enumerate(rows["digest"].to_pylist())
        indices = list(
            {
                key: row for row, key in digests if hash_shingle_set(sets[row]) == key
            }.values()
        )
        return rows.drop_columns("text").take(indices), [sets[row] for row in indices]

    def _margin(self, size: int) -> int:
        return min(size // _PROBE_MARGIN + 1, ceil(size * self.threshold))


def _build_sketches(
    texts: DataFrame, measure: _JaccardKernel, whole: bool
) -> DataFrame:
    schema = "digest binary, size long, n_needed long, probe array<long>"
    sketches = with_arrow_columns(
        texts, partial(measure.sketch, whole=whole), schema, col("text")
    )
    return stage_to_parquet(sketches.drop("text"))


def _find_candidates(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the ids of classes sharing at least ``n_needed`` probe shingles with other classes."""
    shared = _shared_shingles(sketches).join(classes, "id").where("holders > copies")
    shared_counts = summarize(shared, ["id", "n_needed"], n_shared="count(*)")
    return shared_counts.where("n_shared >= n_needed").select("id")


def _assign_neighbourhoods(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row per candidate class and ``neighbourhood`` it belongs to.

    Matching sets share at least ``n_needed`` shingles, so each can drop its ``n_needed - 1`` most
    frequent ones and both still retain their rarest shared shingle. This stops boilerplate from
    generating candidates. Each remaining shingle assigns the class to a ``leader``, the smallest id
    containing it, so a group of duplicates maps to only a few leaders.
    """
    class_stats = sketches.drop("probe").join(
        classes.select("id", "digest", "copies"), ["id", "digest"]
    )
    ranked = extend(
        _shared_shingles(sketches, leader="min(id)").join(class_stats.distinct(), "id"),
        rank=f"row_number() {over(['id', 'digest'], 'holders DESC, shingle')}",
    )
    class_cols = ["id", "digest", "size", "copies"]
    assignments = (
        ranked.where("rank >= n_needed").select(*class_cols, "leader").distinct()
    )
    assignments = stage_to_parquet(
        extend(assignments, home=f"min(leader) {over(['id', 'digest'])}")
    )
    # Leaders that share one class usually share all of them. Merge them to avoid repeated comparisons.
    merged = _with_totals(
        assignments, "leader", neighbourhood="min(home)", n_followers="count(*)"
    )
    return (
        merged.where("n_followers > 1").select(*class_cols, "neighbourhood").distinct()
    )


def _shared_shingles(sketches: DataFrame, **aggregates: str) -> DataFrame:
    """Return a row per ``id`` and probe ``shingle`` whose frequency (``holders``) exceeds one."""
    probes = project(sketches.where("id IS NOT NULL"), "id", shingle="explode(probe)")
    return _with_totals(probes, "shingle", holders="count(*)", **aggregates).where(
        "holders > 1"
    )


def _with_cliques(
    neighbours: DataFrame, texts: DataFrame, measure: _JaccardKernel
) -> DataFrame:
    """Assign each class at most one ``clique``, searching only buckets larger than one block."""
    bucketed = extend(neighbours, shelf=_bucket_key(measure, clique="0L"))
    oversized = stage_to_parquet(
        summarize(bucketed, ["shelf"], n_parts=measure.n_parts).where("n_parts > 1")
    )
    blocks = _assign_blocks(bucketed, oversized).join(texts, "id").groupBy("block")
    cliques = blocks.applyInArrow(
        lambda block: measure.clique(block), from_arrow_schema(_CLIQUES_SCHEMA)
    )
    return neighbours.join(
        summarize(cliques, ["digest"], clique="min(clique)"), "digest", "left"
    )


def _clique_links(neighbours: DataFrame) -> DataFrame:
    members = neighbours.where("clique IS NOT NULL").drop("neighbourhood").distinct()
    members_with_totals = _with_totals(
        members, "clique", root="min(id)", total="sum(copies)"
    )
    return project(members_with_totals, "digest", "id", "root", n="total - copies")


def _visits(
    neighbours: DataFrame, texts: DataFrame, measure: _JaccardKernel
) -> DataFrame:
    """Replicate each class and its text to every block pair (``first``, ``second``) that compares it.

    Two classes may be compared more than once. Their link is counted only in their clique, or else
    in their first shared neighbourhood, so ``earlier`` lists a class's prior neighbourhoods and clique.
    """
    bucketed = extend(neighbours, shelf=_bucket_key(measure, clique="clique"))
    preceding_rows = over(["id", "digest"], "neighbourhood", ROWS_BEFORE_CURRENT)
    assignments = extend(
        _assign_blocks(
            bucketed, stage_to_parquet(_find_partner_buckets(bucketed, measure))
        ),
        earlier=f"concat(collect_list(neighbourhood) {preceding_rows}, array_compact(array(clique)))",
    )
    bucket_blocks = "transform(sequence(0L, p.n_parts - 1), part -> struct(p.shelf AS shelf, part AS part))"
    partner_blocks = f"explode(flatten(transform(partners, p -> {bucket_blocks})))"
    return project(
        extend(assignments.join(texts, "id"), other=partner_blocks),
        *("id", "digest", "copies", "text", "earlier"),
        first="least(block, other)",
        second="greatest(block, other)",
        is_second="block > other",
    )


def _find_partner_buckets(bucketed: DataFrame, measure: _JaccardKernel) -> DataFrame:
    """Return each bucket (``shelf``) with its ``n_parts`` and the buckets that may yield new links."""
    size_aggs = {"low": "min(size)", "high": "max(size)", "n": "count(*)"}
    buckets = summarize(bucketed, ["shelf"], **size_aggs, n_parts=measure.n_parts)
    adjacent_bands = "explode(array(shelf.band - 1, shelf.band, shelf.band + 1))"
    left = project(buckets, "*", "shelf.neighbourhood", band=adjacent_bands)
    right = project(buckets, "shelf.neighbourhood", "shelf.band", other="struct(*)")
    numerator, denominator = measure.threshold.as_integer_ratio()
    needs_comparison = f"""
        least(high, other.high) * {denominator} >= greatest(low, other.low) * {numerator}
        AND coalesce(shelf.clique <> other.shelf.clique, true) AND (shelf <> other.shelf OR n > 1)
    """
    pairs = left.join(right, ["neighbourhood", "band"]).where(needs_comparison)
    return summarize(pairs, ["shelf", "n_parts"], partners="collect_list(other)")


def _assign_blocks(bucketed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join classes to ``buckets`` and assign each matched class a ``block`` by hashing its digest."""
    joined = join_lookup(bucketed, buckets, "shelf", "id", MIN_HOT_DOCUMENTS).where(
        "n_parts > 0"
    )
    return extend(
        joined, block="struct(shelf, pmod(xxhash64(digest), n_parts) AS part)"
    )


def _bucket_key(measure: _JaccardKernel, clique: str) -> str:
    """Build the SQL bucket key. Matching sets always fall in the same or adjacent size bands."""
    band = f"floor(log({1.001 / measure.threshold}D, size))"
    return f"struct(neighbourhood, {band} AS band, {clique} AS clique)"


def _with_totals(rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
    return with_group_totals(rows, key, aggregates, min_rows=MIN_HOT_DOCUMENTS)


def _union_pairs(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair in a fully path-compressed union-find forest, keeping it compressed."""
    while (disjoint := parents[a] != parents[b]).any():
        a, b = parents[a[disjoint]], parents[b[disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
