"""Near-duplicate detection using LSH banding of SetSketch registers, verified on full shingle sets.

1. Documents with the same words are deduplicated to one representative.
2. Shingle sets that match on a band of registers share an LSH bucket. Most share no bucket and need
   no further work.
3. Each remaining document is compared with one pivot, a central document in its buckets. This
   collects a near-duplicate group of any size into a star cluster with one comparison per member.
4. Buckets that still span several stars are resolved exactly, in bounded-size tiles (pairs of
   document blocks) distributed across tasks. Each tile returns only the edges needed to connect its
   documents. If tiling would replicate each text many times, as with form letters, the stars are
   first merged into components at a cost of two copies per text, so most buckets need no tiling.
5. The final groups are the connected components of all edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.frames import (
    Batches,
    map_batches,
    map_texts,
    text_slices,
    sanitize_text,
    rebatch_by_key,
)
from marginbook.llm.set_sketch import LshBanding
from marginbook.llm.similarity import (
    SKETCH_TYPE,
    PairComparator,
    SimilarityConfig,
    find_spanning_edges,
)
from marginbook.operators.components import find_connected_components
from marginbook.operators.totals import with_group_aggregates
from marginbook.session import task_slots
from marginbook.storage.scratch import (
    materialize,
    materialize_in,
    create_scratch_folder,
    scratch_scope,
)

_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})
_COMPARISON_COLUMNS = ("text", "n_shingles", "registers")
_COMPARISON_BATCH_BYTES = 2**20

# Target shingle count per block (one side of a tile). Each document also adds a fixed row overhead.
_BLOCK_SHINGLES = 400_000
_SHINGLES_PER_ROW = 400
# Above this many blocks, it is cheaper to prune a pool first than to tile it directly.
_OVERSIZED_POOL_BLOCKS = 8
# Blocks shrink by up to this factor when there is too little work to fill all task slots.
_MAX_BLOCK_SPLIT = 16
# Number of times each document is hashed to a block of its largest pool when merging stars.
_BLOCKING_ROUNDS = 2


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, with only A to Z lowercased. A text shorter than the shingle size
    forms a single shingle. Rows with a null id, null text or no words match nothing and are kept.
    Rows with the same id are treated as one document with the union of their edges. Texts are not
    truncated, empty input returns no rows, and other columns are ignored regardless of name.
    ``block_shingles`` only affects how the work is partitioned.
    """
    sizes, roots = _find_roots(docs, similarity, block_shingles)
    return sizes.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns unchanged."""
    _, roots = _find_roots(docs, similarity, _BLOCK_SHINGLES)
    return docs.join(roots, docs["doc_id"] == roots["doc_id"], "left_anti")


def _find_roots(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_shingles``, and the component ``root`` of each non-root document."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    output_folder = create_scratch_folder(docs.sparkSession, "near-duplicates")
    with scratch_scope():
        sketches = materialize(_with_sketch(texts, similarity).drop("text"), "sketches")
        roots = find_connected_components(
            _find_duplicate_edges(texts, sketches, similarity, block_shingles)
        )
        return (
            materialize_in(
                sketches.select("doc_id", "n_shingles"), output_folder / "sizes"
            ),
            materialize_in(roots.toDF("doc_id", "root"), output_folder / "roots"),
        )


def _find_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return id pairs that yield the same connected components as the full near-duplicate graph."""
    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    exact_duplicates = with_group_aggregates(
        valid_sketches.select("doc_id", "digest"),
        ["digest"],
        ["doc_id"],
        having=F.col("first_id") < F.col("last_id"),
        first_id=(F.min, "doc_id"),
        last_id=(F.max, "doc_id"),
    )
    distinct_sketches = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")
    )

    members = _find_bucket_members(distinct_sketches, similarity.banding)
    candidates = _with_sketch(
        texts.join(_choose_pivots(members), "doc_id").distinct(), similarity
    )
    candidates = materialize(candidates, "candidates")
    pivot_edges = map_batches(
        join_with_pivots(candidates), partial(_compare_pairs, similarity), _EDGE_SCHEMA
    )
    pivot_edges = materialize(pivot_edges, "pivot-links")

    edge_dfs = [exact_duplicates.select("doc_id", "first_id"), pivot_edges]

    def find_tile_edges(assignments: DataFrame) -> DataFrame:
        tile_rows = assignments.join(candidates, "doc_id").withColumn(
            "seat", F.explode("seats")
        )
        tile_rows = tile_rows.select(
            "seat.*", "star", *_COMPARISON_COLUMNS
        ).repartition("tile")
        sorted_rows = tile_rows.sortWithinPartitions(
            "tile", "is_right", "star", "registers", "text"
        )
        return map_batches(
            sorted_rows, partial(_compare_tiles, similarity), _EDGE_SCHEMA
        )

    stars = _assign_stars(candidates, pivot_edges)
    pools = _build_candidate_pools(members, stars)
    block_size, should_merge_stars = _plan_tiling(pools, candidates, block_shingles)
    if should_merge_stars:
        edge_dfs.append(
            materialize(
                find_tile_edges(
                    _assign_local_tiles(_merge_overlapping_pools(pools), block_size)
                ),
                "home-links",
            )
        )
        roots = find_connected_components(pivot_edges.union(edge_dfs[-1])).toDF(
            "doc_id", "root"
        )
        stars = stars.join(roots, "doc_id", "left").withColumn(
            "star", F.coalesce("root", "doc_id")
        )
        pools = _merge_overlapping_pools(
            _build_candidate_pools(members, stars.drop("root"))
        )
    pools = _prune_oversized_pools(pools, candidates, similarity, block_shingles)
    return reduce(
        DataFrame.union, edge_dfs, find_tile_edges(_assign_tiles(pools, block_size))
    )


def _with_sketch(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketched = texts.withColumn(
        "sketch", map_texts(lambda: similarity.sketches, SKETCH_TYPE)
    )
    return sketched.select(*texts.columns, "sketch.*")


def _find_bucket_members(sketches: DataFrame, banding: LshBanding) -> DataFrame:
    """Return the members of each ``bucket`` with multiple documents, along with its ``pivot``.

    The pivot is the member with the highest centrality, defined as the total size of its buckets.
    This tends to select the original from which the near duplicates were derived.
    """
    band_bytes = 2 * banding.rows
    band = F.col("registers").substr(
        F.col("band_no") * band_bytes + 1, F.lit(band_bytes)
    )
    bands = sketches.withColumn("band_no", F.explode(F.lit(list(range(banding.bands)))))
    collisions = with_group_aggregates(
        bands.select("doc_id", F.xxhash64("band_no", band).alias("bucket")),
        ["bucket"],
        ["doc_id"],
        having=F.col("size") > 1,
        size=(F.sum, F.lit(1)),
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id")).alias("centrality")
    with_centrality = materialize(
        collisions.select("bucket", "doc_id", centrality), "buckets"
    )
    pivot_agg = (F.max, F.struct("centrality", "doc_id"))
    return materialize(
        with_group_aggregates(with_centrality, ["bucket"], ["doc_id"], pivot=pivot_agg),
        "buckets",
    )


def _choose_pivots(members: DataFrame) -> DataFrame:
    """Set each document's ``pivot_id`` to its most frequent bucket pivot other than itself, if any."""
    votes = F.count_if(F.col("doc_id") != F.col("pivot.doc_id")).alias("votes")
    best_pivot = F.max(F.struct("votes", "pivot"))["pivot"]["doc_id"].alias("pivot_id")
    by_document = members.repartition("doc_id")
    return (
        by_document.groupBy("doc_id", "pivot")
        .agg(votes)
        .groupBy("doc_id")
        .agg(best_pivot)
    )


def join_with_pivots(candidates: DataFrame) -> DataFrame:
    """Pair each candidate (``own``) with its ``pivot``, skipping those that are their own pivot.

    The join is salted to avoid skew, and each pivot is replicated once per salt value in use. This
    spreads the comparisons for a near-duplicate group of any size across all tasks.
    """
    doc_struct = F.struct("doc_id", *_COMPARISON_COLUMNS)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(task_slots(candidates.sparkSession)))
    members = candidates.where(F.col("doc_id") != F.col("pivot_id"))
    members = members.select("pivot_id", salt.alias("salt"), doc_struct.alias("own"))
    pivots = candidates.select(
        F.col("doc_id").alias("pivot_id"), doc_struct.alias("pivot")
    )
    salted_pivots = (
        members.select("pivot_id", "salt").distinct().join(pivots, "pivot_id")
    )
    return members.join(salted_pivots, ["pivot_id", "salt"]).select("own", "pivot")


def _compare_pairs(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        docs, pivots = batch["own"], batch["pivot"]
        for chunk in text_slices(docs.field("text"), _COMPARISON_BATCH_BYTES):
            combined = pa.Table.from_struct_array(
                pa.concat_arrays([docs[chunk], pivots[chunk]])
            )
            left, right = PairComparator(combined, similarity).links(
                *np.arange(len(combined)).reshape(2, -1)
            )
            yield {
                "doc_id": combined["doc_id"].take(left),
                "other_id": combined["doc_id"].take(right),
            }


def _assign_stars(candidates: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Set each candidate's ``star`` to its pivot's id if they match, or to its own id otherwise."""
    sizes = candidates.select("doc_id", "n_shingles")
    return (
        sizes.unionByName(pivot_edges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.max("other_id"), "doc_id").alias("star"),
            F.sum(F.col("n_shingles") + _SHINGLES_PER_ROW).alias("weight"),
            F.min("n_shingles").alias("fewest_shingles"),
        )
    )


def _build_candidate_pools(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Group the members of multi-star buckets into pools, keyed by the star of the bucket's pivot.

    Similar documents collide in many buckets, so pooling avoids comparing them once per bucket.
    """
    pivot_star = F.when(F.col("doc_id") == F.col("pivot.doc_id"), F.col("star"))
    unresolved = _filter_cross_star_keys(
        members.join(stars, "doc_id"), "bucket", pool=(F.max, pivot_star)
    )
    return materialize(unresolved.select("pool", *stars.columns).distinct(), "pools")


def _plan_tiling(
    pools: DataFrame, candidates: DataFrame, block_shingles: int
) -> tuple[int, bool]:
    """Return the block size, and whether tiling would shuffle more text than merging the stars."""
    weight = F.col("weight")
    outer_weight = F.when(F.col("star") != F.col("pool"), F.col("weight"))
    by_pool = pools.groupBy("pool").agg(
        F.sum(weight).alias("weight"), F.sum(outer_weight).alias("out")
    )
    replicated_weight = weight * F.ceil(F.col("out") / block_shingles)
    pooled_weight, tiled_weight = by_pool.agg(
        F.zeroifnull(F.sum(weight)), F.zeroifnull(F.sum(replicated_weight))
    ).first()
    (total_weight,) = candidates.agg(
        F.zeroifnull(F.sum(F.col("n_shingles") + _SHINGLES_PER_ROW))
    ).first()
    weight_per_task = min(pooled_weight, total_weight) // task_slots(pools.sparkSession)
    block_size = min(
        max(weight_per_task, block_shingles // _MAX_BLOCK_SPLIT, 1), block_shingles
    )
    return block_size, tiled_weight > _BLOCKING_ROUNDS * total_weight


def _merge_overlapping_pools(pools: DataFrame) -> DataFrame:
    """Merge overlapping pools into the largest one, unless that increases the number of pairs."""

    def with_counts(df: DataFrame, key: str, **extra_aggs: tuple) -> DataFrame:
        is_outside = (F.col("star") != F.col(key)).cast("double")
        count_aggs = {"size": (F.sum, F.lit(1.0)), "outsiders": (F.sum, is_outside)}
        return with_group_aggregates(df, [key], ["doc_id"], **count_aggs, **extra_aggs)

    doc_cols = [name for name in pools.columns if name != "pool"]
    largest_pool = F.max(F.struct("size", "pool")).over(Window.partitionBy("doc_id"))
    with_sizes = materialize(
        with_counts(pools, "pool").withColumn("largest", largest_pool), "pools"
    )
    # The collected list is bounded because a document belongs to at most one pool per band.
    by_merged_pool = (
        with_group_aggregates(with_sizes, ["pool"], ["doc_id"], top=(F.max, "largest"))
        .groupBy(F.col("top.pool").alias("family"), *doc_cols)
        .agg(F.collect_list("pool").alias("pools"), F.sum("outsiders").alias("met"))
    )
    should_merge = F.col("size") * F.col("outsiders") <= F.col("pairs")
    pool = F.explode(
        F.when(should_merge, F.array("family")).otherwise(F.col("pools"))
    ).alias("pool")
    with_costs = with_counts(by_merged_pool, "family", pairs=(F.sum, "met"))
    return materialize(with_costs.select(pool, *doc_cols), "pools")


def _assign_local_tiles(pools: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document to one block of its largest pool per round, listed in ``seats``.

    Each block is its own tile. Every round hashes with a different seed, so components found within
    one block are connected to those of other blocks by the next round.
    """
    with_totals = with_group_aggregates(
        pools, ["pool"], ["doc_id"], total=(F.sum, "weight")
    )
    largest_pools = with_totals.groupBy("doc_id", "star").agg(
        F.max(F.struct("total", "pool")).alias("home")
    )

    def assign_tile(round_index: int) -> Column:
        num_blocks = F.ceil(F.col("home.total") / block_shingles)
        block = F.pmod(F.xxhash64("doc_id", F.lit(round_index)), num_blocks)
        tile = F.xxhash64("home.pool", F.when(num_blocks > 1, round_index), block)
        return _tile_assignment(tile, F.lit(True), F.lit(True))

    assignments = F.array_distinct(F.array(*map(assign_tile, range(_BLOCKING_ROUNDS))))
    return largest_pools.select("doc_id", "star", assignments.alias("seats"))


def _tile_assignment(tile: Column, is_left: Column, is_right: Column) -> Column:
    return F.struct(
        tile.alias("tile"), is_left.alias("is_left"), is_right.alias("is_right")
    )


def _prune_oversized_pools(
    pools: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Remove documents from oversized pools if they provably cannot match another star.

    Pages built from one template can fill a bucket without being near duplicates. A document can
    only reach the similarity threshold if at least that fraction of its shingles occurs in other
    stars, which a single count determines.
    """
    outer_weights = (
        pools.where(F.col("star") != F.col("pool")).groupBy("pool").sum("weight")
    )
    oversized = outer_weights.where(
        F.col("sum(weight)") > _OVERSIZED_POOL_BLOCKS * block_shingles
    )
    if not oversized.count():
        return pools
    oversized = materialize(oversized.select("pool"), "pools")
    oversized_members = pools.join(oversized, "pool", "left_semi")

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.sets(texts)
        return pa.ListArray.from_arrays(
            shingle_sets.bounds, shingle_sets.values.view(np.int64)
        )

    shingle = F.explode(
        map_texts(lambda: extract_shingles, pa.list_(pa.int64()))
    ).alias("shingle")
    texts = oversized_members.drop("pool").distinct().join(candidates, "doc_id")
    shingles = materialize(
        texts.select("doc_id", "star", "fewest_shingles", shingle), "shingles"
    )
    overlap_counts = (
        _filter_cross_star_keys(shingles, "shingle")
        .groupBy("doc_id", "fewest_shingles")
        .count()
    )
    possible_matches = overlap_counts.where(
        similarity.is_reached(F.col("count"), F.col("fewest_shingles"))
    )
    retained_members = oversized_members.join(possible_matches, "doc_id", "left_semi")
    return materialize(
        pools.join(oversized, "pool", "left_anti").unionByName(retained_members),
        "pools",
    )


def _filter_cross_star_keys(df: DataFrame, key: str, **extra_aggs: tuple) -> DataFrame:
    """Return the rows whose key occurs in more than one star."""
    min_max_aggs = {"lowest": (F.min, "star"), "highest": (F.max, "star")}
    has_multiple_stars = F.col("lowest") < F.col("highest")
    return with_group_aggregates(
        df, [key], ["doc_id"], having=has_multiple_stars, **min_max_aggs, **extra_aggs
    )


def _assign_tiles(pools: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each pool into blocks and assign a tile per block pair, listed in ``seats``.

    Documents in the pool's own star go in the last blocks, which are never compared with each
    other. A very large duplicate group with a few unrelated documents in its buckets therefore
    takes linear work.
    """
    is_inside = F.col("star") == F.col("pool")
    weight = F.col("weight")
    with_totals = with_group_aggregates(
        pools,
        ["pool"],
        ["doc_id"],
        inside=(F.sum, F.when(is_inside, weight).otherwise(0)),
        outside=(F.sum, F.when(is_inside, 0).otherwise(weight)),
    )
    inner_blocks, outer_blocks = (
        F.ceil(F.col(side) / block_shingles) for side in ("inside", "outside")
    )
    doc_hash = F.xxhash64("doc_id", "pool")
    block = F.when(is_inside, outer_blocks + F.pmod(doc_hash, inner_blocks)).otherwise(
        F.pmod(doc_hash, outer_blocks)
    )
    num_tiles = F.when(is_inside, outer_blocks).otherwise(outer_blocks + inner_blocks)

    def assign_tile(other_block: Column) -> Column:
        own_block = F.col("block")
        tile = F.xxhash64(
            "pool", F.least(own_block, other_block), F.greatest(own_block, other_block)
        )
        return _tile_assignment(
            tile, own_block <= other_block, own_block >= other_block
        )

    assignments = F.transform(F.sequence(F.lit(0), num_tiles - 1), assign_tile)
    return with_totals.withColumn("block", block).select(
        "doc_id", "star", assignments.alias("seats")
    )


def _compare_tiles(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    for tiles in rebatch_by_key(batches, "tile", "text", _COMPARISON_BATCH_BYTES):
        edges = np.array(
            list(find_spanning_edges(tiles, similarity)), np.int64
        ).reshape(-1, 2)
        yield {"doc_id": edges[:, 0], "other_id": edges[:, 1]}
