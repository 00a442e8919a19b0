"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

1. Texts with identical shingle sets are deduplicated into one *node*, so duplicates add no further work.
2. Prefix filtering assigns each node to one *block* per prefix (rarest) shingle. Similar sets always
   share a block, so blocks are indexed independently and work scales linearly rather than quadratically.
   Shingle frequency is estimated by a sketch, then counted exactly for large blocks of dissimilar sets.
3. Blocks are partitioned into *cells* of bounded size, and a pair of cells is a *tile*. Each task loads its
   tiles' count vectors into an R-tree and emits candidate pairs whose overlap upper bound is high enough.
4. Candidate pairs are verified against their full shingle sets. A verified match is a *link*.

There are no false negatives. Shingles are compared as 58-bit hashes together with their lengths.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cohortforge.llm.batches import limit_arrow_batch_size, map_texts
from cohortforge.llm.components import connected_components
from cohortforge.llm.corpus import filter_kept_rows, row_key, mark_duplicates
from cohortforge.llm.jaccard_tasks import (
    SKETCH_SLOTS,
    TILE_COLUMNS,
    SimilarityConfig,
    count_frequent,
    describe_sets,
    list_shingles,
    propose_pairs,
    verify_pairs,
)
from cohortforge.operators.joins import look_up, join_name_lookup
from cohortforge.sources.storage import (
    Store,
    materialize,
    make_narrow_table_store,
    scratch_tables,
)
from cohortforge.sources.tables import create_small_df

DEFAULT_SIMILARITY = SimilarityConfig()
NODES_PER_CELL = 512
# Quick rounds shrink cells by this factor, since a few neighbours are enough to connect a dense cluster.
QUICK_CELL_DIVISOR = 16
# A set uses one unit of cell capacity ("place") per this many shingles, rounded up.
SHINGLES_PER_PLACE = 8192
# A block is dense if it has more than this many unresolved pairs per member.
DENSE_BLOCK_PAIRS_PER_MEMBER = 16


class JaccardJoin(NamedTuple):
    """All matching pairs of distinct shingle sets, and the mapping from documents to sets.

    Attributes:
        members: Each row's ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with the same set).
        links: One row per matching pair, with ``set_id`` and ``other_set_id`` in ascending order, the
            intersection size ``shared``, the union size ``joint`` and the ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


class _BlockingIndex(NamedTuple):
    """The row-to-node mapping, block memberships, and the count vectors and texts of the member nodes.

    ``entries`` is the total number of rows and prefix shingles, used to size derived tables.
    """

    rows: DataFrame
    members: DataFrame
    vectors: DataFrame
    texts: DataFrame
    entries: int


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    cell_nodes: int = NODES_PER_CELL,
) -> DataFrame:
    """Group near-duplicates into connected components without enumerating all pairs. Triggers Spark jobs.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component), ``component_size`` and ``kept``, which is true for one row with that smallest id.

    Words are compared with A-Z lower-cased. A text shorter than a shingle yields one shingle; a null
    or wordless text yields none and never matches. The threshold is inclusive. Duplicate rows match
    each other, and ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives empty output. ``cell_nodes`` limits how much one
    task indexes at a time and does not affect the result.
    """
    return _compute_dedup_decisions(docs, similarity, cell_nodes).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    cell_nodes: int = NODES_PER_CELL,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns unchanged. Triggers Spark jobs."""
    return filter_kept_rows(
        docs,
        _compute_dedup_decisions(docs, similarity, cell_nodes).where(
            col("component_size") > 1
        ),
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    cell_nodes: int = NODES_PER_CELL,
) -> JaccardJoin:
    """Return every pair of shingle sets that meets the similarity threshold. Triggers Spark jobs.

    Edge cases are handled as in `find_near_duplicates`. Prefer that function for large clusters of
    near-duplicates, where the number of pairs is quadratic.
    """
    with scratch_tables(docs.sparkSession) as store:
        index = _build_index(docs, similarity, store)
        narrow_store = make_narrow_table_store(store, index.entries)
        members, blocks = _find_unresolved_blocks(
            index.members, _empty_roots(docs), 0, narrow_store
        )
        if not blocks.where(_is_oversized_block(cell_nodes)).isEmpty():
            index = _reblock_by_exact_frequency(
                index, blocks.where(_is_oversized_block(cell_nodes)), similarity, store
            )
            members, blocks = _find_unresolved_blocks(
                index.members, _empty_roots(docs), 0, narrow_store
            )
        candidates = store(
            _propose(
                _all_tiles(members, blocks, cell_nodes),
                index.vectors,
                similarity,
                exhaustive=True,
            )
        )
        links = materialize(
            _verify_pairs(
                candidates, index.texts, _empty_roots(docs), similarity, spanning=False
            )
        )
    set_ids = index.rows.groupBy("node").agg(F.min("row_key.doc_id").alias("set_id"))
    links_with_ids = look_up(
        look_up(links, set_ids, "node"),
        set_ids.toDF("partner", "partner_id"),
        "partner",
    )
    return JaccardJoin(
        look_up(index.rows, set_ids, "node").select(
            "row_key.doc_id", col("size").alias("n_shingles"), "set_id"
        ),
        links_with_ids.select(
            array_sort(array("set_id", "partner_id")).alias("ids"), "shared", "joint"
        ).select(
            col("ids")[0].alias("set_id"),
            col("ids")[1].alias("other_set_id"),
            "shared",
            "joint",
            (col("shared") / col("joint")).alias("jaccard"),
        ),
    )


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilarityConfig, cell_nodes: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        index = _build_index(docs, similarity, store)
        roots = _compute_components(index, similarity, cell_nodes, store)
        rows = make_narrow_table_store(materialize, index.entries)(
            _with_components(index.rows, roots)
        )
    doc_id = col("row_key.doc_id")
    sort_key = struct(doc_id.isNull().alias("unnamed"), doc_id, "serial")
    return mark_duplicates(rows, "component", sort_key, F.min).select(
        "row_key",
        doc_id,
        col("size").alias("n_shingles"),
        col("keep_id").alias("component_id"),
        col("group_size").alias("component_size"),
        "kept",
    )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig, store: Store
) -> _BlockingIndex:
    sketch_broadcast = docs.sparkSession.sparkContext.broadcast(
        _commonness(docs, similarity)
    )
    set_summary = map_texts(
        lambda: partial(describe_sets, similarity, sketch_broadcast.value),
        "size bigint, digest binary, counts binary, rarest array<bigint>",
    )
    keyed_docs = docs.select(row_key(), "text")
    # Shuffle to keep the Parquet writer and its buffers out of the tasks that feed Python workers.
    # Salt with the input partition id to spread duplicates of the same row.
    sets = keyed_docs.select("row_key", set_summary.alias("set")).repartition(
        "row_key", spark_partition_id()
    )
    sets = store(
        sets.select(monotonically_increasing_id().alias("serial"), "row_key", "set.*")
    )
    sketch_broadcast.unpersist()
    num_entries = sets.agg(F.count("*") + zeroifnull(F.sum(size("rarest")))).first()[0]
    narrow_store = make_narrow_table_store(store, num_entries)

    digest_groups = (
        sets.where("size > 0")
        .groupBy("digest")
        .agg(F.min("serial").alias("node"), F.count("*").alias("rows"))
    )
    rows = look_up(sets, digest_groups.where("rows > 1"), "digest", "left")
    rows = rows.select(
        "serial", "row_key", "size", coalesce("node", "serial").alias("node")
    )
    rows = make_narrow_table_store(materialize, num_entries)(rows)
    duplicates = rows.where("serial != node").select("serial")
    nodes = join_name_lookup(sets, duplicates, "serial", "left_anti").withColumnRenamed(
        "serial", "node"
    )

    postings = nodes.select(
        "node", "size", posexplode("rarest").alias("place", "block")
    )
    postings = postings.selectExpr("block", "node", "size", "size - place AS reach")
    members = narrow_store(
        _prune_blocks(
            narrow_store(
                look_up(postings, _find_shared_blocks(postings).drop("count"), "block")
            ),
            similarity,
        )
    )
    vectors = narrow_store(
        sets.selectExpr("serial AS node", "row_key", "counts").join(
            members, "node", "left_semi"
        )
    )
    texts = store(
        join_name_lookup(
            keyed_docs, vectors.select("row_key", "node"), "row_key"
        ).select("node", "text")
    )
    return _BlockingIndex(rows, members, vectors.drop("row_key"), texts, num_entries)


def _commonness(docs: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Estimate the log2 document frequency of each sketch slot, as a fixed-size array.

    Sorting by this estimate moves common lines and passages out of each set's prefix, so they create
    no blocks. Any ordering yields the same matches, so sketch errors only affect performance.
    """
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        partial(count_frequent, similarity), "slot int, texts int"
    )
    totals = (
        partial_counts.groupBy("slot")
        .agg(F.sum("texts").cast("float").alias("texts"))
        .toArrow()
    )
    doc_frequencies = np.zeros(SKETCH_SLOTS, np.float32)
    doc_frequencies[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    noise_floor = 2 * np.median(doc_frequencies)
    return np.log2(np.maximum(doc_frequencies - noise_floor, 1)).astype(np.uint8)


def _find_shared_blocks(postings: DataFrame) -> DataFrame:
    return postings.groupBy("block").count().where("count > 1")


def _prune_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply a positional filter to materialized block memberships and deduplicate the blocks.

    A member's ``reach`` is its suffix length, starting at the block's shingle. In the block of their first
    shared shingle, it bounds two sets' overlap, which rules out most pairs that share a shingle by chance.
    Near-duplicates share many blocks; among blocks with identical members, only the earliest is needed.
    """
    min_overlap_ratio = similarity.fraction / (1 + similarity.fraction)
    may_match = (F.count("*") > 2) | (
        F.min("reach") * min_overlap_ratio.denominator
        >= F.sum("size") * min_overlap_ratio.numerator
    )
    signature = [
        bit_xor(xxhash64("node", lit(seed))).alias(f"signature_{seed}")
        for seed in (0, 1)
    ]
    earliest_blocks = (
        members.groupBy("block")
        .agg(F.sum("reach").alias("reach"), may_match.alias("promising"), *signature)
        .where("promising")
        .groupBy("signature_0", "signature_1")
        .agg(max_by("block", "reach").alias("block"))
    )
    return members.join(earliest_blocks.select("block"), "block")


def _is_oversized_block(cell_nodes: int) -> Column:
    """Return a predicate for blocks whose unresolved pairs per member exceed the cell capacity."""
    return col("pairs") > col("members") * cell_nodes


def _reblock_by_exact_frequency(
    index: _BlockingIndex,
    oversized_blocks: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> _BlockingIndex:
    """Replace oversized blocks by re-blocking their members on exact shingle frequencies.

    A fixed-size sketch misses lines with a high count but a low relative frequency, such as a million
    out of a hundred billion pages. Any pair that relied on a replaced block has both nodes among its
    members, so no matches are lost.
    """
    nodes = index.members.join(oversized_blocks, "block", "left_semi").select("node")
    texts = index.texts.join(nodes, "node", "left_semi").distinct()
    sets = texts.select(
        "node",
        map_texts(lambda: partial(list_shingles, similarity), "array<bigint>").alias(
            "set"
        ),
    )
    postings = store(sets).select(
        "node", size("set").cast("bigint").alias("size"), explode("set").alias("block")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "block"))
        .cast("bigint")
    )
    # Rehash so the new block keys stay distinct from the old ones, which used a different shingle order.
    ranked_postings = look_up(postings, _find_shared_blocks(postings), "block").select(
        xxhash64("block").alias("block"), "node", "size", suffix_length.alias("reach")
    )
    threshold = similarity.fraction
    prefix_postings = ranked_postings.where(
        col("reach") * threshold.denominator >= col("size") * threshold.numerator
    )
    unchanged_members = index.members.join(oversized_blocks, "block", "left_anti")
    narrow_store = make_narrow_table_store(store, index.entries)
    return index._replace(
        members=narrow_store(
            unchanged_members.unionByName(
                _prune_blocks(narrow_store(prefix_postings), similarity)
            )
        )
    )


def _compute_components(
    index: _BlockingIndex, similarity: SimilarityConfig, cell_nodes: int, store: Store
) -> DataFrame:
    """Return the connected-component root of every matched node.

    A pair is unresolved only if its nodes are in different components. While dense blocks remain, quick
    linear-cost rounds link each node to a few neighbours, merging each cluster of near-duplicates into
    one component. A final exhaustive round checks all remaining unresolved pairs.
    """
    narrow_store = make_narrow_table_store(store, index.entries)

    def merge_components(
        tiles: DataFrame, roots: DataFrame, exhaustive: bool
    ) -> DataFrame:
        candidates = narrow_store(
            _propose(tiles, index.vectors, similarity, exhaustive)
        )
        links = _verify_pairs(candidates, index.texts, roots, similarity, spanning=True)
        return connected_components(
            links.select("component", "root").union(roots), narrow_store
        )

    is_dense = col("pairs") > col("members") * DENSE_BLOCK_PAIRS_PER_MEMBER
    block_stats = (
        F.sum("members"),
        F.sum(when(is_dense, col("pairs"))),
        bool_or(_is_oversized_block(cell_nodes)),
    )
    roots, prev_dense_pairs = _empty_roots(index.rows), 0
    for iteration in count():
        members, blocks = _find_unresolved_blocks(
            index.members, roots, iteration, narrow_store
        )
        unresolved_members, dense_pairs, has_oversized_blocks = blocks.agg(
            *block_stats
        ).first()
        # Run another quick round only if the last one at least halved the dense pairs and many remain.
        if (
            not dense_pairs
            or iteration > 0
            and not unresolved_members < dense_pairs <= prev_dense_pairs / 2
        ):
            break
        roots = merge_components(
            _build_quick_tiles(members, blocks.where(is_dense), cell_nodes),
            roots,
            exhaustive=False,
        )
        prev_dense_pairs = dense_pairs
    if has_oversized_blocks:
        index = _reblock_by_exact_frequency(
            index, blocks.where(_is_oversized_block(cell_nodes)), similarity, store
        )
        members, blocks = _find_unresolved_blocks(
            index.members, roots, iteration, narrow_store
        )
    return (
        merge_components(
            _all_tiles(members, blocks, cell_nodes), roots, exhaustive=True
        )
        if unresolved_members
        else roots
    )


def _empty_roots(rows: DataFrame) -> DataFrame:
    return create_small_df(rows.sparkSession, [], "node bigint, root bigint")


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _find_unresolved_blocks(
    members: DataFrame, roots: DataFrame, seed: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return members with their component and a seeded random rank (``lot``), and the blocks spanning multiple components."""
    members = _with_components(members, roots).withColumn(
        "lot", xxhash64("node", lit(seed))
    )
    component_stats = members.groupBy("block", "component").agg(
        F.count("*").cast("double").alias("members"),
        F.sum(ceil(col("size") / SHINGLES_PER_PLACE)).alias("places"),
        F.min("lot").alias("lot"),
    )
    blocks = component_stats.groupBy("block").agg(
        F.sum("members").alias("members"),
        ((F.sum("members") ** 2 - F.sum(col("members") ** 2)) / 2).alias("pairs"),
        F.sum("places").alias("places"),
        F.max("places").alias("main_places"),
        max_by("component", "places").alias("main"),
        F.min("lot").alias("lowest_lot"),
    )
    return members, store(blocks.where("places > main_places"))


def _assign_cell(num_cells: Column) -> Column:
    return pmod(xxhash64("lot", "block"), num_cells)


def _build_quick_tiles(
    members: DataFrame, blocks: DataFrame, cell_nodes: int
) -> DataFrame:
    """Build one tile per small cell, replicating each block's lowest-``lot`` member to all its cells to connect them."""
    num_cells = ceil(col("places") / max(cell_nodes // QUICK_CELL_DIVISOR, 2))
    pivot_cells = when(col("lot") == col("lowest_lot"), sequence(lit(0), num_cells - 1))
    assignments = members.join(blocks, "block").withColumn(
        "cell", explode(pivot_cells.otherwise(array(_assign_cell(num_cells))))
    )
    return assignments.withColumns({"low_cell": col("cell"), "high_cell": col("cell")})


def _all_tiles(members: DataFrame, blocks: DataFrame, cell_nodes: int) -> DataFrame:
    """Build a tile for every pair of cells in a block, except pairs within the block's largest component."""
    is_main = col("component") == col("main")
    num_main_cells = ceil(col("main_places") / cell_nodes)
    num_other_cells = ceil((col("places") - col("main_places")) / cell_nodes)
    cell = when(is_main, num_other_cells + _assign_cell(num_main_cells)).otherwise(
        _assign_cell(num_other_cells)
    )
    paired_cells = sequence(
        lit(0), num_other_cells + when(is_main, 0).otherwise(num_main_cells) - 1
    )
    assignments = (
        members.join(blocks, "block")
        .withColumn("cell", cell)
        .withColumn("met", explode(paired_cells))
    )
    return assignments.withColumns(
        {"low_cell": least("cell", "met"), "high_cell": greatest("cell", "met")}
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_COLUMNS).sortWithinPartitions(*TILE_COLUMNS, "node")


def _propose(
    tiles: DataFrame, vectors: DataFrame, similarity: SimilarityConfig, exhaustive: bool
) -> DataFrame:
    """Return the distinct candidate pairs that pass the R-tree filter, each with the first tile that produced it."""
    points = _partition_by_tile(
        tiles.select(
            *TILE_COLUMNS, "cell", "node", "component", "lot", "size", "reach"
        ).join(vectors, "node")
    )
    schema = "block bigint, low_cell bigint, high_cell bigint, node bigint, partner bigint, bound double, lot bigint"
    pairs = points.mapInArrow(partial(propose_pairs, similarity, exhaustive), schema)
    if not exhaustive:
        candidate = struct("lot", "partner", *TILE_COLUMNS).alias("choice")
        best_candidate = F.min(struct(-col("bound"), candidate))["choice"]
        pairs = pairs.groupBy("node").agg(
            array(best_candidate, F.min(candidate)).alias("choices")
        )
        pairs = pairs.select("node", inline("choices"))
    pair_key = least("node", "partner").alias("node"), greatest(
        "node", "partner"
    ).alias("partner")
    return (
        pairs.groupBy(*pair_key)
        .agg(F.min(struct(*TILE_COLUMNS)).alias("tile"))
        .select("tile.*", "node", "partner")
    )


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return the matches among materialized candidate pairs. Each text is shuffled once per tile, not once per pair."""
    endpoints = array(
        struct("node", "partner"),
        struct(col("partner").alias("node"), lit(None).alias("partner")),
    )
    partners = array_sort(collect_list("partner")).alias("partners")
    adjacency_lists = (
        pairs.select(*TILE_COLUMNS, inline(endpoints))
        .groupBy(*TILE_COLUMNS, "node")
        .agg(partners)
    )
    nodes = pairs.select(explode(array("node", "partner")).alias("node")).distinct()
    # Deduplicate, since duplicate input rows repeat their node's text.
    candidate_texts = join_name_lookup(texts, nodes, "node", "left_semi").distinct()
    rows = _partition_by_tile(
        _with_components(adjacency_lists, roots).join(candidate_texts, "node")
    )
    schema = "node bigint, partner bigint, shared bigint, joint bigint, component bigint, root bigint"
    return rows.mapInArrow(partial(verify_pairs, similarity, spanning), schema)
