"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

Bucket sizes are not capped, and the pairs within a bucket are never materialized:

1. Identical shingle sets are deduplicated into one node.
2. Each node is compared with one leader, the most frequent hub among its buckets. A large group of near duplicates
   thus forms a single cluster (``team``) in linear time, and pairs within a cluster need no further comparison.
3. Buckets that still contain several clusters are split into tiles, in which odd sketches are compared.
4. Texts with a candidate match are verified in blocks of bounded size, which emit a spanning forest of the matches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    split_text_batches,
)
from tillhouse.llm.columns import (
    wrap_rows_in_struct,
    fingerprint,
    select_id_and_text,
    text_or_empty,
)
from tillhouse.llm.minhash import SKETCH_BITS, JaccardSimilarity, minhash, odd_sketches
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup, size_aware_join, splittable_join
from tillhouse.operators.rows import first_per_key, repartition_by_keys
from tillhouse.session import materialize
from tillhouse.sources.folders import Folder

_BYTES_PER_KEY = 128
_SHINGLES_PER_TEXT = 500
_SKETCH_SCHEMA = "doc_id long, key string, size long, content binary, sketch binary, buckets array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    Groups are the connected components of the match graph. A text that is null or has no words matches nothing.
    Duplicate rows are preserved, and null ids sort last. A pair exactly at the threshold is missed with probability
    below one in 100,000; there are no false positives. ``block_size`` only affects how work is split into tasks.
    """
    with Folder.temporary(docs.sparkSession, "sketches") as work_dir:
        return materialize(
            _compute_groups(docs, similarity, block_size, work_dir).drop("key")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 1024,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as ``kept``, deduplicated and with all their columns."""
    with Folder.temporary(docs.sparkSession, "sketches") as work_dir:
        key_counts = (
            _compute_groups(docs, similarity, block_size, work_dir)
            .groupBy("key", "kept")
            .count()
        )
        duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    size_bytes = _BYTES_PER_KEY * duplicate_keys.count()
    rows = wrap_rows_in_struct(docs, _row_key())
    unique_rows = size_aware_join(
        rows, duplicate_keys.select("key"), "key", "anti", size_bytes
    )
    duplicate_rows = size_aware_join(
        rows, duplicate_keys.filter("kept").select("key"), "key", "semi", size_bytes
    )
    return unique_rows.unionByName(
        first_per_key(duplicate_rows, ["key"], [F.col("row").cast("string")])
    ).select("row.*")


def _row_key() -> Column:
    return fingerprint(F.col("doc_id").cast("long"), text_or_empty()).alias("key")


def _compute_groups(
    docs: DataFrame, similarity: JaccardSimilarity, block_size: int, work_dir: Folder
) -> DataFrame:
    texts = select_id_and_text(docs).select("*", _row_key())
    sketches = work_dir.store(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, similarity), _SKETCH_SCHEMA
        )
    )
    deduplicated = first_per_key(
        sketches.filter("size > 0"), ["content"], [F.asc_nulls_last("doc_id")]
    )
    distinct_sets = work_dir.store(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    nodes = _assign_clusters_and_blocks(
        _join_texts(_assign_leaders(distinct_sets, work_dir), texts, work_dir),
        similarity,
        block_size,
        work_dir,
    )
    memberships = _find_candidate_memberships(nodes, similarity, block_size, work_dir)
    edges = _verify_candidate_edges(
        _find_candidate_block_pairs(memberships, similarity, block_size),
        nodes,
        similarity,
    )

    merged = lookup(
        nodes.select("content", "doc_id", "team"),
        connected_components(edges).toDF("team", "into"),
        "team",
    )
    merged = work_dir.store(
        merged.select("content", "doc_id", F.coalesce("into", "team").alias("group"))
    )
    min_ids = lookup(
        merged, merged.groupBy("group").agg(F.min("doc_id").alias("smallest")), "group"
    )
    assignments = lookup(
        distinct_sets.select("content", "doc_id"),
        min_ids.select("content", "smallest"),
        "content",
    )
    assignments = assignments.select(
        "content", F.coalesce("smallest", "doc_id").alias("smallest")
    )
    component_id = F.coalesce("smallest", "doc_id")
    return lookup(sketches, assignments, "content").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "key",
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = list(similarity.shingle_sets(batch["text"]))
        signatures = np.array([minhash(shingles) for shingles in shingle_sets])
        buckets = similarity.bands(signatures)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "size": [len(shingles) for shingles in shingle_sets],
                "content": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "sketch": [sketch.tobytes() for sketch in odd_sketches(signatures)],
                "buckets": to_list_array(
                    np.arange(len(shingle_sets) + 1) * buckets.shape[1], buckets.ravel()
                ),
            }
        )


def _assign_leaders(distinct_sets: DataFrame, work_dir: Folder) -> DataFrame:
    """Return the nodes that share ``buckets``, each with its ``leader``: the most frequent hub among those buckets.

    A bucket's hub is the member with the highest sum of log bucket sizes.
    """
    memberships = distinct_sets.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = work_dir.store(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    memberships = size_aware_join(
        memberships,
        shared_buckets,
        "bucket",
        "inner",
        _BYTES_PER_KEY * shared_buckets.count(),
    )
    nodes = memberships.groupBy("node").agg(
        F.sum(F.log("count")).alias("weight"), F.collect_list("bucket").alias("buckets")
    )
    memberships = work_dir.store(nodes).select(
        "node", "weight", F.explode("buckets").alias("bucket")
    )
    hubs = memberships.groupBy("bucket").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub")
    )
    hubs_by_node = splittable_join(memberships, hubs, "bucket", "inner").groupBy("node")
    node_leaders = hubs_by_node.agg(
        F.mode("hub", deterministic=True).alias("leader"),
        F.collect_list("bucket").alias("buckets"),
    )
    return work_dir.store(node_leaders.join(distinct_sets.drop("buckets"), "node"))


def _join_texts(nodes: DataFrame, texts: DataFrame, work_dir: Folder) -> DataFrame:
    node_texts = size_aware_join(
        texts.drop("doc_id"),
        nodes.select("key"),
        "key",
        "semi",
        _BYTES_PER_KEY * nodes.count(),
    )
    return work_dir.store(
        nodes.join(first_per_key(node_texts, ["key"], ["key"]), "key").drop("key")
    )


def _assign_clusters_and_blocks(
    nodes: DataFrame, similarity: JaccardSimilarity, block_size: int, work_dir: Folder
) -> DataFrame:
    """Assign each node a cluster (``team``) and a block (``home``).

    The cluster id is the node's leader if they match, otherwise the node itself. A block holds nodes with the same
    leader. Similar texts usually share a block, so they rarely need to be shuffled for cross-block comparisons.
    """
    size_in_blocks = F.sum(F.col("size") + _SHINGLES_PER_TEXT) / (
        block_size * _SHINGLES_PER_TEXT
    )
    leaders = nodes.selectExpr(
        "node AS leader", "text AS leader_text", "sketch AS leader_sketch"
    )
    leaders = leaders.join(
        nodes.groupBy("leader").agg(F.ceil(size_in_blocks).alias("homes")), "leader"
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "homes"))
    pairs = splittable_join(nodes, leaders, "leader", "inner").withColumn(
        "home", block_id
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(
        text: pa.Array, other_text: pa.Array, sketch: pa.Array, other_sketch: pa.Array
    ) -> pa.Array:
        is_match = similarity.plausible(_to_bitmaps(sketch), _to_bitmaps(other_sketch))
        shingle_iters = (
            similarity.shingle_sets(side.filter(is_match))
            for side in (text, other_text)
        )
        for i, shingles, other_shingles in zip(
            np.flatnonzero(is_match), *shingle_iters
        ):
            is_match[i] = similarity.linked(
                len(np.intersect1d(shingles, other_shingles, assume_unique=True)),
                len(shingles),
                len(other_shingles),
            )
        return pa.array(is_match)

    matches_leader = is_near_duplicate("text", "leader_text", "sketch", "leader_sketch")
    clustered = pairs.withColumn(
        "team", F.when(matches_leader, F.col("leader")).otherwise(F.col("node"))
    )
    return work_dir.store(
        clustered.select(
            "node",
            "team",
            "home",
            "content",
            "doc_id",
            "size",
            "sketch",
            "buckets",
            "text",
        )
    )


def _find_candidate_memberships(
    nodes: DataFrame, similarity: JaccardSimilarity, block_size: int, work_dir: Folder
) -> DataFrame:
    """Return one row per node and bucket that may still yield a match, joined with ``_compute_bucket_stats``.

    Pages that only share a template can create an oversized bucket without matching. A node is pruned from all
    oversized buckets if too few of its shingles occur in other clusters in those buckets. This pruning loses no
    matches and takes linear time.
    """
    memberships = nodes.select(
        "node", "team", "home", "sketch", F.explode("buckets").alias("bucket")
    )
    memberships = work_dir.store(
        splittable_join(
            memberships, _compute_bucket_stats(memberships), "bucket", "inner"
        )
    )
    is_oversized = F.col("outsiders") > block_size
    if memberships.filter(is_oversized).isEmpty():
        return memberships

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in similarity.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    oversized = memberships.filter(is_oversized).drop(
        "members", "outsiders", "main_team"
    )
    members = nodes.join(oversized.select("node").distinct(), "node")
    shingles = members.select(
        "node", "team", "size", F.explode(compute_shingles("text")).alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("team") != F.max("team")).alias("is_shared")
    )
    shared_counts = (
        splittable_join(shingles, shingle_flags.filter("is_shared"), "shingle", "semi")
        .groupBy("node", "size")
        .count()
    )
    candidates = shared_counts.filter(
        100 * F.col("count") >= similarity.percent * F.col("size")
    )
    oversized = work_dir.store(oversized.join(candidates, "node", "semi"))
    return work_dir.store(
        memberships.filter(~is_oversized).unionByName(
            splittable_join(
                oversized, _compute_bucket_stats(oversized), "bucket", "inner"
            )
        )
    )


def _compute_bucket_stats(memberships: DataFrame) -> DataFrame:
    """Summarize each bucket that contains several clusters.

    ``members`` is its node count, ``main_team`` its largest cluster, and ``outsiders`` the node count of the others.
    """
    clusters_by_bucket = memberships.groupBy("bucket", "team").count().groupBy("bucket")
    buckets = clusters_by_bucket.agg(
        F.sum("count").alias("members"), F.max(F.struct("count", "team")).alias("top")
    )
    stats = buckets.selectExpr(
        "bucket", "members", "members - top.count AS outsiders", "top.team AS main_team"
    )
    return stats.filter("outsiders > 0")


def _find_candidate_block_pairs(
    memberships: DataFrame, similarity: JaccardSimilarity, block_size: int
) -> DataFrame:
    """Return each ``node`` with the block pairs (``low``, ``high``) in which it has a candidate match."""
    memberships = memberships.withColumns(
        {
            "rows": F.ceil(F.col("outsiders") / block_size),
            "columns": F.ceil(F.col("members") / block_size),
            "seat": F.struct("node", "team", "home", "sketch"),
        }
    )

    def replicate_to_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        axis_index = F.pmod(F.xxhash64("node"), f"{axis}s").alias(axis)
        grouped = df.groupBy("bucket", f"{other_axis}s", axis_index).agg(
            F.collect_list("seat").alias(f"{axis}_seats")
        )
        replicated = grouped.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1))
        )
        return repartition_by_keys(replicated, "bucket", "row", "column")

    def compare_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                _iter_blocks(batch["row_seats"]), _iter_blocks(batch["column_seats"])
            )
            candidates = [
                candidate
                for left, right in tiles
                for candidate in _find_tile_candidates(left, right, similarity)
            ]
            nodes, blocks, other_blocks = (
                np.array(candidates, np.int64).reshape(-1, 3).T
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "low": np.minimum(blocks, other_blocks),
                    "high": np.maximum(blocks, other_blocks),
                }
            )

    tile_rows = replicate_to_tiles(
        memberships.filter("team != main_team"), "row", "column"
    )
    tiles = tile_rows.join(
        replicate_to_tiles(memberships, "column", "row").hint("merge"),
        ["bucket", "row", "column"],
    )
    return (
        tiles.select("row_seats", "column_seats")
        .mapInArrow(compare_sketches, "node long, low long, high long")
        .distinct()
    )


def _iter_blocks(blocks: pa.ListArray) -> Iterator[list[np.ndarray]]:
    *id_columns, sketches = blocks.flatten().flatten()
    columns = [*(values.to_numpy() for values in id_columns), _to_bitmaps(sketches)]
    offsets = sizes_to_offsets(blocks.value_lengths().to_numpy()).tolist()
    return (
        [values[start:end] for values in columns]
        for start, end in zip(offsets, offsets[1:])
    )


def _find_tile_candidates(
    left: list[np.ndarray], right: list[np.ndarray], similarity: JaccardSimilarity
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, its block, its candidate's block) for the cross-cluster candidate matches in a tile."""
    (_, clusters, _, sketches), (_, other_clusters, _, other_sketches) = left, right
    is_candidate = similarity.plausible(sketches[:, None], other_sketches) & (
        clusters[:, None] != other_clusters
    )
    if is_candidate.any():
        for (nodes, _, blocks, _), (_, _, other_blocks, _), pair_mask in (
            (left, right, is_candidate),
            (right, left, is_candidate.T),
        ):
            for other_block in np.unique(other_blocks[pair_mask.any(axis=0)]):
                has_candidate = pair_mask[:, other_blocks == other_block].any(axis=1)
                yield from (
                    (node, block, other_block)
                    for node, block in zip(nodes[has_candidate], blocks[has_candidate])
                )


def _verify_candidate_edges(
    block_pairs: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        clusters = block_pair["team"].to_numpy()
        blocks = block_pair["home"].to_numpy()
        sketches = _to_bitmaps(block_pair["sketch"].combine_chunks())
        components = clusters.copy()
        shingle_sets = [
            hashes
            for texts in block_pair["text"].chunks
            for hashes in similarity.shingle_sets(texts)
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        offsets = sizes_to_offsets(sizes)
        codes = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        in_current_set = np.zeros(len(codes), bool)
        edges = []
        is_candidate = np.triu(similarity.plausible(sketches[:, None], sketches), 1)
        is_candidate &= (blocks[:, None] != blocks) | (
            block_pair["low"][0] == block_pair["high"][0]
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[i] & (components != components[i]))
            current_codes = codes[offsets[i] : offsets[i + 1]]
            in_current_set[current_codes] = True
            hits = in_current_set[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current_set[current_codes] = False
            intersection_sizes = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            for j in candidates[
                similarity.linked(intersection_sizes, sizes[i], sizes[candidates])
            ]:
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    edges.append((clusters[i], clusters[j]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["team", "other_team"]
        )

    candidate_nodes = splittable_join(
        block_pairs,
        nodes.select("node", "team", "home", "sketch", "text"),
        "node",
        "inner",
    )
    return (
        repartition_by_keys(candidate_nodes, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(build_spanning_forest, "team long, other_team long")
    )


def _to_bitmaps(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(sketches)), np.uint64).reshape(
        -1, SKETCH_BITS // 64
    )
