"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Rows are hash-partitioned into shards by id, so neither dense clusters nor duplicate vectors cause skew. Each task
holds one shard and one block of queries, and nothing is broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import sizes_to_offsets, to_list_array, concat_ranges
from tillhouse.llm.pruned_graph import (
    BATCH_SIZE,
    beam_search,
    build_graph,
    squared_norms,
)
from tillhouse.operators.rows import first_per_key, repartition_by_keys, top_per_key
from tillhouse.session import materialize

_NODES_SCHEMA = "dimensions int, shard long, node int, ids array<long>, vector array<double>, edges array<int>"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index.

    ``nodes`` is a materialized table with one row per shard and distinct vector: its ``ids`` and outgoing ``edges``.
    """

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
) -> GraphIndex:
    """Build an index over ``vec_id`` and ``embedding``, in shards of up to roughly ``shard_rows`` rows.

    A row is skipped if its id is null, or its vector is null, all zero, or has a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector. Vectors of different dimensions are never compared.
    """
    num_shards = vectors.count() // shard_rows + 1
    rows = _prepare_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards))
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points, row_to_point = np.unique(_to_matrix(shard), axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(points))
        order = np.roll(
            order, -squared_norms(points[order] - points.mean(axis=0)).argmin()
        )
        points = points[order]
        row_to_node = np.argsort(order)[row_to_point]
        graph = build_graph(points, degree, beam, alpha)
        ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        return pa.table(
            {
                "dimensions": shard["dimensions"][: len(points)],
                "shard": shard["shard"][: len(points)],
                "node": np.arange(len(points), dtype=np.int32),
                "ids": to_list_array(sizes_to_offsets(np.bincount(row_to_node)), ids),
                "vector": to_list_array(
                    np.arange(len(points) + 1) * points.shape[1], points.ravel()
                ),
                "edges": to_list_array(
                    sizes_to_offsets((graph >= 0).sum(axis=1)), graph[graph >= 0]
                ),
            }
        )

    by_shard = repartition_by_keys(rows, "dimensions", "shard").groupBy(
        "dimensions", "shard"
    )
    return GraphIndex(
        materialize(by_shard.applyInArrow(index_shard, _NODES_SCHEMA)), num_shards
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 96,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the schema and validation rules of ``build_index``, and a query never matches its own id. The
    score is the distance in double precision, with ties broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. A wider ``beam`` improves recall.
    """
    queries = materialize(_prepare_vectors(queries))
    num_blocks = queries.count() // block_rows + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))

    def replicate_to_tiles(
        df: DataFrame, column_name: str, num_copies: int
    ) -> GroupedData:
        tile_keys = ("dimensions", "shard", "block")
        replicated = df.withColumn(
            column_name,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_copies - 1))),
        )
        return repartition_by_keys(replicated, *tile_keys).groupBy(*tile_keys)

    def search_tile(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _HITS_SCHEMA.empty_table()
        return _search_shard(nodes.sort_by("node"), query_block, k, max(beam, k + 1))

    tiles = replicate_to_tiles(index.nodes, "block", num_blocks).cogroup(
        replicate_to_tiles(queries, "shard", index.shards)
    )
    hits = tiles.applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))
    return top_per_key(hits, ["query_id"], ["score", "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_rows = rows.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return first_per_key(valid_rows, ["id"], ["vector"]).withColumn(
        "dimensions", F.size("vector")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam: int
) -> pa.Table:
    points = _to_matrix(nodes)
    queries = _to_matrix(query_block)
    query_ids = query_block["id"].to_numpy()
    degrees, id_counts = (
        pc.list_value_length(nodes[name]).to_numpy() for name in ("edges", "ids")
    )
    graph = np.full((len(nodes), degrees.max()), -1, np.int32)
    graph[np.arange(degrees.max()) < degrees[:, None]] = pc.list_flatten(
        nodes["edges"]
    ).to_numpy()
    ids = pc.list_flatten(nodes["ids"]).to_numpy()
    id_offsets = sizes_to_offsets(id_counts)
    # A node's ids are sorted and tie on distance, so only the first k + 1 can reach the top k (one may be the query).
    id_counts = np.minimum(id_counts, k + 1)

    hits = []
    for start in range(0, len(queries), BATCH_SIZE):
        batch_slice = slice(start, start + BATCH_SIZE)
        visited_by_query = beam_search(points, graph, queries[batch_slice], beam)
        for query_id, query, visited in zip(
            query_ids[batch_slice], queries[batch_slice], visited_by_query
        ):
            visited = visited[visited >= 0]
            candidate_ids = ids[concat_ranges(id_offsets[visited], id_counts[visited])]
            scores = np.repeat(
                np.sqrt(np.square(points[visited] - query).sum(axis=1)),
                id_counts[visited],
            )
            order = np.lexsort((candidate_ids, scores))
            top_k = order[candidate_ids[order] != query_id][:k]
            hits.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )
