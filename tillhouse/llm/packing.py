"""Best-fit decreasing packing (Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces of equal length are interchangeable, so best fit runs on a length histogram of at most ``capacity`` rows and
plans where the n-th piece of each length goes. Spark then ranks the pieces and joins them to that plan.
The result equals a single best-fit pass over the whole corpus, with no wasted space at shard boundaries.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import wrap_rows_in_struct
from tillhouse.session import materialize


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length pieces, starting at ``first_rank``, ``per_sequence`` to each sequence."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, indexed by their free space in a segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length`` tokens, or None if there is none, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def take(self, free_space: int) -> range:
        sequence_ids = self._with_room[free_space].pop()
        self._update(free_space)
        return sequence_ids

    def add(self, free_space: int, sequence_ids: range) -> None:
        if sequence_ids:
            self._with_room[free_space].append(sequence_ids)
            self._update(free_space)

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    counts_by_length: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the fullest sequence that fits them, opening a new one when none does.

    A sequence that receives a piece stays the best fit for that length while it has space, so whole ranges are filled
    at once. Each length creates at most two new ranges, and a range holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths. This bounds the number of placements by ``(2 * capacity) ** 1.5``, regardless of the number of pieces.
    """
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length, num_pieces in sorted(counts_by_length.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            free_space = open_sequences.tightest(length) or capacity
            per_sequence = min(free_space // length, num_pieces - rank)
            num_needed = (num_pieces - rank) // per_sequence
            if free_space == capacity:
                candidate_ids = range(num_sequences, num_sequences + num_needed)
                num_sequences = num_sequences + num_needed
            else:
                candidate_ids = open_sequences.take(free_space)
            assigned_ids = candidate_ids[:num_needed]
            open_sequences.add(free_space, candidate_ids[num_needed:])
            open_sequences.add(free_space - per_sequence * length, assigned_ids)
            yield Placement(
                length,
                rank,
                per_sequence * len(assigned_ids),
                per_sequence,
                assigned_ids.start,
                capacity - free_space,
            )
            rank += per_sequence * len(assigned_ids)


def pack(pieces: DataFrame, capacity: int, salts: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, preserving other columns.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are ordered by a hash of their ids, so the
    result doesn't depend on partitioning; duplicate rows are placed separately. A length that is null or outside
    1 to ``capacity`` raises ``ValueError``. To mitigate skew, each length is ranked across up to ``salts`` tasks.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in best_fit_decreasing(histogram, capacity)],
        pa.schema(dict.fromkeys(Placement._fields, pa.int64())),
    )
    assignments = (
        _rank_within_length(pieces, salts)
        .join(F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .filter("turn >= 0 AND turn < count")
    )
    return assignments.select(
        "row.*",
        F.expr("first_sequence + turn DIV per_sequence").alias("sequence_id"),
        F.expr("first_offset + turn % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, salts: int) -> DataFrame:
    salted = wrap_rows_in_struct(
        pieces,
        F.col("length"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).alias("salt"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.withColumn("place", rank_in_salt).join(
        salt_offsets, ["length", "salt"]
    )
    return ranked.select(
        "row", "length", (F.col("before") + F.col("place") - 1).alias("rank")
    )
