"""A byte-level language model using online logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

Each byte is encoded as a few binary decisions. Five predictors look up each decision by a hash of their context. Their
log odds are combined using a weight set selected by a gate, and an adaptive probability map (APM) corrects the sum.
The predictors' counts come from the whole corpus; the weights and the APM are updated after each byte of a text.

A cell is a context's 60-bit hash followed by the next nibble. Every observed cell has its own count, in a table
sharded by hash range. Texts are grouped into blocks, and each block queries the shards for the odds of its distinct
cells. This keeps frequent contexts from becoming hot keys, and no process holds the whole model.

The cells of a corpus are many times larger than its texts, so they are never on disk all at once. The model stores the
texts and recomputes the counts in waves, one hash range at a time. Only each wave's lookup results are persisted.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    as_bytes,
    sizes_to_offsets,
    byte_sizes,
    to_list_array,
    concat_ranges,
    slice_by_size,
)
from tillhouse.llm.columns import select_id_and_text, text_or_empty
from tillhouse.operators.rows import union_all
from tillhouse.session import materialize, settings
from tillhouse.sources.folders import Folder

# Common Latin-script bytes are encoded as one or two nibbles and all others as three, so fewer decisions are needed.
_ONE_NIBBLE_BYTES = b" etaonirshldcu"
_TWO_NIBBLE_BYTES = b"mwgfbpyvkzqx,.-\xc3"
_NUM_BRANCHES = 19

_HISTORY_BYTES = 16
_END_MARKER = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ").lower()
_NUM_PREDICTORS = 5
_NUM_GATES = 10
_LOG_ODDS_STEP = np.float32(1 / 10)
_MAP_RADIUS = 15
_MAP_CELLS = 2 * _MAP_RADIUS + 1
_MIXER_LEARNING_RATE = 0.1
_MAP_LEARNING_RATE = 0.1
_BYTES_PER_BATCH = 2**14
_CELLS_PER_BATCH = 2**14
_BLOCK_BYTES = 2**22
# Each text has its own weights and APM, which limits how many short texts fit in a block.
_TEXT_OVERHEAD = 128
_SHARD_BYTES = 2**20
# A hash's high bits are its section. The first sections hold the four short contexts, the rest hold the word pairs.
_NUM_SECTIONS = 16
_NUM_SHORT_CONTEXT_SECTIONS = 4
_MAX_WAVES = 8
_MIN_SHARDS_PER_WAVE = 8
# Texts are processed in parts, as lookup results are also larger than the texts. Each extra part recomputes the counts.
_MAX_PARTS = 3
_MIN_BLOCKS_PER_PART = 8
_MIN_PARTITIONS_PER_CORE = 8
# Safe as a sentinel because quantized log odds are clipped to [-127, 127].
_UNEQUAL_ODDS_MARKER = 128
# Without this, the shuffle files of a finished step stay on disk until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BLOCK_COUNTS_SCHEMA = "block long, shard long, cells binary, counts binary"
_BLOCK_ODDS_SCHEMA = "block long, shard long, odds binary"

_Decisions = tuple[np.ndarray, np.ndarray, np.ndarray]
_Grouped = GroupedData | PandasCogroupedOps


@dataclass(frozen=True)
class ContextModel:
    """A trained model. ``counts`` covers every cell of the corpus and is recomputed from the stored ``texts`` on read.

    ``weights`` holds the initial mixer weights for every text.
    """

    texts: DataFrame
    counts: DataFrame
    shards: int
    weights: np.ndarray


def train_context_model(docs: DataFrame) -> ContextModel:
    """Train a model on the full ``text`` of every row. The result doesn't depend on the partitioning.

    Contexts are never pruned or merged, except by hash collision. With empty input, every decision has even odds.
    """
    with Folder.temporary(docs.sparkSession, "contexts") as work_dir, _block_settings(
        docs.sparkSession
    ):
        texts, size = _assign_blocks(docs.select(text_or_empty()), materialize)
        num_shards = _num_shards(size)
        counts = _count_cells_per_block(texts, num_shards)
        leave_one_out_odds = _process_in_waves(
            lambda wave: _group_wave_by_shard(counts, wave),
            lambda rows: _compress_odds(_compute_leave_one_out_odds(rows)),
            num_shards,
            work_dir,
        )
        weights = _fit_initial_weights(
            [
                _cogroup_with_odds(texts, leave_one_out_odds, part)
                for part in _part_filters(size)
            ]
        )
    return ContextModel(texts, counts, num_shards, weights)


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    postprocess: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    work_dir: Folder,
) -> DataFrame:
    """Score each text. ``postprocess`` maps batches of doc_id, text, bits and n_bytes to output rows of ``schema``.

    The result is backed by ``work_dir``, which must exist until the rows are written elsewhere. A large corpus is
    processed in parts, each of which recomputes the model's counts. Only one part's lookup results and one wave's
    cells are on disk at a time.
    """
    weights = model.weights

    def score_block(block: pa.Table, block_odds: pa.Table) -> pa.Table:
        columns = {name: block[name].combine_chunks() for name in ("doc_id", "text")}
        bits, n_bytes = BlockCoder(
            columns["text"], _decompress_odds(block_odds)
        ).measure(weights)
        return pa.Table.from_batches(
            postprocess(pa.record_batch({**columns, "bits": bits, "n_bytes": n_bytes}))
        )

    def score_part(part: Column) -> DataFrame:
        queries_df = _count_cells_per_block(texts.filter(part), num_shards).drop(
            "counts"
        )
        with Folder.temporary(docs.sparkSession, "answers") as odds_dir:
            odds_df = _process_in_waves(
                lambda wave: _group_wave_by_shard(queries_df, wave).cogroup(
                    _group_wave_by_shard(counts, wave)
                ),
                lambda queries, shard: _compress_odds(_lookup_odds(queries, shard)),
                num_shards,
                odds_dir,
            )
            return work_dir.store(
                _cogroup_with_odds(texts, odds_df, part).applyInArrow(
                    score_block, schema
                )
            )

    with _block_settings(docs.sparkSession):
        texts, size = _assign_blocks(select_id_and_text(docs), work_dir.store)
        # Reshard a small model, or its few shards would receive all the lookups of a large corpus.
        num_shards = max(model.shards, _num_shards(size // len(_part_filters(size))))
        counts = (
            model.counts
            if num_shards == model.shards
            else _count_cells_per_block(model.texts, num_shards)
        )
        return union_all([score_part(part) for part in _part_filters(size)])


class BlockCoder:
    """Scores a block of texts, given the ``odds`` of their distinct cells in ascending cell order.

    Each text is scored independently, so its cost doesn't depend on the other texts in the block.
    """

    def __init__(self, texts: pa.Array, odds: np.ndarray) -> None:
        self._odds = _OddsHashTable(*_count_cells(texts), odds)
        self._octets, offsets = _concat_spans(_to_normalized_streams(texts))
        self._sizes = np.diff(offsets) - _HISTORY_BYTES
        self._by_size = np.argsort(-self._sizes)
        self._starts = offsets[self._by_size] + _HISTORY_BYTES

    def measure(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cost in bits and its normalized length in bytes, including the end marker.

        Vectorized across texts: each step predicts one byte of every text and records the loss before updating.
        """
        num_texts = len(self._sizes)
        weights = np.tile(weights.astype(np.float32).ravel(), num_texts)
        predictors = np.arange(_NUM_PREDICTORS)[:, None]
        # Opposite log odds share a bucket and get opposite corrections, so a decision's probabilities still sum to one.
        num_buckets = _MAP_CELLS - _MAP_RADIUS
        corrections = np.zeros(num_texts * num_buckets, np.float32)
        nats = np.zeros(num_texts)
        for nibbles, cells, text_idx, positions in self._windows():
            log_odds = _observed_log_odds(self._odds.of(cells))
            log_odds *= _LOG_ODDS_STEP
            weight_offsets = (text_idx * _NUM_GATES + nibbles.gates) * _NUM_PREDICTORS
            map_offsets = text_idx * num_buckets
            carry_masks = [
                (np.roll(nibbles.earlier, -1) == nibble_idx).astype(np.float32)
                for nibble_idx in (1, 2)
            ]
            learning_rates = _MIXER_LEARNING_RATE / np.sqrt(
                16 * (nibbles.earlier + 1) + positions + 1, dtype=np.float32
            )
            probabilities = np.empty((4, len(text_idx)), np.float32)
            for step, (start, end) in enumerate(
                pairwise([*_find_run_starts(positions).tolist(), len(text_idx)]),
                int(positions[0]) + 1,
            ):
                inputs = log_odds[:, :, start:end]
                weight_idx = weight_offsets[start:end] + predictors
                active_weights = weights.take(weight_idx, mode="clip")
                logits = np.einsum("pdn,pn->dn", inputs, active_weights)

                # Calibrate the mixer's output with the APM correction for its confidence bucket.
                confidence = _clip_in_place(np.rint(logits + logits), _MAP_RADIUS)
                bucket = np.abs(confidence).astype(np.intp)
                bucket += map_offsets[start:end]
                sign = _clip_in_place(confidence, 1)
                logits += sign * corrections.take(bucket, mode="clip")
                probabilities[:, start:end] = probability = _sigmoid_in_place(logits)

                # Accumulate each byte's gradients into its last nibble, whose weights are written last.
                error = 1 - probability
                gradients = np.einsum("pdn,dn->pn", inputs, error, order="C")
                next_gradients = gradients.reshape(-1)[1:]
                for carry_mask in carry_masks:
                    next_gradients += (gradients * carry_mask[start:end]).ravel()[:-1]
                gradients *= learning_rates[start:end]
                active_weights += _clip_in_place(gradients, 0.25)
                weights[weight_idx.ravel()] = active_weights.ravel()
                map_updates = np.zeros(map_offsets[end - 1] + num_buckets, np.float32)
                np.add.at(map_updates, bucket.ravel(), (sign * error).ravel())
                map_updates *= _MAP_LEARNING_RATE / step**0.5
                corrections[: len(map_updates)] += _clip_in_place(map_updates, 0.5)
            nats[self._by_size] -= np.bincount(
                text_idx, np.log(probabilities).sum(axis=0), num_texts
            )
        return nats / np.log(2), self._sizes

    def _windows(
        self,
    ) -> Iterator[tuple["_Nibbles", np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (nibbles, cells, text indices, positions) for each window of byte positions, in position order."""
        start, sizes = 0, self._sizes[self._by_size]
        sections = [
            _assign_sections(self._octets, is_pair) for is_pair in (False, True)
        ]
        while len(sizes := sizes[sizes > start]):
            end = min(start + max(_BYTES_PER_BATCH // len(sizes), 1), sizes[0])
            active_counts = np.searchsorted(-sizes, -np.arange(start, end))
            positions = np.repeat(np.arange(start, end), active_counts)
            text_idx = concat_ranges(0, active_counts)
            nibbles = _Nibbles(self._octets, self._starts[text_idx] + positions)
            yield nibbles, nibbles.all_cells(*sections), text_idx[
                nibbles.byte
            ], positions[nibbles.byte]
            start = end


class _OddsHashTable:
    """Maps a block's cells to their odds. On collision, frequent cells take priority and the rest go to an overflow table."""

    def __init__(
        self, cells: np.ndarray, counts: np.ndarray, odds: np.ndarray, level: int = 1
    ) -> None:
        bits = len(cells).bit_length()
        self._factor = np.uint64(pow(int(GOLDEN_RATIO_64), level, 2**64))
        self._shift = 64 - bits
        self._table = np.zeros(2**bits, [("cell", "<u8"), ("odds", "<u8")])
        slots = self._slots(cells)
        frequent = np.flatnonzero(counts > 2)
        self._table["cell"][slots] = cells
        self._table["cell"][slots[frequent]] = cells[frequent]
        is_inserted = self._table["cell"][slots] == cells
        inserted = np.flatnonzero(is_inserted)
        overflow = np.flatnonzero(~is_inserted)
        self._table["odds"][slots[inserted]] = odds[inserted]
        del slots, inserted
        self._rest = (
            _OddsHashTable(cells[overflow], counts[overflow], odds[overflow], level + 1)
            if len(overflow)
            else None
        )

    def of(self, cells: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._slots(cells), mode="clip")
        odds = entries["odds"].astype(np.uint32)
        misses = np.flatnonzero(entries["cell"] != cells)
        if len(misses):
            odds.put(misses, self._rest.of(cells.take(misses)))
        return odds

    def _slots(self, cells: np.ndarray) -> np.ndarray:
        slots = cells * self._factor
        slots >>= self._shift
        return slots.view(np.int64)


def _to_normalized_streams(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, leave one space after every word, and add the history padding and end marker."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE).strip() for text in as_bytes(texts)
    ]
    octets, offsets = _concat_spans(normalized)
    is_space = octets[_HISTORY_BYTES:] == ord(" ")
    for text_idx in np.unique(
        offsets[1:].searchsorted(np.flatnonzero(is_space[1:] & is_space[:-1]))
    ).tolist():
        while b"  " in normalized[text_idx]:
            normalized[text_idx] = normalized[text_idx].replace(b"  ", b" ")
    return [
        b"".join([b" " * _HISTORY_BYTES, words, b" " if words else b"", _END_MARKER])
        for words in normalized
    ]


def _concat_spans(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated spans prefixed with history padding, and their offsets excluding that padding."""
    sizes = np.fromiter(map(len, spans), np.int64)
    return np.frombuffer(
        b"".join([b" " * _HISTORY_BYTES, *spans]), np.uint8
    ), sizes_to_offsets(sizes)


def _build_nibble_codes() -> np.ndarray:
    """Map each byte to up to three ``16 * branch + nibble`` codes, where the branch identifies the preceding nibbles."""
    codes = np.array(
        [[15, 32 + byte // 16, 48 + byte, -1] for byte in range(256)], np.int16
    )
    codes[list(_TWO_NIBBLE_BYTES)] = [[14, 16 + nibble, -1, -1] for nibble in range(16)]
    codes[list(_ONE_NIBBLE_BYTES)] = [[nibble, -1, -1, -1] for nibble in range(14)]
    return codes


def _build_word_context_table() -> np.ndarray:
    """Map the space bitmask of the last 16 bytes to a gate and the shifts that isolate the last one or two words."""
    cumulative_spaces = np.cumsum(
        np.arange(2**_HISTORY_BYTES)[:, None] >> np.arange(_HISTORY_BYTES) & 1, axis=1
    )
    word_length = (cumulative_spaces < 1).sum(axis=1)
    pair_length = (cumulative_spaces < 2).sum(axis=1)
    shifts = np.clip(
        [64 - 8 * word_length, 64 - 8 * pair_length, 128 - 8 * pair_length], 0, 64
    )
    return np.column_stack([np.minimum(word_length, _NUM_GATES - 1), *shifts]).astype(
        np.uint8
    )


_NIBBLE_CODES = _build_nibble_codes()
_WORD_CONTEXT_TABLE = _build_word_context_table()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_RATIO_64
    return values ^ values >> 32


def _assign_sections(octets: np.ndarray, is_pair: bool) -> np.ndarray:
    """Return the short-context or word-pair section of each byte after the first ``_HISTORY_BYTES``.

    The section depends only on bytes implied by the context: one for a short context, three for a pair. This lets a
    wave select its bytes without hashing every context.
    """
    third_last, second_last, last = (
        octets[_HISTORY_BYTES - lag : -lag] for lag in (3, 2, 1)
    )
    if not is_pair:
        return last * 157 // (256 // _NUM_SHORT_CONTEXT_SECTIONS)
    return (last * 157 + second_last * 107 + third_last * 59) // (
        256 // (_NUM_SECTIONS - _NUM_SHORT_CONTEXT_SECTIONS) + 1
    ) + _NUM_SHORT_CONTEXT_SECTIONS


class _Nibbles:
    """The nibbles of the bytes whose ``_HISTORY_BYTES`` of history begin at ``starts``.

    For each nibble, ``byte`` is its index into ``starts``, ``at`` that offset, and ``earlier`` its index in the byte.
    """

    def __init__(self, octets: np.ndarray, starts: np.ndarray) -> None:
        codes = _NIBBLE_CODES.take(
            octets[_HISTORY_BYTES:].take(starts, mode="clip"), axis=0, mode="clip"
        )
        slots = np.flatnonzero(codes >= 0)
        self.byte, self.earlier = slots >> 2, slots & 3
        self.at = starts.take(self.byte, mode="clip")
        symbols = codes.take(slots, mode="clip").astype(np.uint64)
        self._branches = symbols >> 4 << 32
        self._values = symbols & 15
        history = np.ndarray(
            len(octets) - _HISTORY_BYTES, f"V{_HISTORY_BYTES}", octets, strides=(1,)
        )[self.at]
        space_masks = np.packbits(history.view(np.uint8) == ord(" ")).view(">u2")
        self._far, self._near = history.view("<u8").reshape(-1, 2).T.copy()
        self.gates, *self._shifts = _WORD_CONTEXT_TABLE.take(
            space_masks, axis=0, mode="clip"
        ).T.copy()

    def cells(self, sections: np.ndarray | int, is_pair: bool) -> list[np.ndarray]:
        """Return the cells for each of the four short contexts, or for the word pair if ``is_pair``."""
        recent_bytes, (word_shift, near_pair_shift, far_pair_shift) = (
            self._near,
            self._shifts,
        )
        if is_pair:
            rows = [
                _mix_bits(
                    _mix_bits(self._far >> far_pair_shift) * GOLDEN_RATIO_64
                    + (recent_bytes >> near_pair_shift)
                )
                + (near_pair_shift + far_pair_shift)
            ]
        else:
            rows = [
                recent_bytes >> 56,
                recent_bytes >> 48,
                recent_bytes >> 32,
                _mix_bits(recent_bytes >> word_shift) + word_shift,
            ]
        section_and_nibble = np.uint64(sections) << 60 | self._values
        for predictor, row in enumerate(rows, _NUM_PREDICTORS - 1 if is_pair else 0):
            row += self._branches
            row += predictor * _NUM_BRANCHES << 32
            row *= GOLDEN_RATIO_64
            row >>= 8
            row <<= 4
            row |= section_and_nibble
        return rows

    def all_cells(
        self, short_sections: np.ndarray, pair_sections: np.ndarray
    ) -> np.ndarray:
        """Return the cells for all predictors, given both ``_assign_sections`` results for the bytes."""
        return np.stack(
            self.cells(short_sections.take(self.at), False)
            + self.cells(pair_sections.take(self.at), True)
        )


def _compute_decisions(spans: list[bytes]) -> _Decisions:
    """Return per-predictor cells, group sizes and byte positions for the nibbles after each span's ``_HISTORY_BYTES``.

    The contexts are the last one, two and four bytes, the current word prefix, and that prefix with the previous word.
    Nibbles are grouped by gate (the position within the word), then by span, so those sharing weights are contiguous.
    """
    octets, offsets = _concat_spans(spans)
    non_space = (octets != ord(" ")).view(np.uint8)
    gates = np.zeros(offsets[-1], np.uint8)
    in_word = np.ones(offsets[-1], np.uint8)
    for lag in range(1, _NUM_GATES):
        in_word &= non_space[_HISTORY_BYTES - lag : -lag]
        gates += in_word
    gates[offsets[:-1, None] + np.arange(_HISTORY_BYTES)] = _NUM_GATES
    nibbles = _Nibbles(
        octets,
        np.argsort(gates, kind="stable")[: offsets[-1] - _HISTORY_BYTES * len(spans)],
    )
    cells = nibbles.all_cells(
        _assign_sections(octets, False), _assign_sections(octets, True)
    )
    gate_ranges = pairwise(
        nibbles.gates.searchsorted(np.arange(_NUM_GATES + 1, dtype=np.uint8)).tolist()
    )
    sizes = np.diff(
        [nibbles.at[start:end].searchsorted(offsets) for start, end in gate_ranges]
    )
    return (
        cells,
        sizes,
        nibbles.at
        - np.repeat(np.tile(offsets[:-1] + _HISTORY_BYTES, _NUM_GATES), sizes.ravel()),
    )


def _iter_decision_batches(texts: pa.Array) -> Iterator[_Decisions]:
    spans = [
        text[start : start + _BYTES_PER_BATCH + _HISTORY_BYTES]
        for text in _to_normalized_streams(texts)
        for start in range(0, len(text) - _HISTORY_BYTES, _BYTES_PER_BATCH)
    ]
    for chunk in slice_by_size(
        np.array([len(span) for span in spans]), _BYTES_PER_BATCH
    ):
        yield _compute_decisions(spans[chunk])


def _assign_blocks(
    texts: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the rows with ``block`` and ``part`` columns added, and the total text size in bytes.

    Each block is stored as one row, so it is stable and its texts reach a single task together, without a shuffle.
    """

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _iter_blocks(
            _add_block_ids(batches, TaskContext.get().partitionId() << 32)
        ):
            docs = rows.drop_columns("block").to_struct_array().combine_chunks()
            size = byte_sizes(docs.field("text")).sum() + len(_END_MARKER) * len(docs)
            keys = {"block": [block], "part": [block % _MAX_PARTS], "size": [size]}
            yield pa.record_batch(
                {**keys, "docs": to_list_array(sizes_to_offsets([len(docs)]), docs)}
            )

    # A block takes one step per byte of its longest text, so group texts of similar length.
    length_desc = F.octet_length("text").desc()
    partitioned_df = texts.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(length_desc, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(length_desc)
    schema = (
        f"block long, part long, size long, docs array<{texts.schema.simpleString()}>"
    )
    with settings(texts.sparkSession, {"spark.sql.files.maxRecordsPerFile": 1}):
        blocks_df = store(sorted_df.mapInArrow(pack_blocks, schema))
    return (
        blocks_df.select("block", "part", F.inline("docs")),
        blocks_df.agg(F.zeroifnull(F.sum("size"))).first()[0],
    )


def _add_block_ids(
    batches: Iterable[pa.RecordBatch], block: int
) -> Iterator[pa.RecordBatch]:
    """Append a block ID column, starting at ``block``. A block ends with the text that reaches its size limit."""
    block_bytes = 0
    for batch in batches:
        block_ids = []
        for size in byte_sizes(batch["text"]).tolist():
            if block_bytes >= _BLOCK_BYTES:
                block, block_bytes = block + 1, 0
            block_bytes += size + _TEXT_OVERHEAD
            block_ids.append(block)
        yield batch.append_column("block", pa.array(block_ids, pa.int64()))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield (block ID, rows) for each run of rows with the same ``block``, regardless of batch boundaries."""
    chunks = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(
            [*_find_run_starts(batch["block"].to_numpy()), len(batch)]
        )
    )
    for block, rows in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
        yield block, pa.Table.from_batches(rows)


def _part_filters(size: int) -> list[Column]:
    """Return filter conditions that split the blocks of a ``size``-byte corpus into parts."""
    if size < _MAX_PARTS * _MIN_BLOCKS_PER_PART * _BLOCK_BYTES:
        return [F.lit(True)]
    return [F.col("part") == part for part in range(_MAX_PARTS)]


def _block_settings(spark: SparkSession) -> AbstractContextManager:
    partitions_key = "spark.sql.shuffle.partitions"
    min_partitions = _MIN_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        # Blocks and shards are few and large, so a low partition count would cause skew.
        partitions_key: max(int(spark.conf.get(partitions_key)), min_partitions),
        "spark.sql.parquet.compression.codec": "zstd",
        # Rows are large: each holds a whole block, or one shard's lookup results for a block.
        "spark.sql.parquet.columnarReaderBatchSize": 64,
    }
    return settings(spark, {**SHUFFLE_CLEANUP_CONF, **overrides})


def _process_in_waves(
    group_wave: Callable[[int], _Grouped],
    compute_odds: Callable,
    num_shards: int,
    work_dir: Folder,
) -> DataFrame:
    """Apply ``compute_odds`` to each shard, one wave at a time, and store the results.

    Short contexts run last because they shuffle the least data and leave the most output on disk.
    """
    waves = reversed(range(_num_waves(num_shards)))
    return union_all(
        [
            work_dir.store(
                group_wave(wave).applyInArrow(compute_odds, _BLOCK_ODDS_SCHEMA)
            )
            for wave in waves
        ]
    )


def _cogroup_with_odds(
    texts: DataFrame, odds_df: DataFrame, part: Column
) -> PandasCogroupedOps:
    odds_df = odds_df.withColumn("part", F.col("block") % _MAX_PARTS)
    return (
        texts.filter(part)
        .groupBy("block")
        .cogroup(odds_df.filter(part).groupBy("block"))
    )


def _num_shards(size: int) -> int:
    """Return the shard count for ``size`` bytes of text. With multiple waves, no shard spans two sections."""
    num_shards = size // _SHARD_BYTES + 1
    return (
        num_shards
        if _num_waves(num_shards) == 1
        else num_shards + -num_shards % _NUM_SECTIONS
    )


def _num_waves(num_shards: int) -> int:
    """Return the wave count, a power of two so that each wave covers whole sections."""
    return min(
        2 ** max((num_shards // _MIN_SHARDS_PER_WAVE).bit_length() - 1, 0), _MAX_WAVES
    )


def _count_cells(
    texts: pa.Array, sections: Iterable[int] = range(_NUM_SECTIONS)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' sorted distinct cells within ``sections``, and their counts."""
    octets, offsets = _concat_spans(_to_normalized_streams(texts))
    section_counts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for is_pair, section_group in groupby(
        sections, lambda section: section >= _NUM_SHORT_CONTEXT_SECTIONS
    ):
        byte_sections = _assign_sections(octets, is_pair)
        byte_sections[offsets[:-1, None] + np.arange(_HISTORY_BYTES)] = _NUM_SECTIONS
        for section in section_group:
            if len(starts := np.flatnonzero(byte_sections == section)):
                section_counts.append(
                    (_count_pairs if is_pair else _count_short_context_cells)(
                        octets, starts, section
                    )
                )
    cells, counts = zip(*section_counts)
    return np.concatenate(cells), np.concatenate(counts)


def _count_pairs(
    octets: np.ndarray, starts: np.ndarray, section: int
) -> tuple[np.ndarray, np.ndarray]:
    cells = np.concatenate(
        [
            _Nibbles(octets, starts[chunk]).cells(section, True)[0]
            for chunk in _cache_sized_slices(starts)
        ]
    )
    cells.sort()
    run_starts = _find_run_starts(cells)
    return cells[run_starts], np.diff(run_starts, append=len(cells))


def _count_short_context_cells(
    octets: np.ndarray, starts: np.ndarray, section: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count short-context cells. Most bytes recur with the same four contexts, so deduplicate them before hashing."""
    context_keys = np.concatenate(
        [
            _short_context_keys(octets, starts[chunk])
            for chunk in _cache_sized_slices(starts)
        ]
    )
    next_bytes = octets[_HISTORY_BYTES:].take(starts)
    order = _argsort_by_high_bits(
        (_mix_bits(context_keys) + next_bytes) * GOLDEN_RATIO_64
    )
    run_starts = _find_run_starts(context_keys.take(order), next_bytes.take(order))
    starts, run_lengths = starts[order[run_starts]], np.diff(
        run_starts, append=len(order)
    )
    cells, counts = [], []
    for chunk in _cache_sized_slices(starts):
        nibbles = _Nibbles(octets, starts[chunk])
        cells += nibbles.cells(section, False)
        counts += [run_lengths[chunk][nibbles.byte]] * (_NUM_PREDICTORS - 1)
    cells, order = _sort_with_indices(np.concatenate(cells))
    run_starts = _find_run_starts(cells)
    return cells[run_starts], np.add.reduceat(
        np.concatenate(counts).take(order), run_starts
    )


def _short_context_keys(octets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the last eight bytes of each history, masking all but the last four and the current word with spaces."""
    recent_bytes = np.ndarray(
        len(octets) - _HISTORY_BYTES, "V8", octets, _HISTORY_BYTES - 8, (1,)
    )[starts].view("<u8")
    mask = (recent_bytes.view(np.uint8) == ord(" ")).view("<u8")
    for shift in (8, 16, 32):
        mask |= mask >> shift
    return recent_bytes ^ (recent_bytes ^ 0x20202020) & (mask & 0x01010101) * 255


def _cache_sized_slices(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _CELLS_PER_BATCH)
        for start in range(0, len(values), _CELLS_PER_BATCH)
    )


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys`` by their high bits, in place. Indices replace the low bits, as sort is faster than argsort."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


def _sort_with_indices(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cells and their original indices."""
    index_bits = len(cells).bit_length()
    varying_bits = max(int(cells.min() ^ cells.max()).bit_length(), 5)
    order = _argsort_by_high_bits(
        cells >> 4 << 68 - varying_bits >> index_bits + 4 << index_bits + 4
        | (cells & 15) << index_bits
    )
    cells = cells.take(order)
    if (cells[1:] < cells[:-1]).any():
        exact_order = np.argsort(cells, kind="stable")
        return cells[exact_order], order[exact_order]
    return cells, order


def _count_cells_per_block(texts: DataFrame, num_shards: int) -> DataFrame:
    """Run ``_count_cells`` on each block and split the result by shard. Shards are hash ranges, so cells stay sorted.

    Each ``wave`` is a separate branch of the union, so filtering on that column prunes the other branches.
    """

    def count_sections(
        sections: list[int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block, rows in _iter_blocks(batches):
            cells, counts = _count_cells(rows["text"].combine_chunks(), sections)
            if len(cells):
                shard = ((cells >> 32) * num_shards >> 32).astype(np.int64)
                row_starts = _find_run_starts(shard)
                keys = {
                    "block": np.full(len(row_starts), block),
                    "shard": shard[row_starts],
                }
                yield pa.record_batch(
                    {**keys, **_encode_count_columns(cells, counts, row_starts)}
                )

    num_waves = _num_waves(num_shards)
    # A wave does little work per block, so coalesce many blocks into each task.
    num_tasks = max(
        num_shards // (4 * num_waves),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = texts.select("block", "text").coalesce(num_tasks)
    return union_all(
        [
            blocks_df.mapInArrow(
                partial(count_sections, sections), _BLOCK_COUNTS_SCHEMA
            ).withColumn("wave", F.lit(wave))
            for wave, sections in enumerate(
                np.arange(_NUM_SECTIONS).reshape(num_waves, -1).tolist()
            )
        ]
    )


def _group_wave_by_shard(block_counts: DataFrame, wave: int) -> GroupedData:
    return block_counts.filter(F.col("wave") == wave).drop("wave").groupBy("shard")


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _pack_binary_rows(values: np.ndarray, row_starts: np.ndarray) -> pa.Array:
    """Return the raw bytes of ``values`` as a binary array, split at ``row_starts``."""
    offsets = pa.array(np.append(row_starts, len(values)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(row_starts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def _encode_count_columns(
    cells: np.ndarray, counts: np.ndarray, row_starts: np.ndarray
) -> dict[str, pa.Array]:
    """Encode sorted cells and their counts as binary columns, split at ``row_starts``.

    The five low bytes of a cell are incompressible and stored raw. The high bytes are delta-encoded within each row.
    """
    compressor = _compressor()
    columns = {"cells": [], "counts": []}
    high = cells >> 40
    middle = (cells >> 32).astype(np.uint8)
    low = cells.astype("<u4")
    deltas = np.diff(high, prepend=high[:1])
    deltas[row_starts] = high[row_starts]
    for row in map(slice, row_starts.tolist(), [*row_starts[1:].tolist(), None]):
        columns["cells"].append(
            b"".join(
                [_compress_small_ints(deltas[row], compressor), low[row], middle[row]]
            )
        )
        columns["counts"].append(_compress_small_ints(counts[row], compressor))
    return {name: pa.array(rows, pa.binary()) for name, rows in columns.items()}


def _compressor() -> zstandard.ZstdCompressor:
    """Create a compressor tuned for entropy coding.

    Values in hash order repeat only by chance, so searching for matches would waste time and space.
    """
    entropy_only = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6
    )
    return zstandard.ZstdCompressor(compression_params=entropy_only)


def _compress_small_ints(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Encode 64-bit values as a zstd frame of one byte each, followed by the raw values of 255 or more."""
    is_large = values >= 255
    octets = values.astype(np.uint8)
    octets[is_large] = 255
    return compressor.compress(octets) + values[is_large].tobytes()


def _decompress_frames(rows: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, bytes]]:
    """Yield each row's decompressed first frame and its trailing bytes."""
    decompressor = zstandard.ZstdDecompressor()
    for row in rows.to_numpy():
        frame = decompressor.decompressobj()
        yield np.frombuffer(frame.decompress(row), np.uint8), frame.unused_data


def _decompress_small_ints(
    rows: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode each row's ``_compress_small_ints`` output, yielding the values and the trailing bytes."""
    for octets, trailing in _decompress_frames(rows):
        values = octets.astype(np.uint64)
        large_idx = np.flatnonzero(octets == 255)
        values[large_idx] = np.frombuffer(trailing, np.uint64, len(large_idx))
        yield values, np.frombuffer(trailing, np.uint8)[8 * len(large_idx) :]


def _decode_cells(rows: pa.Table) -> Iterator[np.ndarray]:
    for deltas, trailing in _decompress_small_ints(rows["cells"]):
        yield (deltas.cumsum() << 8 | trailing[4 * len(deltas) :]) << 32 | trailing[
            : 4 * len(deltas)
        ].view("<u4")


def _deduplicate_cells(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows' sorted distinct cells, and the inverse indices that map each input cell to them."""
    cells, order = _sort_with_indices(np.concatenate([*_decode_cells(rows)]))
    inverse = np.zeros_like(order)
    inverse[order[1:]] = np.cumsum(cells[1:] != cells[:-1])
    return cells[_find_run_starts(cells)], inverse


def _sum_counts(rows: pa.Table, inverse: np.ndarray) -> np.ndarray:
    sums = np.zeros(inverse.max() + 1, np.int64)
    np.add.at(
        sums,
        inverse,
        np.concatenate(
            [counts for counts, _ in _decompress_small_ints(rows["counts"])]
        ).view(np.int64),
    )
    return sums


def _aggregate_cell_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows' sorted distinct cells and their total counts."""
    cells, inverse = _deduplicate_cells(rows)
    return cells, _sum_counts(rows, inverse)


def _compute_leave_one_out_odds(block_counts: pa.Table) -> pa.Table:
    """Compute each block's odds from the shard's total counts, leaving out one observation."""
    cells, inverse = _deduplicate_cells(block_counts)
    return _build_odds_table(
        block_counts,
        _odds(cells, _sum_counts(block_counts, inverse), cells, left_out=1).take(
            inverse
        ),
    )


def _lookup_odds(queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the odds of the queried cells. Each cell is computed once, however many blocks query it."""
    query_cells, inverse = _deduplicate_cells(queries)
    odds = (
        _odds(*_aggregate_cell_counts(shard), query_cells)
        if len(shard)
        else np.zeros(len(query_cells), "<u4")
    )
    return _build_odds_table(queries, odds.take(inverse))


def _build_odds_table(queries: pa.Table, odds: np.ndarray) -> pa.Table:
    row_starts = sizes_to_offsets(
        [zstandard.frame_content_size(row) for row in queries["cells"].to_numpy()]
    )[:-1]
    return queries.select(["block", "shard"]).append_column(
        "odds", _pack_binary_rows(odds, row_starts)
    )


def _compress_odds(block_odds: pa.Table) -> pa.Table:
    """Compress the odds column. Most cells have four equal odds, stored as one byte; the rest are appended in full."""
    compressor, rows = _compressor(), []
    for row in block_odds["odds"].to_numpy():
        odds = np.frombuffer(row, "<u4")
        unequal = np.flatnonzero(odds != (odds & 255) * 0x01010101)
        codes = odds.astype(np.uint8)
        codes[unequal] = _UNEQUAL_ODDS_MARKER
        rows.append(
            compressor.compress(codes) + compressor.compress(odds[unequal].tobytes())
        )
    return block_odds.drop_columns("odds").append_column(
        "odds", pa.array(rows, pa.binary())
    )


def _decompress_odds(block_odds: pa.Table) -> np.ndarray:
    """Reassemble a block's odds from the ``_compress_odds`` output of all shards."""
    decompressor = zstandard.ZstdDecompressor()
    rows = []
    for codes, trailing in _decompress_frames(block_odds.sort_by("shard")["odds"]):
        odds = codes * np.uint32(0x01010101)
        odds[np.flatnonzero(codes == _UNEQUAL_ODDS_MARKER)] = np.frombuffer(
            decompressor.decompress(trailing), "<u4"
        )
        rows.append(odds)
    return np.concatenate(rows)


def _odds(
    cells: np.ndarray, counts: np.ndarray, asked: np.ndarray, left_out: int = 0
) -> np.ndarray:
    """Return each ``asked`` cell's four decision log odds, packed into one integer. Unseen contexts get even odds."""

    def quantize_log_odds(
        branch_count: np.ndarray, sibling_count: np.ndarray | int
    ) -> np.ndarray:
        ratio = (np.maximum(branch_count - left_out, 0) + 0.4) / (sibling_count + 0.4)
        return (
            _clip_in_place(np.rint(np.log(ratio) / _LOG_ODDS_STEP), 127)
            .astype(np.int8)
            .view(np.uint8)
            .astype(np.uint32)
        )

    context_starts = _find_run_starts(cells >> 4)
    contexts = cells[context_starts] >> 4
    cumulative_counts = sizes_to_offsets(counts)
    # One bit per nibble observed in a context. The popcount of the bits below a nibble gives its cell's offset.
    nibble_bitmaps = np.diff(
        sizes_to_offsets(1 << (cells.astype(np.uint32) & 15))[
            np.append(context_starts, len(cells))
        ]
    ).astype(np.uint32)
    odds = np.empty(len(asked), "<u4")
    for chunk in _cache_sized_slices(asked):
        context = asked[chunk] >> 4
        nibble = asked[chunk].astype(np.uint32) & 15
        min_idx, max_idx = contexts.searchsorted([context.min(), context.max()])
        context_idx = (min_idx + contexts[min_idx:max_idx].searchsorted(context)).clip(
            max=len(contexts) - 1
        )
        start, bitmap = context_starts[context_idx], nibble_bitmaps[context_idx] * (
            contexts[context_idx] == context
        )
        parent_count = (
            cumulative_counts[start + np.bitwise_count(bitmap)]
            - cumulative_counts[start]
        )
        # Most contexts contain only the queried nibble, so all four decisions have the same odds.
        odds[chunk] = quantize_log_odds(parent_count, 0) * 0x01010101
        branching = np.flatnonzero(bitmap & ~(1 << nibble) != 0)
        start, bitmap, nibble, parent_count, packed_odds = (
            start[branching],
            bitmap[branching],
            nibble[branching],
            parent_count[branching],
            0,
        )
        for decision, shift in enumerate((3, 2, 1, 0)):
            low = nibble >> shift << shift
            branch_start, branch_end = (
                start + np.bitwise_count(bitmap & (1 << bound) - 1)
                for bound in (low, low + 2**shift)
            )
            branch_count = (
                cumulative_counts[branch_end] - cumulative_counts[branch_start]
            )
            packed_odds |= (
                quantize_log_odds(branch_count, parent_count - branch_count)
                << 8 * decision
            )
            parent_count = branch_count
        odds[chunk][branching] = packed_odds
    return odds


def _observed_log_odds(odds: np.ndarray) -> np.ndarray:
    """Unpack the quantized log odds of each observed outcome, indexed by predictor, decision and nibble."""
    log_odds = np.empty((_NUM_PREDICTORS, 4, odds.shape[1]), np.float32)
    for decision in range(4):
        log_odds[:, decision] = odds.astype(np.int8)
        odds = odds >> 8
    return log_odds


def _clip_in_place(values: np.ndarray, limit: float) -> np.ndarray:
    """Clip ``values`` to ``[-limit, limit]`` in place."""
    return values.clip(-limit, limit, out=values)


def _sigmoid_in_place(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in place."""
    np.exp(np.negative(logits, out=logits).clip(-30, 15, out=logits), out=logits)
    logits += 1
    return np.divide(1, logits, out=logits)


def _fit_initial_weights(cogrouped_parts: list[PandasCogroupedOps]) -> np.ndarray:
    """Fit the mixer weights with one Newton step per gate from uniform weights, over all decisions in the corpus.

    Uses leave-one-out odds, since the rarest contexts would otherwise look like perfect predictors.
    """
    uniform_weights = np.full(_NUM_PREDICTORS, _LOG_ODDS_STEP / _NUM_PREDICTORS)

    def compute_hessian_and_gradient(block: pa.Table, block_odds: pa.Table) -> pa.Table:
        sums = np.zeros((_NUM_GATES, _NUM_PREDICTORS + 1, _NUM_PREDICTORS))
        texts = block["text"].combine_chunks()
        lookup = _OddsHashTable(*_count_cells(texts), _decompress_odds(block_odds))
        for cells, sizes, _ in _iter_decision_batches(texts):
            odds = lookup.of(cells).view(np.int8)
            for gate, (start, end) in enumerate(
                pairwise(sizes_to_offsets(4 * sizes.sum(axis=1)).tolist())
            ):
                log_odds = odds[:, start:end].astype(np.float32)
                error = 1 / (1 + np.exp(uniform_weights @ log_odds))
                sums[gate, :-1] += (
                    (log_odds * (error - error * error))
                    @ log_odds.T
                    * _LOG_ODDS_STEP**2
                )
                sums[gate, -1] += log_odds @ error * _LOG_ODDS_STEP
        return pa.table({"place": np.arange(sums.size), "value": sums.ravel()})

    sums = np.zeros((_NUM_GATES, _NUM_PREDICTORS + 1, _NUM_PREDICTORS))
    for blocks in cogrouped_parts:
        totals = (
            blocks.applyInArrow(
                compute_hessian_and_gradient, "place long, value double"
            )
            .groupBy("place")
            .agg(F.sum("value"))
        )
        for flat_idx, value in totals.collect():
            sums.flat[flat_idx] += value
    hessian = sums[:, :-1] + 100 * np.eye(_NUM_PREDICTORS)
    gradient = sums[:, -1]
    return 1 / _NUM_PREDICTORS + np.linalg.solve(hessian, gradient[..., None])[..., 0]
