"""SentencePiece n-best encoding and decoding."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    to_list_array,
    split_text_batches,
)
from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.lattice import SCORE_UNIT, Lattice, Vocabulary

_SLICE_BYTES = 3 * 2**20


def best_segmentations(docs: DataFrame, model_path: Path | str, n: int) -> DataFrame:
    """Return up to ``n`` most likely segmentations of each full ``text``, without a shuffle.

    Output columns are ``doc_id``, ``rank`` (1-based), ``score`` (natural log probability), the piece ``ids``, and
    ``round_trip`` (whether the ids decode to the original text). As in SentencePiece, a space is prepended to the text.
    No other normalisation is applied. Out-of-vocabulary characters and a literal U+2581 use byte fallback. Tie-breaking
    depends only on the text. Null or empty text yields one segmentation with no ids. Rows are not deduplicated.
    """
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            row_indices, ranks, scores, paths = zip(
                *_iter_segmentations(vocabulary, batch["text"], n)
            )
            ids = to_list_array(
                sizes_to_offsets([len(path) for path in paths]), np.concatenate(paths)
            )
            texts = batch["text"].cast(pa.large_binary()).take(list(row_indices))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(row_indices)),
                    "rank": pa.array(ranks, pa.int32()),
                    "score": np.array(scores) * SCORE_UNIT,
                    "ids": ids,
                    "round_trip": pc.equal(_decode_ids(vocabulary, ids), texts),
                }
            )

    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    return select_id_and_text(docs).mapInArrow(segment_batches, schema)


def decode(ids: Column, model_path: Path | str) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null elements and control ids are skipped, invalid UTF-8 is replaced with U+FFFD, and an unknown id raises an error.
    """
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    @F.arrow_udf("binary")
    def decode_pieces(piece_ids: pa.Array) -> pa.Array:
        return _decode_ids(vocabulary, piece_ids).cast(pa.binary())

    return F.when(ids.isNotNull(), F.make_valid_utf8(decode_pieces(ids).cast("string")))


def _iter_segmentations(
    vocabulary: Vocabulary, texts: pa.Array, n: int
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield the row index, rank, score and piece ids of each segmentation.

    Pieces never cross word boundaries, so the lattice is built once per distinct word. Only the ``n - 1`` words with
    the lowest regret are searched: a path that deviates from the best path in any other word is matched or outscored
    by at least ``n`` paths.
    """
    words, word_offsets = _split_words_with_spaces(texts)
    lattice = Lattice(vocabulary, words.dictionary)
    best_paths = lattice.best.take(words.indices)
    codes = words.indices.to_numpy()
    ids = best_paths.values.to_numpy()
    id_offsets = best_paths.offsets.to_numpy()
    regrets = lattice.regrets[codes]
    cumulative_scores = sizes_to_offsets(lattice.scores[codes])
    for row_index, (start, end) in enumerate(pairwise(word_offsets.tolist())):
        search_indices = start + np.sort(
            np.argsort(regrets[start:end], kind="stable")[: n - 1]
        )
        fixed_score = (
            cumulative_scores[end]
            - cumulative_scores[start]
            - lattice.scores[codes[search_indices]].sum()
        )
        fixed_spans = pairwise([start - 1, *search_indices, end])
        fixed_ids = [
            ids[id_offsets[left + 1] : id_offsets[right]] for left, right in fixed_spans
        ]
        for rank, (score, word_paths) in enumerate(
            islice(lattice.paths(codes[search_indices].tolist()), n), 1
        ):
            parts = [part for pair in zip(fixed_ids, word_paths) for part in pair]
            yield row_index, rank, fixed_score + score, np.concatenate(
                [*parts, fixed_ids[-1]], dtype=np.int32
            )


def _split_words_with_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, including leading spaces, and each text's offsets into them."""
    prefixed_texts = [b" " + text if text else b"" for text in as_bytes(texts)]
    data = b"".join(prefixed_texts)
    text_offsets = sizes_to_offsets([len(text) for text in prefixed_texts])
    is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start)
    return _to_binary_array(
        pa.py_buffer(data), starts
    ).dictionary_encode(), np.searchsorted(starts, text_offsets)


def _decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    surfaces = vocabulary.surfaces.take(ids.flatten())
    _, offsets, data = surfaces.buffers()
    texts = _to_binary_array(
        data,
        np.frombuffer(offsets, np.int64)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ],
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
