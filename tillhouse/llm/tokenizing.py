"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    byte_sizes,
    to_list_array,
    concat_ranges,
    slice_by_size,
    split_text_batches,
)
from tillhouse.llm.columns import select_id_and_text

_CACHE_BYTES = 16 * 2**20
_BYTES_PER_CALL = 2**12
_NORMALIZATION_SENSITIVE_PATTERN = r"[\pZ\pM\pC]"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: Path | str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into chunks of ``max_tokens`` plus any remainder.

    Output columns are ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields only ``end_id``. Rows are not deduplicated.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json.value)
        for batch in split_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            yield _build_chunk_batch(
                batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Encoder:
    """Tokenizer wrapper that caches ids per word when an end-of-word suffix lets words be encoded independently."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(tokenizer_json)["model"]
        self._by_word = bool(model.get("end_of_word_suffix"))
        # With unknown tokens, byte fallback or subword prefixes, a token's length may differ from the input it covers.
        is_literal = self._by_word and not any(
            map(model.get, ("unk_token", "byte_fallback", "continuing_subword_prefix"))
        )
        self._token_sizes = (
            _token_sizes(self._tokenizer, model["end_of_word_suffix"])
            if is_literal
            else None
        )
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = TokenizedTexts(texts)
        encoded = self._recall(words.vocabulary.cast(pa.string())).take(words.codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > _CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        # Sort words likely to need per-word encoding last, so they don't force that fallback on the other batches.
        misses = misses[
            pc.sort_indices(
                pc.match_substring_regex(
                    words.take(misses), _NORMALIZATION_SENSITIVE_PATTERN
                )
            ).to_numpy()
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        encoded = [
            self._encode_together(new_words[span])
            for span in slice_by_size(byte_sizes(new_words), _BYTES_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode the words in one tokenizer call to amortise its overhead, then split the ids at word byte offsets.

        Falls back to one call per word if normalisation changes more than case or the tokens don't align with words.
        """
        text = " ".join(words.to_numpy(zero_copy_only=False))
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        if self._token_sizes is None or normalized not in (text, text.lower()):
            return self._encode_each(words)
        ids = np.array(self._ids_of(text), np.uint32)
        spaces = np.flatnonzero(
            np.frombuffer(f" {normalized} ".encode(), np.uint8) == ord(" ")
        )
        word_offsets = spaces - np.arange(len(spaces))
        token_offsets = sizes_to_offsets(self._token_sizes[ids])
        split_indices = token_offsets.searchsorted(word_offsets)
        if (
            split_indices[-1] != len(ids)
            or (token_offsets[split_indices] != word_offsets).any()
        ):
            return self._encode_each(words)
        return to_list_array(split_indices, ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids += self._ids_of(text)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _token_sizes(tokenizer: Tokenizer, suffix: str) -> np.ndarray:
    """Return token lengths by id, excluding the end-of-word suffix, in characters (bytes for a byte-level model)."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    sizes[list(vocabulary.values())] = [
        len(token.removesuffix(suffix)) for token in vocabulary
    ]
    return sizes


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(chunk_lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
