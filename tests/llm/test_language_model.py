import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_lowercase_words,
    generate_prose,
)
from tillhouse.llm import context_mixing, queries

PHRASE = "quick brown foxes jump over lazy dogs while green ideas sleep"
TRAINING_TEXTS = [
    f"{generate_prose(seed, 150)} {PHRASE}" for seed in range(60)
] + EDGE_CASE_TEXTS[:5]


def reference_nibble_contexts(text):
    """Yield each nibble's five contexts, as raw bytes, along with its value."""
    stream = (
        b" " * 16
        + "".join(f"{word} " for word in split_lowercase_words(text)).encode()
        + b"\n"
    )
    for offset, byte in enumerate(stream[16:]):
        history = stream[offset : offset + 16]
        words = history.split(b" ")
        contexts = (
            history[-1:],
            history[-2:],
            history[-4:],
            words[-1][-8:],
            b" ".join(words[-2:]),
        )
        for symbol in context_mixing._NIBBLE_CODES[byte].tolist():
            if symbol >= 0:
                yield [
                    (*context, symbol // 16) for context in enumerate(contexts)
                ], symbol % 16


def test_odds_are_computed_once_for_cells_shared_across_blocks(spark, monkeypatch):
    blocks = create_documents_df(spark, [PHRASE] * 6).withColumnRenamed(
        "doc_id", "block"
    )
    block_counts = context_mixing._count_cells_per_block(blocks, 1).toArrow()
    original_odds = context_mixing._odds
    call_sizes = []

    def odds_spy(cells, counts, query_cells, left_out=0):
        call_sizes.append(len(query_cells))
        return original_odds(cells, counts, query_cells, left_out)

    monkeypatch.setattr(context_mixing, "_odds", odds_spy)
    cells, counts = context_mixing._count_cells(pa.array([PHRASE] * 6))
    for left_out, result in enumerate(
        [
            context_mixing._lookup_odds(block_counts, block_counts),
            context_mixing._compute_leave_one_out_odds(block_counts),
        ]
    ):
        assert (
            result["odds"].drop_null().to_pylist()
            == [original_odds(cells, counts, cells, left_out).tobytes()] * 6
        )
    assert call_sizes == [len(cells)] * 2


@pytest.mark.parametrize("shards", [1, 9])
def test_cell_counts_are_exact_and_under_half_their_uncompressed_size(spark, shards):
    texts = [generate_prose(1, 20_000), None]
    block_counts = context_mixing._count_cells_per_block(
        create_documents_df(spark, texts).withColumnRenamed("doc_id", "block"), shards
    ).toArrow()
    cells, counts = context_mixing._count_cells(pa.array(texts))
    assert [
        part.tolist() for part in context_mixing._aggregate_cell_counts(block_counts)
    ] == [cells.tolist(), counts.tolist()]
    assert block_counts.nbytes < (cells.nbytes + counts.nbytes) / 2
