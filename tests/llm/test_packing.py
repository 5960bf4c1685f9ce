import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.packing import assemble_sequences, best_fit_decreasing, pack
from tillhouse.llm.tokenizing import _Encoder, tokenize_and_chunk, tokenizer_file

CHUNKS_SCHEMA = "doc_id long, piece int, length long"


def naive_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def validated_sequence_loads(rows):
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_plan_matches_naive_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=200))
    loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for i in range(step.count):
            loads[step.first_sequence + i // step.per_sequence] += step.length
    assert sorted(loads.values()) == naive_best_fit_loads(lengths, capacity)


def test_plan_stays_small_for_a_trillion_chunks():
    counts = {length: 10**9 + length**3 % 1009 for length in range(1, 2049)}
    plan = list(best_fit_decreasing(counts, 2048))
    assert (
        sum(step.count for step in plan) == sum(counts.values()) and len(plan) < 20_000
    )


def test_offsets_are_contiguous_and_independent_of_partitioning(spark):
    lengths = [7] * 200 + [i * 37 % 50 + 1 for i in range(300)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)] + [
        (None, None, 9),
        (0, 0, 7),
    ]
    chunks = with_conflicting_columns(create_df(spark, CHUNKS_SCHEMA, rows))
    packed = pack(chunks, 50, salts=4)
    assert packed.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    assert validated_sequence_loads(packed.collect()) == naive_best_fit_loads(
        [*lengths, 9, 7], 50
    )
    assert collect_rows(pack(chunks.repartition(3), 50, salts=4)) == collect_rows(
        packed
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_df(
                spark, CHUNKS_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
            ),
            10,
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), "a " * 63, "a " * 64]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start : start + 64]),
                    ids[start : start + 64].tobytes(),
                )
            )
    docs = with_conflicting_columns(create_documents_df(spark, texts)).coalesce(2)
    assert (
        collect_rows(tokenize_and_chunk(docs, tokenizer_file(name), 64, end_id=0))
        == expected
    )


def test_sequences_are_assembled_in_order(spark):
    chunks = create_df(
        spark,
        f"{CHUNKS_SCHEMA}, ids binary",
        [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbcccc"), (3, 0, 3, b"d" * 12)],
    )
    assert collect_rows(assemble_sequences(pack(chunks, 3))) == [
        (0, b"d" * 12, [3], [0]),
        (1, b"bbbbccccaaaa", [2, 1], [0, 2]),
    ]


def test_empty_input_produces_no_chunks(spark):
    assert pack(queries.token_chunks(create_documents_df(spark, [])), 2048).isEmpty()


def test_query_packs_all_documents_with_best_fit(spark, medium_data):
    rows = queries.packed_chunks(spark, medium_data).collect()
    assert validated_sequence_loads(rows) == naive_best_fit_loads(
        [row.length for row in rows], 2048
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    docs = queries.read_table(spark, medium_data, "documents").collect()
    ids = {
        doc.doc_id: np.array([*tokenizer.encode(doc.text or "").ids, 0], "<u4")
        for doc in docs
    }
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )


def test_uncached_words_are_batch_encoded_without_changing_token_ids():
    # Synthetic words that expand, shrink, split or are removed during normalization.
    texts = [
        generate_prose(2, 20_000),
        "a \u00a0 bc\u00a0İİİİ e\u0301 !İ \u212a \x01 </w>",
        *EDGE_CASE_TEXTS,
    ]
    encoder = _Encoder(tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8"))
    expected = [
        encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert len(encoder._tokenizer.mock_calls) < len(set(texts[0].split())) / 10
    for text in texts[1:]:
        for words in (
            pa.array(pair, pa.string()) for pair in pairwise(split_words(text))
        ):
            assert encoder._encode_together(words) == encoder._encode_each(words)
