from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_ordered_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.lattice import SCORE_UNIT, Vocabulary
from tillhouse.llm.segmentation import best_segmentations, decode
from tillhouse.llm.tokenizing import tokenizer_file

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a",
    "  two   spaces ",
    "unhappily ever after",
    "the the the the",
    generate_prose(1, 60),
    generate_prose(2, 3000),
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def best_scores(vocabulary, text, n):
    """Return the n-best Viterbi scores for the full text, keeping the top n at each position."""
    surfaces = vocabulary.surfaces.to_pylist()
    ids = {
        surfaces[i].decode(): i
        for i in range(vocabulary.byte_ids.max() + 1, len(surfaces))
    }
    text, n_best = f" {text}" if text else "", [[0]]
    for end, char in enumerate(text, 1):
        starts = [
            start for start in range(max(end - 16, 0), end) if text[start:end] in ids
        ]
        scores = [
            score + vocabulary.scores[ids[text[start:end]]]
            for start in starts
            for score in n_best[start]
        ]
        if char not in ids:
            scores += [
                score
                + vocabulary.scores[vocabulary.byte_ids[list(char.encode())]].sum()
                for score in n_best[-1]
            ]
        n_best.append(sorted(scores, reverse=True)[:n])
    return [score * SCORE_UNIT for score in n_best[-1]]


@pytest.mark.parametrize("n", [1, 7])
def test_n_best_segmentations_match_reference_and_round_trip(spark, model, n):
    vocabulary = Vocabulary(model.read_bytes())
    processor = SentencePieceProcessor(model_file=str(model))
    result = best_segmentations(
        with_conflicting_columns(create_documents_df(spark, TEXTS)).coalesce(2),
        model,
        n,
    )
    rows_by_doc_id = defaultdict(list)
    for row in result.withColumn("decoded", decode(F.col("ids"), model)).collect():
        rows_by_doc_id[row.doc_id].append(row)
    for doc_id, text in enumerate(TEXTS):
        rows = rows_by_doc_id[doc_id]
        assert [(row.rank, row.score) for row in rows] == list(
            enumerate(best_scores(vocabulary, text, n), 1)
        )
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        for row in rows:
            assert row.round_trip and row.decoded == (text or "")
            assert not text or processor.decode(row.ids) == text
            assert row.score == vocabulary.scores[row.ids].sum() * SCORE_UNIT


def test_decode_handles_edge_case_ids(spark, model):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([1, None, 2],), ([3 + 0xFF],)]
    ).coalesce(1)
    assert collect_ordered_rows(df.select(decode(F.col("ids"), model))) == [
        (None,),
        ("",),
        ("",),
        ("�",),
    ]


def test_handles_empty_input_and_null_text(spark, model):
    null_docs = create_documents_df(spark, [None])
    assert (
        collect_ordered_rows(best_segmentations(null_docs.union(null_docs), model, 3))
        == [(0, 1, 0.0, [], True)] * 2
    )
    assert best_segmentations(create_documents_df(spark, []), model, 3).isEmpty()


def test_query_round_trips_every_document(spark, medium_data):
    totals = queries.piece_segmentations(spark, medium_data).agg(
        F.count_if(F.col("rank") == 1), F.every("round_trip")
    )
    assert tuple(totals.first()) == (
        queries.read_table(spark, medium_data, "documents").count(),
        True,
    )
