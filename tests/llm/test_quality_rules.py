import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import final_plan, collect_ordered_rows, collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import (
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
    build_language_profiles,
)

CLEAN_TEXTS = [generate_prose(seed, 50 + 10 * seed) for seed in range(40)]


@pytest.fixture(scope="module")
def references(spark):
    return build_language_profiles(
        with_conflicting_columns(
            create_documents_df(spark, CLEAN_TEXTS).union(
                create_documents_df(spark, CLEAN_TEXTS, None)
            )
        )
    )


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_jensen_shannon_distance_matches_hand_computed_values(spark):
    histograms = [
        ([1, 3], [2, 6]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
    ]
    df = create_df(spark, "p array<long>, q array<long>", histograms)
    distances = [
        row[0]
        for row in collect_ordered_rows(
            df.select(jensen_shannon_distance(F.col("p"), F.col("q")))
        )
    ]
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_base_metrics_match_brute_force(spark, references):
    def build_text(num_words, num_repeated):
        return " ".join(
            f"w{i}" for i in [*range(num_words - num_repeated), *range(num_repeated)]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_prose(1, 30_000),
        build_text(49, 0),
        build_text(60, 15),
        build_text(60, 16),
    ]
    result = assess_quality(
        with_conflicting_columns(create_documents_df(spark, texts)), references
    )
    assert [row[:7] for row in collect_rows(result)] == [
        (doc_id, *expected_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert "Python" not in final_plan(result) and "hashpartitioning" not in final_plan(
        result
    )


def test_keeps_typical_texts_and_drops_outliers(spark, references):
    text = generate_prose(100, 600)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    outliers = [
        text.upper(),
        keywords,
        " ".join(str(7**i) for i in range(100)),
        None,
        generate_prose(1, 49),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*CLEAN_TEXTS, text, *outliers])
    )
    filtered = filter_by_quality(docs.union(docs), references)
    assert filtered.columns == docs.columns
    assert [row[0] for row in collect_rows(filtered)] == [
        doc_id for doc_id in range(len(CLEAN_TEXTS) + 1) for _ in range(2)
    ]


def test_languages_without_a_profile_are_not_penalized(spark, references):
    greek = " ".join(f"λέξη{'α' * i}" for i in range(60))
    unseen_lang, null_lang = (
        assess_quality(create_documents_df(spark, [greek], lang), references).first()
        for lang in ("el", None)
    )
    assert (unseen_lang.kept, unseen_lang.char_distance, unseen_lang.word_distance) == (
        True,
        None,
        None,
    )
    assert (
        null_lang.kept
        and null_lang.char_distance > 0
        and null_lang.word_distance is None
    )


def test_empty_input_produces_empty_output(spark):
    assert assess_quality(
        create_documents_df(spark, []),
        build_language_profiles(create_documents_df(spark, [])),
    ).isEmpty()


def test_query_matches_brute_force_and_agrees_with_labels(spark, medium_data):
    texts = dict(
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        queries.read_table(spark, medium_data, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    rows = queries.quality_verdicts(spark, medium_data).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: expected_base_metrics(text) for doc_id, text in texts.items()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    )
