import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.classifier import (
    Features,
    TrainingConfig,
    train_ftrl,
    train_classifier,
)

LABELS_SCHEMA = "doc_id long, label int"
SMALL_TRAINING_CONFIG = TrainingConfig(feature_bits=16, shard_examples=40)


def generate_spam(seed: int, num_words: int = 80) -> str:
    return "!! ".join(generate_prose(seed, num_words).upper().split())


def scores(spark, model, texts):
    return [
        score
        for _, score in collect_rows(
            create_documents_df(spark, texts).select(
                "doc_id", model.score(F.col("text"))
            )
        )
    ]


def test_single_ftrl_update_matches_hand_computed_weights():
    example = Features(np.array([0, 1]), np.array([2.0, 0.1]))
    config = TrainingConfig(feature_bits=2, epochs=1, alpha=0.5, beta=1, l1=0.2, l2=1)
    # The gradients are -1 and -0.05; the second is within the L1 threshold, so its weight stays zero.
    assert train_ftrl([example], np.array([1]), config) == pytest.approx(
        [0.8 / 5, 0, 0, 0]
    )


def test_training_handles_dirty_labels_and_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark,
        [
            *(generate_prose(n, 80) if n % 2 else generate_spam(n) for n in range(100)),
            *EDGE_CASE_TEXTS,
        ],
    )
    dirty_labels = [
        (100, 0),
        (101, None),
        (102, 7),
        (None, 1),
        (1, 1),
        (103, 0),
        (103, 1),
        (999, 1),
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)] + dirty_labels
    )
    model = train_classifier(
        with_conflicting_columns(docs.union(docs)), labels, SMALL_TRAINING_CONFIG
    )
    texts = [
        generate_prose(500, 200),
        generate_spam(501),
        f"{generate_prose(1, 500)} {generate_spam(2, 30_000)}",
        *EDGE_CASE_TEXTS,
    ]
    (
        prose_score,
        spam_score,
        mostly_spam_score,
        null_score,
        empty_score,
        *other_scores,
    ) = scores(spark, model, texts)
    assert prose_score > 0.9 and spam_score < 0.1 and mostly_spam_score < 0.5
    assert null_score == empty_score and all(
        0 < score < 1 for score in [null_score, *other_scores]
    )
    assert train_classifier(
        docs.repartition(3), labels, SMALL_TRAINING_CONFIG
    ).weights.value == pytest.approx(model.weights.value)


def test_scores_default_to_one_half_without_labels(spark):
    model = train_classifier(
        create_documents_df(spark, []),
        create_df(spark, LABELS_SCHEMA, []),
        SMALL_TRAINING_CONFIG,
    )
    assert scores(spark, model, ["anything", None]) == [0.5, 0.5]
    assert scores(spark, model, []) == []


def test_query_is_accurate_on_held_out_labels(spark, medium_data):
    labels = queries.read_table(spark, medium_data, "labels")
    rows = (
        queries.quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.85
        )
