from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.minhash import (
    NUM_PERMUTATIONS,
    JaccardSimilarity,
    estimate_differing_samples,
    minhash,
    odd_sketches,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = split_lowercase_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            low, high = sorted([group_ids[id_a], group_ids[id_b]])
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in group_ids.items()
    ]


def test_odd_sketches_estimate_high_similarities():
    base_text = generate_prose(0, 1000)
    shingle_sets = list(
        JaccardSimilarity().shingle_sets(
            pa.array(
                [
                    apply_random_edits(base_text, num_edits, num_edits)
                    for num_edits in range(30)
                ]
            )
        )
    )
    sketches = odd_sketches(np.array([minhash(shingles) for shingles in shingle_sets]))
    exact_jaccard = np.array(
        [
            len(np.intersect1d(shingle_sets[0], other))
            / len(np.union1d(shingle_sets[0], other))
            for other in shingle_sets
        ]
    )
    errors = (
        1
        - estimate_differing_samples(sketches[:1], sketches) / NUM_PERMUTATIONS
        - exact_jaccard
    )
    assert errors[0] == 0 and np.abs(errors).mean() < 0.03


def test_pairs_at_threshold_share_an_lsh_band_and_pass_sketch_filter():
    hashes = np.random.default_rng(0).integers(0, 2**64, (2000, 100), np.uint64)
    left, right = (
        np.array([minhash(row) for row in side])
        for side in (hashes[:, :90], hashes[:, 10:])
    )
    similarity = JaccardSimilarity()
    assert (similarity.bands(left) == similarity.bands(right)).any(axis=1).all()
    assert similarity.plausible(odd_sketches(left), odd_sketches(right)).all()
    assert not similarity.plausible(odd_sketches(left), odd_sketches(right[::-1])).any()


def test_groups_match_brute_force_with_small_block_size(spark):
    distinct_words = [f"w{i}" for i in range(400)]
    template = generate_prose(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ntwo three",
        # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is just below it.
        *["a b c d e f g h", "a b c d e f g", "i j k l m n o", "i j k l m n"],
        *[" ".join(distinct_words[start : start + 100]) for start in range(0, 300, 10)],
        *[
            apply_random_edits(generate_prose(1, 200), seed, seed % 9)
            for seed in range(90)
        ],
        *[
            f"{template} {generate_prose(seed, 60 + seed % 3)}"
            for seed in range(100, 160)
        ],
        *[
            f"{template} {generate_prose(seed, 10 + seed % 40)}"
            for seed in range(200, 230)
        ],
        *[
            generate_prose(3, 20_000),
            apply_random_edits(generate_prose(3, 20_000), 0, 50),
        ],
    ]
    groups = near_duplicate_groups(
        create_documents_df(spark, texts), JaccardSimilarity(width=4), block_size=8
    )
    assert collect_rows(groups) == brute_force_groups(dict(enumerate(texts)), 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        (3, generate_prose(1, 200)),
        (2, apply_random_edits(generate_prose(1, 200), 0, 1)),
        (None, generate_prose(1, 200)),
        (None, "alone"),
    ]
    texts += [(5, "twice"), (5, "twice"), (5, "the same id"), (6, None), (7, "")]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in texts])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:2] for row in collect_rows(deduplicated)] == [
        texts[i] for i in (1, 6, 5, 7, 8, 3)
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_rows(near_duplicate_groups(create_documents_df(spark, texts))) == [
        (0, 0, 0, True)
    ] * len(texts)


def test_query_matches_brute_force(spark, medium_data):
    texts = dict(
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_rows(
        queries.near_duplicates(spark, medium_data)
    ) == brute_force_groups(texts, 4)
