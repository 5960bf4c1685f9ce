import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from tillhouse.session import materialize

BANNER = "Subscribe to the newsletter"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus: ids 0-39 are clean, 40-59 spam, 60 too short, 61-66 exact or near duplicates, the rest edge cases."""
    clean_texts = [generate_prose(seed, 200).replace("\n", " ") for seed in range(40)]
    texts = [
        f"{BANNER}\n{text}" if doc_id % 2 else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [
        "!! ".join(generate_prose(seed, 100).upper().split()) for seed in range(20)
    ]
    texts += [
        generate_prose(70, 30),
        apply_random_edits(clean_texts[1], 0, 1),
        *[clean_texts[2]] * 5,
        *EDGE_CASE_TEXTS,
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    duplicates = create_df(
        spark, DOCUMENTS_SCHEMA, [(0, clean_texts[0], None, None, None)] * 2
    )
    docs = with_conflicting_columns(create_documents_df(spark, texts).union(duplicates))
    docs.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = create_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id < 40)) for doc_id in range(60)],
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_stages_produce_expected_rows_and_preserve_schema(spark, folder):
    docs = raw_docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()
    ids = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert set(ids["quality_classifier"]) & set(range(67)) == {
        *range(40),
        *range(60, 67),
    }
    assert (
        ids["quality_rules"] == ids["line_dedup"] == [0, 0, *range(40), *range(61, 67)]
    )
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text) > 0
        for row in outputs["line_dedup"]
    )
    assert ids["near_dedup"] == ids["best_fit_packing"] == list(range(40))
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in outputs["best_fit_packing"]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
