from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import final_plan, collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.boilerplate import remove_boilerplate
from tillhouse.llm.urls import extract_host
from tillhouse.operators import joins


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_removes_lines_repeated_within_a_site(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        ("a", "Menu\nhalf\n\nfirst\n Menu\r", "half\n\nfirst", 2),
        ("a", "Menu\nhalf\n\nown\nown\nown", "half\n\nown\nown\nown", 1),
        ("a", "Menu", "", 1),
        ("a", None, None, 0),
        ("b", "Menu\nelsewhere", "Menu\nelsewhere", 0),
        (None, "Footer\nx\n", "x\n", 1),
        (None, "y\nFooter", "y", 1),
    ]
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, (source, text, _, _) in enumerate(cases)
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    cleaned = remove_boilerplate(
        docs, max_ratio=0.5, min_pages=2, removed_column="lost"
    )
    assert collect_rows(cleaned.select("doc_id", "text", "lost")) == [
        (doc_id, *case[2:]) for doc_id, case in enumerate(cases)
    ]
    assert collect_rows(cleaned.drop("text", "lost")) == collect_rows(docs.drop("text"))


def test_duplicate_pages_count_once_when_count_copies_is_false(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [(1, "same\npage", "en", "a", 9)] * 4)
    assert collect_rows(remove_boilerplate(docs).select("text")) == [("",)] * 4
    assert collect_rows(remove_boilerplate(docs, count_copies=False)) == collect_rows(
        docs
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_removes_low_frequency_footer_from_large_site(spark, count_copies):
    bodies = [f"page {i}" + "\na quotation" * (i < 5) for i in range(500)]
    texts = [body + "\nFooter" * (i % 50 == 0) for i, body in enumerate(bodies)]
    cleaned = remove_boilerplate(
        create_documents_df(spark, texts), count_copies=count_copies
    )
    assert [
        text for _, text in collect_rows(cleaned.select("doc_id", "text"))
    ] == bodies


def test_site_can_be_derived_from_url(spark):
    pages = [
        (f"https://{host}/{n}", f"Top\n{n}")
        for n, host in enumerate(["a.test", "A.test", "a.test", "b.test"])
    ]
    cleaned = remove_boilerplate(
        create_df(spark, "url string, text string", pages),
        site=extract_host(F.col("url")),
    )
    assert collect_rows(cleaned.select("text")) == [("0",), ("1",), ("2",), ("Top\n3",)]


def test_handles_edge_case_and_very_long_texts(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(30_000))
    cleaned = remove_boilerplate(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, *(f"{boilerplate}\n{body}" for body in "abc")]
        )
    )
    assert [text for _, text in collect_rows(cleaned.select("doc_id", "text"))] == [
        *EDGE_CASE_TEXTS,
        "a",
        "b",
        "c",
    ]
    assert remove_boilerplate(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_without_shuffling_text(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents").collect()
    page_counts = Counter(doc.source for doc in docs)
    line_counts = Counter(
        (doc.source, line)
        for doc in docs
        for line in {line.strip() for line in doc.text.split("\n")}
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if key[1] and count >= 3 and count / page_counts[key[0]] > 0.01
    }
    expected = {
        d.doc_id: [
            line
            for line in d.text.split("\n")
            if (d.source, line.strip()) not in boilerplate
        ]
        for d in docs
    }
    result = queries.documents_without_boilerplate(spark, medium_data)
    plan = final_plan(result)
    assert (
        boilerplate
        and "Python" not in plan
        and "Arrow" not in plan
        and "hashpartitioning" not in plan
    )
    assert collect_rows(result.select("doc_id", "text")) == sorted(
        (doc_id, "\n".join(lines)) for doc_id, lines in expected.items()
    )
