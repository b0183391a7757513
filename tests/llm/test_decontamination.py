import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    collect_by_id,
    make_docs_df,
    get_executed_plan,
    make_prose,
    run_expected_sql,
    table,
)
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.jobs import benchmark_overlap


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_job_matches_sql_in_single_scan(spark, corpus):
    overlap_df = benchmark_overlap(spark, corpus)
    assert_same_rows(
        overlap_df.drop("spans"), run_expected_sql(corpus, "benchmark_overlap")
    )
    plan = get_executed_plan(overlap_df.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert not overlap_df.filter("contaminated").isEmpty()


@pytest.mark.parametrize(
    "window, max_bytes", [(13, 10**6), (13, 600), (8, 10**6), (1, 10**6)]
)
def test_anchor_search_matches_brute_force(spark, window, max_bytes):
    rng = random.Random(window)
    items = [rng.choices(["a", "aa"], k=rng.randint(7, 40)) for _ in range(20)]
    texts = [rng.choices(["a", "aa"], k=rng.randint(0, 80)) for _ in range(200)]
    docs = make_docs_df(spark, map(" ".join, texts))
    benchmark_df = make_benchmark_df(spark, map(" ".join, items))
    results = collect_by_id(
        find_contamination(docs, benchmark_df, window, max_benchmark_bytes=max_bytes)
    )
    for doc_id, words in enumerate(texts):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item_words in enumerate(items):
            size = min(window, len(item_words))
            ngrams = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + size]) in ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(str(item_id))
        row = results[doc_id]
        assert {
            span.first_word + offset
            for span in row.spans
            for offset in range(span.n_words)
        } == matched_positions
        assert (row.n_hit, row.item_ids) == (
            len(matched_positions),
            sorted(matched_item_ids),
        )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "Ünïcode 😀 first:  WHAT is\nthe café's   name?! Well: «it» is Chez-Zoé."
    items = [("q1", "What is the café's name?", "chez Zoé")]
    benchmark_df = table(
        spark, items, item_id=pa.string(), question=pa.string(), answer=pa.string()
    )
    (row,) = find_contamination(
        make_docs_df(spark, [text]), benchmark_df, item_texts=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is\nthe café's   name",
        "Chez-Zoé",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (14, 8, ["q1"])


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(
        spark, [(10, "zz"), (9, "ZZ!"), (9, "zz"), (None, "yy"), (1, None), (2, "?!")]
    )
    rows = [
        (0, None),
        (1, ""),
        (2, f"{make_prose(1, 19)} zz"),
        (3, f"{make_prose(1, 20)} zz"),
        (4, f"{make_prose(2, 400_000)} zz"),
    ]
    docs = make_docs_df(spark, [*rows, rows[2], (None, "yy")]).withColumns(
        {"spans": F.lit(1), "n_hit": F.lit(None)}
    )
    overlap_df = find_contamination(docs, benchmark_df)
    actual = {
        doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for doc_id, row in collect_by_id(overlap_df).items()
    }
    assert actual == {
        0: (0, 0, [], False),
        1: (0, 0, [], False),
        2: (20, 1, ["10", "9"], True),
        3: (21, 1, ["10", "9"], False),
        4: (400_001, 1, ["10", "9"], False),
        None: (1, 1, [], True),
    }
    assert overlap_df.count() == 7
    assert (
        find_contamination(docs, benchmark_df.limit(0)).filter("n_hit = 0").count() == 7
    )
    assert find_contamination(docs.limit(0), benchmark_df).collect() == []
