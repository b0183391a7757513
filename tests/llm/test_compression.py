import base64
import random

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    collect_by_id,
    make_docs_df,
    get_executed_plan,
    make_prose,
    run_expected_sql,
)
from tickloom.llm.compression import CompressionThresholds, classify_by_compression
from tickloom.llm.jobs import compression_verdicts, read_table


def make_random_text(num_words):
    rng = random.Random(num_words)
    return " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(num_words)
    )


def test_counts_match_sql_and_compression_filter_rejects_only_junk(spark, corpus):
    classified_df = compression_verdicts(spark, corpus)
    expected = run_expected_sql(corpus, "word_counts")
    assert_same_rows(classified_df.select(expected.column_names), expected)
    assert "Exchange" not in get_executed_plan(classified_df)
    rejected_df = classified_df.filter("not kept and not base_failed").join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    assert {row.quality for row in rejected_df.collect()} == {0}


def test_counts_match_hand_computed_example(spark):
    (row,) = classify_by_compression(
        make_docs_df(spark, ["a b c <é>\n \n \na b c <é>\nx\u00a0y a\tb c\r\n"])
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (12, 18, 4, 1, 11)


def test_compression_filter_rejects_junk_that_passes_word_count_checks(
    spark, documents
):
    article = (
        classify_by_compression(documents)
        .filter("kept and n_chunks >= 4")
        .orderBy("doc_id")
        .first()
        .text
    )
    listing = " ".join(f"item-number-{index:06d}" for index in range(400))
    results = collect_by_id(
        classify_by_compression(
            make_docs_df(
                spark,
                [
                    article,
                    listing,
                    make_random_text(200),
                    f"{listing} {make_random_text(500)}",
                ],
            )
        )
    )
    assert not any(row.base_failed for row in results.values())
    assert [results[n].band_fault for n in range(4)] == [
        None,
        "repetitive",
        "incompressible",
        "faulty_chunks",
    ]
    assert [results[n].kept for n in range(4)] == [True, False, False, False]
    assert (
        results[3].n_repetitive_chunks >= 3 and results[3].n_incompressible_chunks >= 3
    )


def test_thresholds_are_length_dependent_and_inclusive():
    assert [CompressionThresholds().fault(length, 0.76) for length in (1023, 1024)] == [
        None,
        "incompressible",
    ]
    assert [CompressionThresholds().fault(length, 0.39) for length in (1023, 1024)] == [
        "repetitive",
        None,
    ]


def test_handles_edge_case_rows(spark):
    half_repeated = f"{make_prose(1, 25)} {make_prose(2, 50)} {make_prose(1, 25)}"
    rows = [
        (0, None),
        (1, ""),
        (2, make_prose(3, 400_000)),
        (3, half_repeated),
        (3, half_repeated),
        (None, make_prose(4, 49)),
    ]
    docs = make_docs_df(spark, rows).withColumns(
        {"kept": F.lit("?"), "result": F.lit(7), "N_WORDS": F.lit(None)}
    )
    classified_df = classify_by_compression(docs)
    results = collect_by_id(classified_df)
    assert classified_df.count() == 6 and results[2].result == 7
    assert [
        (results[n].n_words, results[n].ratio, results[n].kept) for n in (0, 1)
    ] == [(0, None, False)] * 2
    assert (results[2].n_words, results[2].n_chunks) == (
        400_000,
        -(-len(rows[2][1]) // 2048),
    )
    assert (
        results[3].n_repeat_words,
        results[3].base_failed,
        results[None].base_failed,
    ) == (50, False, True)
    assert classify_by_compression(docs.limit(0)).collect() == []
