from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    collect_by_id,
    make_docs_df,
    get_executed_plan,
    make_prose,
    table,
)
from tickloom.llm.grading import (
    ABUSIVE,
    CLEAN,
    JUNK,
    fit_grade_model,
    grade_documents,
    grades_from_flags,
)
from tickloom.llm.jobs import document_grades, read_table
from tickloom.llm.ordinal import SparseRows, fit_cumulative_link


def make_ratings_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), grade=pa.int64())


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, -0.5, 0, 2.5]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    row_idx, col_idx = np.indices(features.shape).reshape(2, -1)
    fitted_params = fit_cumulative_link(
        SparseRows(row_idx, col_idx, features.ravel(), *features.shape), levels, 1e-6
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )


def test_filters_and_ranks_held_out_documents_by_grade(spark, corpus):
    large_corpus = str(Path(corpus).with_name("sf0.1"))
    docs = read_table(spark, large_corpus, "documents")
    ratings_df = grades_from_flags(read_table(spark, large_corpus, "labels"))
    # Split on the text hash so duplicates of training documents cannot leak into the held-out set.
    labeled_df = docs.join(ratings_df, "doc_id").withColumn(
        "held_out", F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    )
    model = fit_grade_model(docs, labeled_df.filter("not held_out"))
    grouped_by_grade = grade_documents(labeled_df.filter("held_out"), model).groupBy(
        "grade"
    )
    retention_rate = F.avg(F.col("kept").cast("int")).alias("kept")
    means = collect_by_id(
        grouped_by_grade.agg(retention_rate, F.avg("expected_grade").alias("mean")),
        "grade",
    )
    assert (
        means[CLEAN].kept > 0.98
        and means[JUNK].kept < 0.06
        and means[ABUSIVE].kept < 0.06
    )
    assert [means[grade].mean for grade in (ABUSIVE, JUNK, CLEAN)] == pytest.approx(
        [0, 1, 2], abs=0.2
    )


def test_model_trained_on_few_ratings_retains_unseen_clean_documents(
    spark, corpus, documents
):
    model = fit_grade_model(
        documents, grades_from_flags(read_table(spark, corpus, "labels"))
    )
    large_corpus = str(Path(corpus).with_name("sf0.1"))
    clean_df = read_table(spark, large_corpus, "labels").filter(
        "quality = 1 and toxic = 0"
    )
    unseen_df = (
        read_table(spark, large_corpus, "documents")
        .join(clean_df, "doc_id")
        .join(documents, "text", "left_anti")
    )
    assert (
        grade_documents(unseen_df, model)
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        > 0.99
    )


def test_job_scores_all_documents_without_shuffle(spark, corpus, documents):
    graded_df = document_grades(spark, corpus)
    assert (
        graded_df.filter("tail_probability between 0 and 1").count()
        == documents.count()
    )
    plan = get_executed_plan(graded_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_custom_grades_and_edge_case_rows(spark):
    word_by_grade = {1: "awful", 3: "fair", 5: "superb"}
    grades = [(doc_id, grade) for doc_id, grade in enumerate([1, 3, 5] * 30)]
    rows = [
        (doc_id, f"{make_prose(doc_id, 20)} {word_by_grade[grade]}")
        for doc_id, grade in grades
    ]
    rows += [
        rows[0],
        (100, None),
        (101, " "),
        (102, f"{make_prose(7, 20)} superb " * 20_000),
        (None, "awful"),
    ]
    docs = make_docs_df(spark, rows).withColumns(
        {"score": F.lit("x"), "grade": F.lit(None), "id": F.lit(0)}
    )
    ratings_df = make_ratings_df(
        spark, [*grades, grades[1], (2, 3), (None, 1), (5, None), (999, 4), (100, 1)]
    )
    model = fit_grade_model(docs, ratings_df)
    assert model.grades == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    results = collect_by_id(grade_documents(docs, model, min_grade=4))
    assert [results[n].expected_grade for n in (3, 4, 8)] == pytest.approx(
        [1, 3, 5], abs=0.3
    )
    assert [results[n].kept for n in (3, 4, 8, 100, 101, 102, None)] == [
        False,
        False,
        True,
        False,
        False,
        True,
        False,
    ]
    assert results[100].score is results[101].tail_probability is None
    assert grade_documents(docs.limit(0), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, corpus, documents
):
    ratings_df = grades_from_flags(read_table(spark, corpus, "labels"))
    model_a, model_b = (
        fit_grade_model(
            documents.repartition(n), ratings_df.repartition(n), max_examples=150
        )
        for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert len(fit_grade_model(documents, ratings_df, max_examples=1).grades) == 1


@pytest.mark.parametrize(
    "ratings, verdict",
    [([], (None, True)), ([(0, CLEAN)], (2, True)), ([(0, JUNK)], (1, False))],
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, verdict):
    docs = make_docs_df(spark, ["some words", None])
    results = collect_by_id(
        grade_documents(docs, fit_grade_model(docs, make_ratings_df(spark, ratings)))
    )
    assert (results[0].expected_grade, results[0].kept) == verdict and not results[
        1
    ].kept


def test_predicts_class_prior_without_informative_features(spark):
    docs = make_docs_df(spark, ["one", "two", "three", "four"])
    model = fit_grade_model(
        docs, make_ratings_df(spark, list(enumerate([CLEAN, CLEAN, CLEAN, JUNK])))
    )
    probabilities = [
        row.tail_probability for row in grade_documents(docs, model).collect()
    ]
    assert probabilities == pytest.approx([0.75] * 4, abs=0.01)
