import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_boilerplate, keep_one_of_each_group, run
from tests.llm.texts import collect_by_id, make_docs_df, make_prose
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.jobs import benchmark_overlap, read_table
from tickloom.llm.tokens import decode_tokens
from tickloom.llm.vocabulary import Vocabulary


def test_pipeline_outputs_clean_deduplicated_decontaminated_tokens(
    spark, corpus, documents
):
    tokens_df = run(spark, corpus)
    decoded_df = decode_tokens(tokens_df, Vocabulary.load()).withColumnRenamed(
        "decoded_text", "text"
    )
    retained = collect_by_id(decoded_df)
    assert all(row.round_trips for row in retained.values())
    assert len({row.text for row in retained.values()}) == len(retained)
    assert (
        sum("All rights reserved." in row.text.split("\n") for row in retained.values())
        <= 2
    )
    assert (
        find_contamination(decoded_df, read_table(spark, corpus, "benchmark"))
        .filter("contaminated")
        .isEmpty()
    )

    def get_retention_rate(df):
        doc_ids = collect_by_id(df).keys()
        return len(doc_ids & retained.keys()) / len(doc_ids)

    labels_df = read_table(spark, corpus, "labels")
    deduplicated_df = documents.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    no_overlap_df = deduplicated_df.join(
        benchmark_overlap(spark, corpus).filter("n_hit = 0"), "doc_id"
    )
    assert get_retention_rate(labels_df.filter("quality = 0 or toxic = 1")) < 0.05
    assert (
        get_retention_rate(
            labels_df.filter("quality = 1 and toxic = 0").join(
                no_overlap_df, "doc_id", "left_semi"
            )
        )
        > 0.95
    )


def test_keeps_one_copy_of_heavily_duplicated_article(spark, corpus):
    article = f"{make_prose(1, 60)}\n{make_prose(2, 60)}"
    docs = make_docs_df(
        spark, [article, article, *(f"{article}\nRead {n} times" for n in range(5))]
    )
    deduplicated_df = keep_one_of_each_group(
        spark, drop_boilerplate(spark, docs, corpus), corpus
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (0, article, len(article)),
        (2, "Read 0 times", 12),
    ]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, corpus, documents, name, stage
):
    edge_case_df = make_docs_df(
        spark,
        [
            (-1, None),
            (-2, ""),
            (None, "no id"),
            (-3, "twice"),
            (-3, "twice"),
            (-4, make_prose(1, 200_000)),
        ],
    )
    conflicting_columns = {
        column: F.lit("mine")
        for column in ("kept", "score", "original", "key", "contaminated", "n_lines")
    }
    docs = documents.unionByName(edge_case_df, allowMissingColumns=True).withColumns(
        conflicting_columns
    )
    result = stage(spark, docs, corpus).toArrow()
    if stage is not STAGES[-1][1]:
        assert result.column_names == docs.columns
        assert all(
            result[column].unique().to_pylist() == ["mine"]
            for column in conflicting_columns
        )
    assert result.num_rows > 500
    assert stage(spark, docs.limit(0), corpus).collect() == []
