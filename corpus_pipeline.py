"""Turn raw documents into training tokens: quality filter, remove boilerplate, deduplicate, decontaminate, tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory containing ``labels`` and
``benchmark``. All but the last preserve the input columns, regardless of name, and empty input gives empty output.
Long texts are not truncated. Nulls in other columns pass through, and duplicate rows are treated identically until
the third stage deduplicates them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.grading import fit_grade_model, grade_documents, grades_from_flags
from tickloom.llm.jobs import tokenize_and_verify, read_table
from tickloom.llm.line_templates import drop_template_lines
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.vocabulary import Vocabulary
from tickloom.storage.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or abusive, and those with null or blank text."""
    model = fit_grade_model(
        docs, grades_from_flags(read_table(spark, sf_dir, "labels"))
    )
    return (
        grade_documents(_wrap_original_row(docs), model)
        .filter("kept")
        .select("original.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates, drop documents this leaves blank, and recompute ``n_chars``.

    Each template is kept in the first document containing it, so one copy of a heavily duplicated article remains.
    """
    cleaned_df = drop_template_lines(_wrap_original_row(docs), keep_first=True)
    retained_df = cleaned_df.filter(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_row = (
        F.col("original")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return retained_df.select(updated_row.alias("updated")).select("updated.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Identical rows are duplicates, as are all wordless texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    overlap_df = find_contamination(
        _wrap_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.filter(~F.col("contaminated")).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and verify by decoding. Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``."""
    return tokenize_and_verify(docs, Vocabulary.load())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to a new directory on shared storage."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_stage_name = None
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(scratch_dir.path / stage_name))
        if previous_stage_name:
            scratch_dir.remove(previous_stage_name)
        docs = spark.read.parquet(str(scratch_dir.path / stage_name))
        previous_stage_name = stage_name
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row in ``original`` so transforms cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))
