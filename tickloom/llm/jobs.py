"""Predefined jobs for a corpus: a directory of ``documents``, ``labels``, ``benchmark`` and ``pages`` in Parquet."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.compression import (
    PROSE_LIMITS,
    CompressionThresholds,
    classify_by_compression,
)
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.grading import fit_grade_model, grade_documents, grades_from_flags
from tickloom.llm.line_templates import drop_template_lines
from tickloom.llm.sharding import assign_shards, make_shard_names
from tickloom.llm.simhash import find_near_duplicate_groups
from tickloom.llm.site_templates import extract_main_text
from tickloom.llm.tokens import encode_and_verify
from tickloom.llm.urls import ALLOW, BLOCK, apply_url_rules
from tickloom.llm.vocabulary import Vocabulary
from tickloom.sources.archive import archive_path

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Tuned for prose without lists or code. The lower limits are just below the ratios of documents labelled as good.
PROSE_THRESHOLDS = CompressionThresholds(
    limits=(
        *PROSE_LIMITS[:3],
        (512, 0.47, 0.76),
        (1_024, 0.44, 0.70),
        (2_048, 0.42, 0.66),
        (4_096, 0.39, 0.62),
        (16_384, 0.35, 0.58),
        (131_072, 0.28, 0.56),
    ),
    chunk_limits=(0.45, 0.66),
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(archive_path(corpus, name))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference query for a job's result, or for the part of it that SQL can express."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def document_shards(spark: SparkSession, corpus: str, shards: int = 256) -> DataFrame:
    """Assign documents to evenly sized shards, keeping most assignments stable when shards are added."""
    return assign_shards(
        read_table(spark, corpus, "documents"), make_shard_names(shards)
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near-duplicates."""
    groups_df = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_grades(spark: SparkSession, corpus: str) -> DataFrame:
    """Train an abusive/junk/clean classifier on the labels and flag the documents that are likely clean."""
    docs = read_table(spark, corpus, "documents")
    model = fit_grade_model(
        docs, grades_from_flags(read_table(spark, corpus, "labels"))
    )
    return grade_documents(docs, model).select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def texts_without_templates(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    cleaned_df = drop_template_lines(read_table(spark, corpus, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines")


def compression_verdicts(
    spark: SparkSession, corpus: str, bands: CompressionThresholds = PROSE_THRESHOLDS
) -> DataFrame:
    """Flag documents that are too short, are repetitive, or have a compression ratio atypical of prose."""
    classified_df = classify_by_compression(
        read_table(spark, corpus, "documents"), bands
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    compression_cols = [
        "ratio",
        "n_chunks",
        "n_repetitive_chunks",
        "n_incompressible_chunks",
        "band_fault",
    ]
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *compression_cols
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(read_table(spark, corpus, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars", "template_chars")


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, item count and digest, and spans."""
    overlap_df = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    n_items = F.array_size("item_ids").cast("long").alias("n_items")
    items_digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated", "spans"
    )


def url_verdicts(
    spark: SparkSession,
    corpus: str,
    rules: tuple[tuple[str, str, str], ...] = URL_RULES,
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed."""
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, corpus, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_tokens(
    spark: SparkSession, corpus: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return tokenize_and_verify(
        read_table(spark, corpus, "documents"), Vocabulary.load(model_path)
    )


def tokenize_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``, which is also true for null text."""
    return encode_and_verify(docs, vocabulary).select(
        "doc_id", "token_ids", "n_tokens", "round_trips"
    )
