"""Test that jobs return the same rows after losing all executor state (shuffle output and cached blocks)."""

import pytest

from tickloom.llm import jobs
from tickloom.scaling.lookup import BROADCAST_BYTES_SETTING


def lose_executor_state(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.texts_without_templates, jobs.page_texts]
)
def test_shuffle_job_recovers_from_executor_loss_after_each_checkpoint(
    spark, corpus, documents, setting, monkeypatch, job
):
    expected = sorted(job(spark, corpus).collect())
    setting(BROADCAST_BYTES_SETTING, "0")
    original_checkpoint = type(documents).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        lose_executor_state(spark)
        return checkpointed_df

    monkeypatch.setattr(type(documents), "checkpoint", checkpoint_with_executor_loss)
    result_df = job(spark, corpus)
    assert sorted(result_df.collect()) == expected
    lose_executor_state(spark)
    assert sorted(result_df.collect()) == expected
