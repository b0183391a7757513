import pytest
from pyspark.errors import AnalysisException

from tickloom.llm.cli import main


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.cli.get_session", lambda: spark)


def test_writes_all_rows_and_refuses_to_overwrite_output(
    spark, corpus, documents, tmp_path
):
    output_path = str(tmp_path / "placed")
    main(["document_shards", corpus, "--shards", "3", "--output", output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["document_shards", corpus, "--output", output_path])
    shard_sizes = [
        row["count"]
        for row in spark.read.parquet(output_path).groupBy("shard").count().collect()
    ]
    assert len(shard_sizes) == 3 and sum(shard_sizes) == documents.count()


def test_prints_preview_without_output_path(corpus, capsys):
    main(["document_tokens", corpus, "--rows", "2"])
    stdout = capsys.readouterr().out
    assert "round_trips" in stdout and "top 2 rows" in stdout
