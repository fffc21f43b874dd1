import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callsift.llm import queries
from tests.llm.corpus import make_documents


@pytest.fixture
def tables(spark, tmp_path):
    make_documents(spark, [(1, "some words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_resumes_from_checkpoint_unless_inputs_or_key_changed(
    spark, tables, tmp_path, monkeypatch, configure
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def append_name(spark, docs_df, sf_dir):
            started_stages.append(name)
            suffix = (
                F.raise_error("stopped for the test")
                if name in failing_stages
                else F.lit(f" {name}")
            )
            return docs_df.withColumn("text", F.concat("text", suffix))

        return name, append_name

    def run_pipeline():
        started_stages.clear()
        result_df = corpus_pipeline.run_resumable(
            spark, tables, str(tmp_path / "work [1]")
        )
        return sorted(row.text for row in result_df.collect()), started_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == (["some words first second"], ["second"])
    assert run_pipeline() == (["some words first second"], [])

    make_documents(spark, [(2, "more")]).write.mode("append").parquet(
        f"{tables}/documents.parquet"
    )
    expected_full_rerun = ["more first second", "some words first second"], [
        "first",
        "second",
    ]
    assert run_pipeline() == expected_full_rerun
    configure(queries.PSEUDONYM_SECRET_CONF, "a key made up for the test")
    assert run_pipeline() == expected_full_rerun
