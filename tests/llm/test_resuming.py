"""Test resuming the pipeline from checkpoints, using stub stages that each append their name to the text."""

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from reelwright.sources.tables import table_path
from tests.llm.corpus import documents
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "")]).write.parquet(table_path(tmp_path, "documents"))

    def run_stages(failing_stage=None):
        started_stages = []

        def make_stage(name):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                suffix = (
                    raise_error("disk full") if name == failing_stage else lit(name)
                )
                return docs.withColumn("text", concat("text", suffix))

            return name, stage

        monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
        assert_rows(
            corpus_pipeline.run_with_checkpoints(
                spark, str(tmp_path), f"{tmp_path}/work"
            ),
            [(1, "abc")],
        )
        return started_stages

    return run_stages


def test_resume_runs_only_incomplete_stages(run):
    with pytest.raises(Exception, match="disk full"):
        run(failing_stage="b")
    assert run() == ["b", "c"]
    assert run() == []


def test_checkpoint_is_recomputed_when_upstream_checkpoint_is_missing(
    spark, tmp_path, run
):
    documents(spark, [(1, "stale")]).write.parquet(f"{tmp_path}/work/c")
    assert run() == ["a", "b", "c"]
    assert_rows(spark.read.parquet(f"{tmp_path}/work/c.replaced/*"), [(1, "stale")])
