"""Test resuming an interrupted pipeline and cleaning up its intermediate output."""

import pytest

import corpus_pipeline
from editlife.llm.token_files import read_token_files
from editlife.session import session_settings
from editlife.sources import folders
from tests.comparing import assert_same_rows


class SimulatedInterruption(Exception):
    pass


def test_interrupted_run_resumes_from_failed_stage(
    spark, tiny_data, small_data, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    shared_dir = tmp_path / "shared"
    started_stages = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def inject_interruption(name, stage):
        def wrapped_stage(*args):
            started_stages.append(name)
            df = stage(*args)
            if name in stage_names[-2:] and started_stages.count(name) == 1:
                raise SimulatedInterruption
            return df

        return name, wrapped_stage

    expected = corpus_pipeline.run(spark, tiny_data).collect()
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [inject_interruption(*entry) for entry in corpus_pipeline.STAGES],
    )
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(shared_dir))
    for _ in range(2):
        with pytest.raises(SimulatedInterruption):
            corpus_pipeline.run_pipeline(spark, tiny_data, str(output_dir))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        final_stage_dir = corpus_pipeline.run_pipeline(
            spark, tiny_data, str(output_dir)
        )

    assert (
        corpus_pipeline.run_pipeline(spark, tiny_data, str(output_dir))
        == final_stage_dir
    )
    assert started_stages == [*stage_names[:-1], *stage_names[-2:], stage_names[-1]]
    assert_same_rows(spark.read.parquet(f"{final_stage_dir}/rows"), expected)
    assert read_token_files(spark, f"{final_stage_dir}/tokens").count() == len(expected)
    assert not list(shared_dir.iterdir()) and not list(output_dir.glob("[12]-*"))
    with pytest.raises(ValueError, match="input"):
        corpus_pipeline.run_pipeline(spark, small_data, str(output_dir))
