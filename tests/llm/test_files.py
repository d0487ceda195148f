"""Test resuming and output directory validation for jobs whose tasks write files directly."""

import pytest

from flatledger.llm import files, token_shards, warc
from flatledger.llm.queries import archive_pages, shard_tokens


@pytest.mark.parametrize(
    "job, module, last_folder",
    [(archive_pages, warc, "archives"), (shard_tokens, token_shards, "tokens")],
)
def test_interrupted_job_resumes_with_same_rows(
    spark, sample, tmp_path, job, module, last_folder
):
    def failing_write_manifest(manifest_df, folder):
        if folder.endswith(last_folder):
            manifest_df = manifest_df.filter("raise_error('stopped') is null")
        return files.write_manifest(manifest_df, folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(module, "write_manifest", failing_write_manifest)
        job(spark, sample, str(tmp_path))
    assert sorted(job(spark, sample, str(tmp_path)).collect()) == sorted(
        job(spark, sample).collect()
    )

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    job(spark, sample, str(tmp_path))
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


def test_rejects_output_dir_with_unrelated_files_or_unreachable_from_tasks(
    spark, tmp_path
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        files.init_output_folder(spark, str(tmp_path))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./data", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="tasks cannot reach viewfs://corpus/data/out"):
        files.init_output_folder(spark, "viewfs://corpus/data/out")
    assert not (tmp_path / "out").exists()
