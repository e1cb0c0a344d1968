"""Scratch space must be shared between executors, and metadata files must never be overwritten."""

from types import SimpleNamespace

import pytest

from quayside.errors import ConcurrentWriteError, QuaysideError
from quayside.session import session_defaults
from quayside.storage import (
    SharedPath,
    ensure_checkpoint_root,
    release_materialized,
    materialize,
    materialize_step,
)


def test_materialize_writes_under_checkpoint_root(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    root = SharedPath(spark, ensure_checkpoint_root(spark)).qualified()
    assert SharedPath(spark, file).qualified().uri.startswith(f"{root}/")


def test_materialize_step_releases_only_its_own_intermediates(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def duplicate_rows(df):
        release_materialized(materialize(df))
        materialized_df = materialize(df.union(df))
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df

    result_df = materialize_step(
        lambda df: duplicate_rows(materialize_step(duplicate_rows, df)), input_df
    )
    assert (result_df.count(), input_df.count()) == (12, 3)
    assert intermediate_files and not any(
        SharedPath(spark, file).exists() for file in intermediate_files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(QuaysideError, match="spark.checkpoint.dir"):
        ensure_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        ensure_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    metadata_path = SharedPath(spark, str(tmp_path)) / "note.json"
    metadata_path.create_json({"é": 1})
    with pytest.raises(ConcurrentWriteError):
        metadata_path.create_json({"é": 2})
    assert metadata_path.read_json() == {"é": 1}


def test_session_defaults_respect_explicit_settings_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {explicit_key: "3", unset_key: "3"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
