"""Run folders: explicit work folder first, then the session's checkpoint folder."""

from __future__ import annotations

from transitflow.sources.workspace import CHECKPOINT_SETTING, WORK_DIR_SETTING, run_folder, work_root


def test_session_setting_overrides_the_configured_work_folder(spark, tmp_path):
    own = spark.conf.get(WORK_DIR_SETTING)
    assert work_root(spark) == own.rstrip("/")
    spark.conf.set(WORK_DIR_SETTING, str(tmp_path) + "/")
    try:
        assert work_root(spark) == str(tmp_path)
    finally:
        spark.conf.set(WORK_DIR_SETTING, own)
    assert spark.conf.get(CHECKPOINT_SETTING)


def test_run_folders_never_repeat(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/")
