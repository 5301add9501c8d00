"""Work folders come from the session's shared checkpoint folder, fresh per run."""

from __future__ import annotations

from staylens.sources.workspace import fresh_folder, shared_root


def test_folders_live_under_the_checkpoint_setting(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = fresh_folder(spark, "reports"), fresh_folder(spark, "reports")
    assert first != second
    assert first.startswith(f"{root}/staylens/reports-") and second.startswith(f"{root}/staylens/reports-")
