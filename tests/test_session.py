"""Session helpers: the shared checkpoint folder and materialized tables."""

from __future__ import annotations

from tally.session import RECOMMENDED_CONF, checkpoint_dir, materialize


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")


def test_materialize_writes_once_under_the_checkpoint_folder(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    m = materialize(df, "test")
    assert sorted(tuple(r) for r in m.collect()) == [(i, 2 * i) for i in range(100)]
    files = m.inputFiles()
    assert files and all(checkpoint_dir(spark).rstrip("/").split(":")[-1] in f for f in files)


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
