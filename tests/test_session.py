"""Session helpers: the shared checkpoint folder and the recommended settings."""

from __future__ import annotations

from fleetwatch.session import (RECOMMENDED_CONF, build_session, checkpoint_root,
                                scratch_path)


def test_checkpoint_root_is_inside_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    root = checkpoint_root(spark)
    # Spark keeps each application's checkpoints in a fresh folder inside the configured one.
    assert root.split(":", 1)[-1].startswith(configured.split(":", 1)[-1] + "/")


def test_scratch_paths_are_fresh_folders_under_the_root(spark):
    a, b = scratch_path(spark, "streams/x"), scratch_path(spark, "streams/x")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/fleetwatch/streams/x/")


def test_build_session_applies_runtime_settings(spark):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.shuffle.partitions",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        same = build_session(shuffle_partitions=37)
        assert same is spark
        assert same.conf.get("spark.sql.shuffle.partitions") == "37"
        assert same.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "37"
        for key in keys[:2]:
            assert int(same.conf.get(key).rstrip("b")) == int(RECOMMENDED_CONF[key])
        assert same.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
