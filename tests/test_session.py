from cobble.session import checkpoint_root, cluster_conf, scratch_path


def test_checkpoint_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert root.replace("file:", "").rstrip("/").startswith(configured.rstrip("/"))
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root.replace("file:", ""))


def test_cluster_conf_sizes_partitions():
    small = cluster_conf(16, 10 * 1024 ** 3)
    large = cluster_conf(8000, 100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 51
    assert int(large["spark.sql.shuffle.partitions"]) == 524288
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.session.timeZone"] == "UTC"
