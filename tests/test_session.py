"""Session helpers: the shared checkpoint folder, lineage cuts and the
spreading of small inputs."""

from canasta import session


def test_checkpoint_root_comes_from_the_session(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    assert session.scratch_path(spark, "x").startswith(root.rstrip("/") + "/x-")


def test_materialize_writes_under_the_checkpoint_root(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    written = session.materialize(df, "cut")
    assert sorted(tuple(r) for r in written.collect()) == [(i, 2 * i) for i in range(10)]
    files = written.inputFiles()
    root = session.local_path(session.checkpoint_root(spark))
    assert files and all(root in session.local_path(f) for f in files)
