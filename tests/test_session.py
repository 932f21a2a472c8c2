from types import SimpleNamespace

import pytest

from visitstar.session import checkpoint_root, shuffles_removed


@pytest.mark.parametrize("master", ["spark://head:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_shuffle_files_go_when_their_query_ends(spark, tmp_path):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    held = blocks.shuffleStatuses().size()
    with shuffles_removed(spark):
        spark.range(100).repartition(3, "id").write.parquet(str(tmp_path / "rows"))
    assert blocks.shuffleStatuses().size() <= held
    assert spark.conf.get(setting, None) == before
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 100
