from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from tarnmill import workspace


def session(checkpoint_dir, master):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir_without_overriding_it():
    spark = session("hdfs://shared/folder", "yarn")
    assert workspace.get_shared_folder(spark) == "hdfs://shared/folder"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session(None, master))


def test_scratch_table_is_dropped_only_on_success(spark):
    with pytest.raises(KeyError), workspace.scratch_table(spark.range(2), "edits"):
        raise KeyError
    assert spark.table("edits").count() == 2

    with workspace.scratch_table(spark.range(3), "edits") as edits_df:
        file = Path(urlsplit(edits_df.inputFiles()[0]).path)
        assert spark.table("edits").count() == 3 and file.exists()
    assert not spark.catalog.tableExists("edits") and not file.exists()


@pytest.mark.parametrize("cut_lineage", [workspace.checkpoint, workspace.materialize])
def test_truncating_lineage_prevents_recomputation(spark, cut_lineage):
    materialized_df = cut_lineage(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert set(materialized_df.select("id").collect()) == set(
        materialized_df.select("id").collect()
    )
