"""Where work tables go: only a folder that all machines share."""

from types import SimpleNamespace

import pytest

from slaspark.sources.storage import shared_root


def _session(master, **settings):
    """A stand-in with a session's master and settings."""
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: conf.get(name, default)), sparkContext=SimpleNamespace(master=master))


def test_a_local_warehouse_is_refused_on_a_cluster():
    local = "file:/srv/warehouse"
    assert shared_root(_session("local[8]", spark_sql_warehouse_dir=local)) == local
    assert shared_root(_session("yarn", spark_sql_warehouse_dir="hdfs://data/warehouse/")) == "hdfs://data/warehouse"
    assert shared_root(_session("yarn", spark_sql_warehouse_dir=local, spark_checkpoint_dir="file:/shared")) == "file:/shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_session("spark://host:7077", spark_sql_warehouse_dir=local))
