import math
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    parse_date,
    feed,
)
from tillcast.sources import files
from tillcast.sources.scratch import ensure_shared_root

DAYS = ("2022-12-31", "2023-01-01", "2023-01-05", "2023-02-01")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_root(fake_spark)
