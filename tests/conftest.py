import os
import tempfile

import pytest

from pricelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricelens-tests-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoint"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pricelens-case-")


CELL_SCHEMA = ("dataset_id string, row_order bigint, komoditas string, name string, level int, "
               "period_label string, cell string")


def grid_cells(spark, dataset_id, rows, labels):
    """Long cells from wide rows ``(komoditas, name, level, [cells...])``."""
    out = []
    for i, (kom, name, level, values) in enumerate(rows):
        for lab, v in zip(labels, values):
            out.append((dataset_id, i, kom, name, level, lab, v))
    return spark.createDataFrame(out, CELL_SCHEMA)
