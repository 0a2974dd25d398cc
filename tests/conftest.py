import os

import duckdb
import pytest

from etabflow.session import build_session

REGISTER_TABLES = [
    "legal_units",
    "establishments",
    "geolocations",
    "zone_labels",
    "zone_features",
    "zone_label_files",
    "establishment_changes",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app_name="etabflow-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_for(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in REGISTER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
