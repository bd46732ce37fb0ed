import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from gamelake.session import build_session
    session = build_session(
        "gamelake-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
