import os

import pytest

from hirestar.session import get_spark


def data_dir(name: str) -> str:
    """A folder of raw feeds under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = get_spark("local[4]", app_name="hirestar-tests", shuffle_partitions=4,
                        conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
