import os
from pathlib import Path

import pytest

from tests import samples
from tillroll.session import build_session
from tillroll.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",  # Retry a failed task once to mimic a cluster.
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # This zone had DST transitions at midnight, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample marketplaces sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_input(tmp_path_factory):
    """Return a factory that writes the given rows to an input directory; unspecified tables are empty."""
    return lambda **tables: samples.write_input(
        tmp_path_factory.mktemp("input"), tables
    )


@pytest.fixture(scope="session")
def messy_tables():
    return samples.MessyMarketplace(seed=1).tables()


@pytest.fixture(scope="session")
def messy_input(messy_tables, tmp_path_factory):
    return samples.write_input(tmp_path_factory.mktemp("messy"), messy_tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
