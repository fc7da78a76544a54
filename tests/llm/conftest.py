import pytest

from tests.llm.corpus import TextGenerator
from tests.support import LARGE_DATA_CONF, settings
from tillroll.llm.tokens import Vocabulary
from tillroll.operators import joins


@pytest.fixture
def writer():
    return TextGenerator(1)


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that small inputs exercise the shuffle code paths used for large ones."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, LARGE_DATA_CONF):
        yield
