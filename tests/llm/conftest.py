import pytest

from tests.llm.corpus import TextGenerator


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    """Reduce the partition count, since these operators shuffle often and the test tables are tiny."""
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.leafNodeDefaultParallelism", "2")


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator(seed=7)
