import pytest

from tests.support import configured


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, which only add overhead for multi-stage jobs on tiny tables."""
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
