import pytest

from tests.support import session_settings


@pytest.fixture(scope="module")
def spark(spark):
    """Yield the shared session with fewer shuffle partitions, since the test tables are small."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield spark
