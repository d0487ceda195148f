import pytest

COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so that even tiny inputs span multiple tasks."""
    spark.conf.set(COALESCE_PARTITIONS_CONF, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_CONF)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins for lookup tables and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("split_everything")
