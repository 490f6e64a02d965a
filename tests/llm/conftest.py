import pytest


@pytest.fixture()
def many_ranges(spark):
    """Small tables stay in as many partitions as shuffles have, so that groups reach over several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
