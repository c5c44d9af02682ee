import pytest


@pytest.fixture
def tiny_batches(spark):
    """Use many partitions and tiny Arrow batches to exercise partition and batch boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        "spark.sql.execution.arrow.maxBytesPerBatch": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
