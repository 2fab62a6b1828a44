"""Every job runs on tables without rows."""

import pytest

from tidepool import schemas
from tidepool.cli import jobs

# Runs until wall-clock timers have had time to fire.
SLOW = {"rising_alert_processing_time"}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(jobs().keys() - SLOW))
def test_job_without_rows(spark, empty_tables, name):
    assert jobs()[name](spark, empty_tables).count() == 0
