"""Session helpers: the shared work folder and shuffle sizing."""

from tidepool.session import (
    PARTITION_BYTES, checkpoint_root, new_work_dir, shuffle_partitions_for)


def test_work_folders_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root + "/tidepool/job/") and first != second


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(1000 * PARTITION_BYTES) == 1000
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200
