"""Order statuses kept from a stream of requests, on made-up orders."""

import os
from datetime import datetime

import pytest

from bazaar import schemas
from bazaar.sources.io import glob_paths, workspace_dir
from bazaar.streaming import feeds

DAYS = [datetime(2025, 1, day) for day in range(1, 6)]
ORDERS = [(1, "pending", DAYS[0]), (2, "pending", DAYS[0]), (3, None, DAYS[0]), (4, "delivered", DAYS[0])]
# Each file holds one batch; the third repeats a request of the first, the last only repeats.
FILES = [
    [(1, DAYS[1], "confirmed", DAYS[1]), (2, DAYS[1], "shipped", DAYS[1]), (9, DAYS[1], "confirmed", DAYS[1])],
    [(1, DAYS[2], "shipped", DAYS[2]), (3, DAYS[2], "confirmed", DAYS[2])],
    [(1, DAYS[3], "delivered", DAYS[3]), (1, DAYS[1], "confirmed", DAYS[1]), (2, DAYS[3], "confirmed", DAYS[3])],
    [(1, DAYS[3], "delivered", DAYS[3])],
]


def land(spark, folder, files, first=0):
    """Put each file into the watched folder, a second later than the one before it."""
    for i, rows in enumerate(files, first):
        spark.createDataFrame(rows, schemas.ORDER_STATUS_CHANGES).coalesce(1).write.parquet(f"{folder}/unread/{i}")
        (part,) = [f for f in os.listdir(f"{folder}/unread/{i}") if f.endswith(".parquet")]
        os.makedirs(f"{folder}/feed", exist_ok=True)
        os.utime(f"{folder}/unread/{i}/{part}", (1_700_000_000 + i,) * 2)
        os.rename(f"{folder}/unread/{i}/{part}", f"{folder}/feed/{i}.parquet")


@pytest.mark.parametrize("limit,micro_batches", [(feeds.STATUS_BYTES, 1), (1, 4)])
def test_waiting_files_are_taken_together_with_the_same_result(spark, tmp_path, monkeypatch, limit, micro_batches):
    monkeypatch.setattr(feeds, "STATUS_BYTES", limit)
    orders = spark.createDataFrame(ORDERS, "order_id bigint, status string, updated_at timestamp_ntz")
    orders.write.parquet(f"{tmp_path}/orders")
    read = lambda: sorted(map(tuple, feeds.stream_order_status_current(spark, f"{tmp_path}/feed", schemas.ORDER_STATUS_CHANGES, orders, f"{tmp_path}/orders").collect()))
    before = set(glob_paths(spark, f"{workspace_dir(spark)}/bazaar/stream_order_status/*/orders/delta-*.committed"))
    land(spark, tmp_path, FILES)
    expected = [(1, "delivered", DAYS[3], 3), (2, "confirmed", DAYS[3], 1), (3, None, DAYS[0], 0), (4, "delivered", DAYS[0], 0)]
    assert read() == expected
    after = set(glob_paths(spark, f"{workspace_dir(spark)}/bazaar/stream_order_status/*/orders/delta-*.committed"))
    assert len(after - before) == micro_batches
    land(spark, tmp_path, [[(2, DAYS[4], "shipped", DAYS[4]), (1, DAYS[1], "confirmed", DAYS[1])]], first=4)
    assert read() == [expected[0], (2, "shipped", DAYS[4], 2), *expected[2:]]
