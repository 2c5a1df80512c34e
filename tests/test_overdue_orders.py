"""Overdue orders from two streams, stopped and resumed between arrivals."""

import datetime as dt
from decimal import Decimal as D

from bazaar import schemas
from bazaar.sources.io import new_run_dir
from bazaar.streaming.feeds import stream_overdue_orders

NOON = dt.datetime(2024, 3, 1, 12)
DAY = dt.timedelta(days=1)


def test_orders_and_payments_can_arrive_in_any_order_and_with_stops(spark):
    # Made-up orders, all placed at noon, and payments: (order, date, status).
    orders = [(i, i % 3 or None, NOON, "pending", D("5.00")) for i in range(1, 8)]
    payments = [
        (1, NOON + DAY, "completed"),
        (2, NOON + DAY + dt.timedelta(microseconds=1), "completed"),
        (3, NOON, "failed"),
        (4, None, "completed"),
        (5, NOON + 3 * DAY, "completed"),
        (5, NOON, "completed"),
        (6, NOON + 3 * DAY, "completed"),
        (6, NOON + 2 * DAY, "completed"),
        (99, NOON, "completed"),
    ]
    folder = new_run_dir(spark, "overdue_test")

    def land(name, schema, rows):
        given = [{f.name: None for f in schema.fields} | r for r in rows]
        spark.createDataFrame([tuple(r.values()) for r in given], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")

    def arrive(some_orders, some_payments):
        land("orders", schemas.ORDERS, [dict(zip(("order_id", "customer_id", "order_date", "status", "total_amount"), o)) for o in some_orders])
        land("payments", schemas.PAYMENTS, [{"payment_id": i, "order_id": o, "payment_date": at, "status": s} for i, (o, at, s) in enumerate(some_payments)])
        found = stream_overdue_orders(spark, f"{folder}/orders", f"{folder}/payments", schemas.ORDERS, schemas.PAYMENTS)
        return {r.order_id: tuple(r)[1:] for r in found.collect()}

    first = arrive(orders[4:], payments[:5])
    assert {i: r[-1] for i, r in first.items()} == {5: NOON + 3 * DAY, 6: None, 7: None}
    arrive(orders[:4], payments[5:])
    last = arrive(orders[:2], payments[:3])  # repeats
    paid_at = {2: payments[1][1], 3: None, 4: None, 6: NOON + 2 * DAY, 7: None}
    assert last == {i: (*orders[i - 1][1:], at) for i, at in paid_at.items()}
