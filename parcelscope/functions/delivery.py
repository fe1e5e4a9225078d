"""Delivery flags shared by every lateness figure.

An order is *delivered* when its status is exactly ``delivered`` and the raw
delivery text is present (junk text still counts as delivered).  It is *late*
when delivered and the parsed delivery time is strictly after the parsed
estimate; a NULL on either side is on time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delivered_flag(status: Column | str = "order_status", raw_delivery: Column | str = "order_delivered_customer_date") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    raw_delivery = F.col(raw_delivery) if isinstance(raw_delivery, str) else raw_delivery
    return F.when((status == F.lit("delivered")) & raw_delivery.isNotNull(), 1).otherwise(0).cast("int")


def late_flag(delivered: Column, delivery_ts: Column, estimate_ts: Column) -> Column:
    return F.when((delivered == 1) & (delivery_ts > estimate_ts), 1).otherwise(0).cast("int")
