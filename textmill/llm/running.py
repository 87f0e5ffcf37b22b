"""Running totals over a global order, without passing the rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import checkpointed


def running_totals(rows: DataFrame, order_by: list[Column], **sizes: str) -> DataFrame:
    """``rows`` with exclusive running totals in ``order_by`` order.

    Each keyword names a new column and the column it adds up, so
    ``start="size"`` gives every row the sum of ``size`` over the rows before
    it. ``_at`` is a unique id that grows in the same order.

    The rows are range-partitioned and sorted, and that layout is checkpointed,
    so it cannot change between passes. Each partition's totals, one row a
    partition, are added up to give the partition's start. A key that holds
    many rows is split across partitions if ``order_by`` ends in a finer one.
    """
    layout = checkpointed(rows.orderBy(*order_by).withColumn("_at", F.monotonically_increasing_id()))
    layout = layout.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    parts = layout.groupBy("_part").agg(*[F.sum(size).alias(f"_{name}") for name, size in sizes.items()])
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sizes])
    inside = layout.select("*", *[F.coalesce(F.sum(size).over(above), F.lit(0)).alias(name) for name, size in sizes.items()])
    joined = inside.join(F.broadcast(parts), "_part")  # one row a partition
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name in sizes}).drop("_part", *[f"_{name}" for name in sizes])
