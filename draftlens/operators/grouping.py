"""Skew-safe ordered picks within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_rows_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    n: int,
    spread_col: str,
    buckets: int = 1024,
    pos_col: str = "pos",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered 1..n.

    A plain window over the group would send a hot group (a third of all rows) to one
    task. Rows are first spread over ``buckets`` sub-groups by a hash of
    ``spread_col``; each sub-group keeps its own first ``n``, so the final window per
    group sees at most ``n * buckets`` rows whatever the group's size.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    order = [F.col(c) for c in order_cols]
    w_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    w_group = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_bpos", F.row_number().over(w_bucket))
        .filter(F.col("_bpos") <= n)
        .withColumn(pos_col, F.row_number().over(w_group))
        .filter(F.col(pos_col) <= n)
        .drop("_bucket", "_bpos")
    )
