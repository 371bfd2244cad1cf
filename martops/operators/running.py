"""Running totals over long histories, added up from pieces.

A window over one worker or pipeline would put its whole history into one task.
Here a history is cut into pieces (an hour, a day): totals run within each piece,
and every piece starts from what the earlier ones add up to, one row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_total(rows: DataFrame, group: str, piece: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and with each row.

    ``piece`` must not decrease in the order of ``order``; how it cuts a
    history does not change the sums. Rows with null ``group`` drop out.
    """
    rows = rows.withColumn("_piece", piece)
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_piece").agg(F.sum(value).alias("_total"))
    carried = totals.select(group, "_piece", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("_within", F.sum(value).over(within)).join(carried, [group, "_piece"])
    return summed.withColumn(name, F.col("_carried") + F.col("_within")).drop("_piece", "_within", "_carried")
