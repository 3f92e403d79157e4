"""How many customers come back, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retention(orders: DataFrame) -> DataFrame:
    """Per cohort month and months after it: buyers, cohort_size and their ratio.

    Only paid orders count.  Orders are first reduced to one row per customer
    and month, so heavy buyers weigh no more than others; the size of a cohort
    is its buyers in month 0."""
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    months = (orders.where("payment_status = 'paid' and created_at is not null and user_id is not null")
              .select("user_id", month.alias("month")).distinct())
    # every customer's months are one small set, from which the first is taken
    each = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    buyers = each.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("buyers"))
    sizes = buyers.where("month = cohort").select("cohort", F.col("buyers").alias("cohort_size"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return buyers.join(sizes, "cohort").select(name.alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_after"),
                                               "buyers", "cohort_size", (F.col("buyers") / F.col("cohort_size")).alias("retention"))
