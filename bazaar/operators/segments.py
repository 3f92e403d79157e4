"""Customer segments from recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import dates as D

QUINTILES = [0.2, 0.4, 0.6, 0.8]


def _score(c: Column, cuts: list[float], higher_is_better: bool = True) -> Column:
    """1..5 by which quintile of the customers the value falls in."""
    s = F.lit(1)
    for cut in cuts:
        s = s + F.when(c > F.lit(cut), 1).otherwise(0)
    return s if higher_is_better else (F.lit(6) - s)


def rfm(users: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Per customer: days since the last order, number of orders, total spent,
    1-5 scores against the quintiles of all buyers, and a segment name.

    The quintile cut points are one global approximate-percentile aggregate
    (a few numbers), applied to every customer as literals."""
    t = D.ts_lit(as_of)
    per_user = orders.where(F.col("created_at") <= t).groupBy("user_id").agg(
        F.max("created_at").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"))
    per_user = per_user.withColumn(
        "recency_days", F.datediff(F.lit(D.as_date(as_of)), F.to_date("last_order")))
    cuts = per_user.agg(*[F.percentile_approx(F.col(c).cast("double"), QUINTILES, 1000).alias(c)
                          for c in ("recency_days", "frequency", "monetary")]).first()
    customers = users.where(F.coalesce(F.col("role"), F.lit("customer")) == "customer").select(
        F.col("id").alias("user_id"))
    df = customers.join(per_user, "user_id", "left")
    r = _score(F.col("recency_days"), list(cuts["recency_days"] or []), higher_is_better=False)
    f = _score(F.col("frequency"), list(cuts["frequency"] or []))
    m = _score(F.col("monetary").cast("double"), list(cuts["monetary"] or []))
    df = df.withColumn("r_score", r).withColumn("f_score", f).withColumn("m_score", m)
    segment = (F.when(F.col("frequency").isNull(), F.lit("no_orders"))
               .when((F.col("r_score") >= 4) & (F.col("f_score") >= 4) & (F.col("m_score") >= 4), F.lit("champions"))
               .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), F.lit("at_risk"))
               .when(F.col("f_score") >= 4, F.lit("loyal"))
               .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), F.lit("new"))
               .when((F.col("r_score") <= 2) & (F.col("f_score") <= 2), F.lit("hibernating"))
               .otherwise(F.lit("regular")))
    return df.select(
        "user_id", F.col("recency_days").cast("int").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        F.when(F.col("frequency").isNotNull(), F.col("r_score")).cast("int").alias("r_score"),
        F.when(F.col("frequency").isNotNull(), F.col("f_score")).cast("int").alias("f_score"),
        F.when(F.col("frequency").isNotNull(), F.col("m_score")).cast("int").alias("m_score"),
        segment.alias("segment"))
