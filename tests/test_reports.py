import pytest

from bazaar.plans import reports as P
from tests.compare import assert_same, duck

CASES = [
    ("product_stats", P.product_stats, P.PRODUCT_STATS_SQL),
    ("user_stats", P.user_stats, P.USER_STATS_SQL),
    ("category_stats", P.category_stats, P.CATEGORY_STATS_SQL),
    ("order_stats", P.order_stats, P.ORDER_STATS_SQL),
    ("admin_dashboard", P.admin_dashboard, P.ADMIN_DASHBOARD_SQL),
    ("revenue_daily", P.revenue_daily, P.REVENUE_DAILY_SQL),
    ("revenue_weekly", P.revenue_weekly, P.REVENUE_WEEKLY_SQL),
    ("revenue_monthly", P.revenue_monthly, P.REVENUE_MONTHLY_SQL),
    ("revenue_yearly", P.revenue_yearly, P.REVENUE_YEARLY_SQL),
    ("category_performance", P.category_performance, P.CATEGORY_PERFORMANCE_SQL),
    ("registration_trends", P.registration_trends, P.REGISTRATION_TRENDS_SQL),
    ("activity_summary", P.activity_summary, P.ACTIVITY_SUMMARY_SQL),
    ("top_selling_products", P.top_selling_products, P.TOP_SELLING_PRODUCTS_SQL),
    ("low_performing_products", P.low_performing_products, P.LOW_PERFORMING_PRODUCTS_SQL),
    ("top_customers", P.top_customers, P.TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name, plan, sql):
    d = request.getfixturevalue(folder)
    assert_same(plan(spark, d), duck(d), sql)


def test_week_key_examples(spark):
    from pyspark.sql import functions as F
    from bazaar.functions.dates import year_week
    df = spark.createDataFrame([("2000-01-01",), ("2000-01-02",), ("2001-01-01",), ("2001-01-07",)], "d string")
    got = [r[0] for r in df.select(year_week(F.to_date("d"))).collect()]
    assert got == [199952, 200001, 200053, 200101]
