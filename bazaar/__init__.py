"""bazaar: analytics and table-maintenance jobs for an online shop, on Spark.

The package reads the shop's store tables (categories, products, users,
shop_orders, order_items) and its change feeds (order requests, order
events, entity changes, authentication attempts, access log, category
assignments) and runs reports, listings, data-quality checks, bulk table
changes and throttling over them with Spark DataFrames and Structured
Streaming.

Layout:
    sources/    fixed table schemas, readers and writers (Parquet, JSON, JDBC)
    functions/  reusable Column expressions (text folding, JSON, dates, money)
    operators/  DataFrame -> DataFrame building blocks
    streaming/  the stateful stream jobs
    plans/      named jobs with their parameters, taking (spark, tables_dir)
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
