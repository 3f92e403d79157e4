import pytest

from bazaar.plans import search as P
from tests.compare import assert_same, duck

CASES = [
    ("order_flags", P.order_flags, P.ORDER_FLAGS_SQL),
    ("user_flags", P.user_flags, P.USER_FLAGS_SQL),
    ("visible_orders", P.visible_orders, P.VISIBLE_ORDERS_SQL),
    ("visible_users", P.visible_users, P.VISIBLE_USERS_SQL),
    ("page_info", P.page_info, P.PAGE_INFO_SQL),
    ("list_products", P.list_products, P.LIST_PRODUCTS_SQL),
    ("list_orders", P.list_orders, P.LIST_ORDERS_SQL),
    ("filter_orders", P.filter_orders, P.FILTER_ORDERS_SQL),
    ("lookup_products_by_id", P.lookup_products_by_id, P.LOOKUP_PRODUCTS_BY_ID_SQL),
    ("orders_for_user", P.orders_for_user, P.ORDERS_FOR_USER_SQL),
    ("public_view_users", P.public_view_users, P.PUBLIC_VIEW_USERS_SQL),
]

# Accent- and case-blind checks written with DuckDB's strip_accents(lower(...)).
FOLD = "strip_accents(lower({}))"

BRUTE = {
    "text_search_products": (P.text_search_products, """
        SELECT id, coalesce(contains(strip_accents(lower(name)), 'kettle'), false) AS in_name FROM products
        WHERE contains(strip_accents(lower(name)), 'kettle') OR contains(strip_accents(lower(description)), 'kettle')"""),
    "filter_users": (P.filter_users, """
        SELECT id, email FROM users WHERE role = 'customer' AND is_active AND (
          contains(strip_accents(lower(first_name)), 'mar') OR contains(strip_accents(lower(last_name)), 'mar')
          OR contains(strip_accents(lower(email)), 'mar'))"""),
    "filter_categories": (P.filter_categories, """
        SELECT 'roots' AS run, id, name FROM categories WHERE is_active AND parent_id IS NULL AND (
          contains(strip_accents(lower(name)), 'home') OR contains(strip_accents(lower(description)), 'home'))
        UNION ALL
        SELECT 'children_of_1', id, name FROM categories WHERE is_active AND parent_id = 1 AND (
          contains(strip_accents(lower(name)), 'home') OR contains(strip_accents(lower(description)), 'home'))"""),
    "filter_by_tags": (P.filter_by_tags, """
        WITH t AS (SELECT id, CASE WHEN json_valid(tags) AND json_type(tags) = 'ARRAY'
                                   THEN from_json(tags, '["VARCHAR"]') END AS arr FROM products)
        SELECT id, list_sort(list_distinct(list_intersect(arr, ['kitchen', 'gift']))) AS matched_tags
        FROM t WHERE len(list_intersect(arr, ['kitchen', 'gift'])) > 0"""),
    "lookup_users_by_email": (P.lookup_users_by_email, """
        WITH k AS (SELECT DISTINCT email AS key FROM auth_attempts WHERE email IS NOT NULL)
        SELECT k.key, u.id AS user_id FROM k JOIN users u
          ON strip_accents(lower(rtrim(k.key))) = strip_accents(lower(rtrim(u.email)))"""),
    "list_users": (P.list_users, """
        SELECT * FROM (SELECT (row_number() OVER (ORDER BY strip_accents(lower(last_name)), id))::INT AS position,
                              id, last_name, email FROM users WHERE role = 'customer' AND is_active)
        WHERE position <= 100"""),
}


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_listing_matches_sql(spark, request, folder, name, plan, sql):
    d = request.getfixturevalue(folder)
    assert_same(plan(spark, d), duck(d), sql)


@pytest.mark.parametrize("name", sorted(BRUTE))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_search_matches_brute_force(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    plan, sql = BRUTE[name]
    assert_same(plan(spark, d), duck(d), sql)


def test_text_search_laws(spark):
    from bazaar.operators.search import text_search
    df = spark.createDataFrame([(1, "Electric KÉTTLÉ", None), (2, "Kettle", ""), (3, "pan", None)],
                               "id bigint, name string, description string")
    got = lambda term: sorted(r.id for r in text_search(df, ["name", "description"], term).collect())
    assert got("kettle") == [1, 2]
    assert got("KETTLE") == [1, 2]
    assert got("kéttle") == [1, 2]
    assert got("") == [1, 2, 3]


def test_tags_are_exact(spark):
    from bazaar.operators.search import filter_by_tags
    df = spark.createDataFrame([(1, '["Shoes"]'), (2, '["shoes,sport"]'), (3, '["shoes", 5]'), (4, "oops"),
                                (5, None), (6, "")], "id bigint, tags string")
    rows = {r.id: r.matched_tags for r in filter_by_tags(df, ["shoes", "sport"]).collect()}
    assert rows == {3: ["shoes"]}


def test_pages_concatenate_to_sorted_list(spark):
    from pyspark.sql import functions as F
    from bazaar.operators.search import page
    df = spark.createDataFrame([(i, i % 7) for i in range(1, 53)], "id bigint, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    pages = []
    for p in range(1, 8):
        pages += [(r.position, r.id) for r in page(df, order, p, 10).orderBy("position").collect()]
    expected = sorted(range(1, 53), key=lambda i: (-(i % 7), i))
    assert [i for _, i in pages] == expected
    assert [pos for pos, _ in pages] == list(range(1, 53))


def test_unlimited_listing_numbers_every_row(spark):
    from pyspark.sql import functions as F
    from bazaar.operators.search import page
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(1, 500)], "id bigint, v int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = [(r.position, r.id) for r in page(df, order, 1, None).collect()]
    expected = sorted(range(1, 500), key=lambda i: (-((i * 37) % 11), i))
    assert sorted(got) == list(enumerate(expected, start=1))


def test_sort_arguments_are_checked(spark):
    from bazaar.operators.search import sort_order
    assert len(sort_order("products")) == 1
    assert len(sort_order("orders", "total_amount", "asc")) == 2
    with pytest.raises(ValueError):
        sort_order("users", "password")
    with pytest.raises(ValueError):
        sort_order("products", "price", "sideways")


def test_public_order_and_category_views(spark, sf001):
    from bazaar.operators.access import public_categories, public_orders
    from bazaar.sources.tables import read_table
    o = public_orders(read_table(spark, sf001, "shop_orders"))
    assert "payment_reference" not in o.columns
    assert o.where("status IS NULL OR currency IS NULL OR notes IS NULL").count() == 0
    c = public_categories(read_table(spark, sf001, "categories"))
    assert c.where("sort_order IS NULL OR image_url IS NULL").count() == 0
