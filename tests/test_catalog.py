import pytest

from bazaar.plans import catalog as P
from tests.compare import assert_same, duck

CASES = [
    ("category_tree", P.category_tree, P.CATEGORY_TREE_SQL),
    ("category_dependents", P.category_dependents, P.CATEGORY_DEPENDENTS_SQL),
    ("missing_references", P.missing_references, P.MISSING_REFERENCES_SQL),
    ("orders_with_customer", P.orders_with_customer, P.ORDERS_WITH_CUSTOMER_SQL),
    ("orders_with_items", P.orders_with_items, P.ORDERS_WITH_ITEMS_SQL),
    ("audit_constraints", P.audit_constraints, P.AUDIT_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_catalog_matches_sql(spark, request, folder, name, plan, sql):
    d = request.getfixturevalue(folder)
    assert_same(plan(spark, d), duck(d), sql)


CATS = [  # id, name, slug, parent_id, is_active, sort_order
    (1, "A", "a", None, True, 2), (2, "B", "b", None, True, 1), (3, "A1", "a1", 1, True, None),
    (4, "A2", "a2", 1, True, 0), (5, "Hidden", "h", None, False, 0), (6, "Under hidden", "uh", 5, True, 0),
    (7, "Cycle x", "cx", 8, True, 0), (8, "Cycle y", "cy", 7, True, 0), (9, "Self", "s", 9, True, 0),
    (10, "Orphan", "o", 99, True, 0), (11, "A2a", "a2a", 4, True, 5), (12, "Off child", "oc", 1, False, 1),
]
SCHEMA = "id bigint, name string, slug string, parent_id bigint, is_active boolean, sort_order int"


def test_tree_hides_inactive_branches_and_cycles(spark):
    from bazaar.operators.hierarchy import category_tree
    rows = {r.id: (r.depth, r.path, r.preorder) for r in
            category_tree(spark.createDataFrame(CATS, SCHEMA)).collect()}
    assert rows == {2: (0, [2], 1), 1: (0, [1], 2), 3: (1, [1, 3], 3), 4: (1, [1, 4], 4),
                    11: (2, [1, 4, 11], 5)}


def test_breadcrumbs_flag_cycles_and_missing_parents(spark):
    from bazaar.operators.hierarchy import category_breadcrumbs
    rows = {r.id: (r.trail, r.has_cycle, r.broken) for r in
            category_breadcrumbs(spark.createDataFrame(CATS, SCHEMA)).collect()}
    assert rows[11] == ([1, 4, 11], False, False)
    assert rows[6] == ([5, 6], False, False)
    assert rows[7] == ([8, 7], True, False)
    assert rows[9] == ([9], True, False)
    assert rows[10] == ([10], False, True)
    assert len(rows) == len(CATS)


def test_long_chains(spark, monkeypatch):
    """A thousand categories below each other, and a loop of 50 with a tail, take a few rounds."""
    from bazaar.operators import hierarchy as H
    rounds, cut = [], H._cut
    monkeypatch.setattr(H, "_cut", lambda df: rounds.append(1) or cut(df))
    chain = [(i, "", "", i - 1 or None, True, 0) for i in range(1, 1001)]
    loop = [(i, "", "", 2000 + (i - 2000 + 1) % 50 if i < 2050 else i - 1, True, 0) for i in range(2000, 2060)]
    rows = {r.id: (r.trail, r.has_cycle, r.broken) for r in H.category_breadcrumbs(spark.createDataFrame(chain + loop, SCHEMA)).collect()}
    assert len(rounds) <= 12
    assert rows[1000] == (list(range(1, 1001)), False, False)
    assert rows[2000] == ([2000, *range(2049, 2000, -1)][1:] + [2000], True, False)
    assert rows[2059][0][-10:] == list(range(2050, 2060)) and len(rows[2059][0]) == 60 and rows[2059][1]
    tree = {r.id: (r.depth, r.preorder) for r in H.category_tree(spark.createDataFrame(chain + loop, SCHEMA)).collect()}
    assert tree == {i: (i - 1, i) for i in range(1, 1001)}


def test_children_in_display_order(spark):
    from bazaar.operators.hierarchy import categories_with_children
    rows = {r.id: [c.id for c in r.children] for r in
            categories_with_children(spark.createDataFrame(CATS, SCHEMA)).collect()}
    assert rows[1] == [3, 4]
    assert rows[9] == [9]
    assert rows[5] == [6]
    assert rows[2] == []


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_breadcrumbs_and_children_match_model(spark, request, folder):
    from tests import models as M
    d = request.getfixturevalue(folder)
    cats = {c["id"]: c for c in M.rows(d, "SELECT id, name, slug, parent_id, is_active, sort_order FROM categories")}
    got = {r.id: (r.trail, r.has_cycle, r.broken) for r in P.category_breadcrumbs(spark, d).collect()}
    for cid in cats:
        trail, cur, cycle, broken = [cid], cats[cid]["parent_id"], False, False
        while cur is not None:
            if cur in trail:
                cycle = True
                break
            if cur not in cats:
                broken = True
                break
            trail.insert(0, cur)
            cur = cats[cur]["parent_id"]
        assert got[cid] == (trail, cycle, broken), cid
    kids = {r.id: [c.id for c in r.children] for r in P.categories_with_children(spark, d).collect()}
    for cid in cats:
        exp = sorted((c for c in cats.values() if c["parent_id"] == cid and c["is_active"]),
                     key=lambda c: (c["sort_order"] is not None, c["sort_order"] or 0, c["id"]))
        assert kids[cid] == [c["id"] for c in exp]
