"""Reading of JSON request texts."""

import pytest
from pyspark.sql import functions as F

from bazaar.functions import json as J
from bazaar.operators import quality
from bazaar.session import use_utc

TEXTS = {
    '{"a": 1}': True, ' {"a": 1} \n': True, '{"a": 1, "a": 2}': True, '{"a": 1} x': False, '{"a": 1} {"a": 2}': False,
    '{"a": 1}, {"a": 2}': False, '{"a": 1}]': False, '{"a": 1}}': False, "": False, '{"a": 1': False, None: False,
}


def test_only_complete_texts_are_read(spark):
    use_utc(spark)
    rows = spark.createDataFrame([(t,) for t in TEXTS], "body string").select("body", F.coalesce(J.is_object(J.parse("body")), F.lit(False)))
    assert dict(map(tuple, rows.collect())) == TEXTS


def test_long_ids_and_prices_keep_their_digits(spark):
    value = J.Field(J.parse(F.lit('{"id": 9007199254740993, "price": 1.00499999999999}')), "id")
    price = J.Field(J.parse(F.lit('{"id": 9007199254740993, "price": 1.00499999999999}')), "price")
    row = spark.range(1).select(value.long(), price.decimal()).first()
    assert (row[0], str(row[1])) == (9007199254740993, "1.00")


@pytest.mark.parametrize(("field", "value", "fits"), [("price", "99999999.99", True), ("price", "100000000", False),
                                                      ("stock_quantity", "2147483647", True), ("stock_quantity", "3000000000", False)])
def test_values_beyond_the_column_are_refused(spark, field, value, fits):
    body = J.parse(F.lit('{"%s": %s}' % (field, value)))
    broken = spark.range(1).select(quality.broken(J.Field(body, field), quality.PRODUCT_RULES[field])).first()[0]
    assert bool(broken) is not fits
