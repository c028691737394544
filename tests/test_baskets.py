"""Products bought together, on made-up sales."""

from shopstream.operators.baskets import pairs


def test_pairs_count_sales_once(spark):
    lines = [(1, "b"), (1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (4, "c"), (None, "a"), (5, None)]
    got = {tuple(r) for r in pairs(spark.createDataFrame(lines, "Sale_ID bigint, Product string")).collect()}
    assert got == {("a", "b", 2, 2 * 5 / 6), ("a", "c", 1, 5 / 6), ("b", "c", 1, 5 / 4)}
