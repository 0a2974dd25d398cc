"""Connected components on small graphs made up for the test."""

from etabflow.operators.graph import connected_components, link_components


def test_long_chain_and_separate_groups(spark):
    chain = [(f"u{i:04d}", f"a{i + k:04d}") for i in range(1000) for k in (0, 1)]
    rows = [*chain, ("x1", "far"), ("x2", "far"), ("alone", "own"), (None, "far"), ("x1", None)]
    got = dict(connected_components(spark.createDataFrame(rows, "unit string, address string"), "unit", "address").collect())
    assert got == {f"u{i:04d}": "u0000" for i in range(1000)} | {"x1": "x1", "x2": "x1", "alone": "alone"}


def test_no_links(spark):
    assert link_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).collect() == []
