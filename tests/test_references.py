"""References found by values alone, on made-up tables."""

from tableshift.plans.references import undeclared_references


def test_ids_names_and_broken_references(spark):
    parents = spark.createDataFrame([(i, f"name {i}") for i in range(100, 110)], "id bigint, name string")
    rows = [(1000 + i, 100 + i % 9 if i % 20 else 7, f"name {100 + i % 5}", str(100 + i % 10), None, float(i)) for i in range(100)]
    children = spark.createDataFrame(rows, "id int, parent_id int, label string, `code.text` string, gone bigint, size double")
    src = {"parents": parents, "children": children, "empty": parents.where("false")}
    got = {tuple(r) for r in undeclared_references(src, src).collect()}
    assert got == {
        ("children", "parent_id", "parents", "id", 100, 5, 10, 1, 0.9),
        ("children", "label", "parents", "name", 100, 0, 5, 0, 0.5),
        ("children", "code.text", "parents", "id", 100, 0, 10, 0, 1.0)}
    assert undeclared_references({"empty": src["empty"]}, ["empty"]).count() == 0
