import pytest

from wellspring.plans import constrained_loads as C


def test_parents_come_first():
    order = C.load_order(C.CONSTRAINTS)
    assert len(order) == 11
    assert all(order.index(c.parent) < order.index(name) for name, c in C.CONSTRAINTS.items() if c.parent)
    with pytest.raises(ValueError):
        C.load_order({"a": C.Constraints(parent="b"), "b": C.Constraints(parent="a")})


def test_first_broken_constraint_is_the_reason(spark, tmp_path):
    constraints = {"child": C.Constraints({"note": 3}, parent="top"), "top": C.Constraints({"name": 4}, key="app_no"),
                   "part": C.Constraints(parent="child", link="id")}
    staged = {
        "top": spark.createDataFrame([("A", "four"), ("B", "fünf"), ("C", "x"), ("C", "too long"), ("D", None)],
                                     "app_no string, name string"),
        "child": spark.createDataFrame([(1, "A", "abc"), (2, "A", "abc "), (3, "B", "abcd"), (4, "C", ""), (5, "D", None), (5, "D", None)],
                                       "id int, app_no string, note string"),
        "part": spark.createDataFrame([(1, "A"), (2, "A"), (5, "D"), (5, "D"), (None, "E")], "id int, app_no string")}
    accepted, refused = C.load_constrained(spark, staged, str(tmp_path / "final"), constraints)
    assert {n: sorted(r.app_no for r in rows.collect()) for n, rows in accepted.items()} == {
        "top": ["A", "D"], "child": ["A", "D", "D"], "part": ["A", "D", "D"]}
    assert {n: sorted((r.app_no, r.reason) for r in rows.collect()) for n, rows in refused.items()} == {
        "top": [("B", "too_long"), ("C", "duplicate_key"), ("C", "duplicate_key")],
        "child": [("A", "too_long"), ("B", "too_long"), ("C", "missing_parent")],
        "part": [("A", "missing_parent"), ("E", "missing_parent")]}
    assert accepted["child"].columns == staged["child"].columns


def test_tables_without_rows(spark, tmp_path):
    constraints = {"top": C.Constraints(key="app_no"), "child": C.Constraints(parent="top")}
    staged = {"top": spark.createDataFrame([], "app_no string"), "child": spark.createDataFrame([("A",)], "app_no string")}
    accepted, refused = C.load_constrained(spark, staged, str(tmp_path / "final"), constraints)
    assert accepted["top"].isEmpty() and refused["top"].isEmpty() and accepted["child"].isEmpty()
    assert refused["child"].collect()[0].reason == "missing_parent"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refusals_of_all_extracts(spark, request, which):
    """Against a plain walk through the staged rows."""
    data_dir = request.getfixturevalue(which)
    staged = {name: [r.asDict() for r in rows.collect()] for name, rows in C.staged_tables(spark, data_dir).items()}
    wanted, accepted = {}, {}
    for name in C.load_order(C.CONSTRAINTS):
        rules = C.CONSTRAINTS[name]
        keys = [r["app_no"] for r in staged[name]]
        parents = {r[rules.link] for r in accepted[rules.parent]} if rules.parent else None
        accepted[name] = []
        for row in staged[name]:
            if rules.key and keys.count(row["app_no"]) > 1:
                reason = "duplicate_key"
            elif any(len((row[c] or "").encode()) > limit for c, limit in rules.limits.items()):
                reason = "too_long"
            elif parents is not None and row[rules.link] not in parents:
                reason = "missing_parent"
            else:
                accepted[name].append(row)
                continue
            wanted[name, row["app_no"], reason] = wanted.get((name, row["app_no"], reason), 0) + 1
    found = C.constrained_load(spark, data_dir).collect()
    assert {(r.table, r.app_no, r.reason): r.n_rows for r in found} == wanted
    assert len(found) == len(wanted)
