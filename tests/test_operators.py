from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableshift.operators import (
    clean_lookup,
    dedupe_by_key,
    drop_columns,
    filter_by_parent,
    hot_keys,
    keyed_join,
    link_table,
    preview_rows,
    rename_columns,
    sequence_number,
    set_constants,
    since_cutoff,
    survivor_map,
)
from tableshift.operators.profiling import (
    column_profile,
    count_quantiles,
    duplicate_profile,
    key_shares,
    reference_check,
)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_open_schema_projections(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id bigint, name string, extra string")
    out = set_constants(rename_columns(drop_columns(df, "id", "absent"), {"name": "n", "gone": "g"}),
                        {"extra": 5, "flag": True})
    assert out.columns == ["n", "extra", "flag"]
    assert out.first().asDict() == {"n": "a", "extra": 5, "flag": True}


def test_since_cutoff_rejects_null_and_respects_strictness(spark):
    df = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2018-01-01 00:00:00'), "
                   "(TIMESTAMP_NTZ'2017-12-31 23:59:59'), (NULL) AS t(created_at)")
    assert since_cutoff(df, "created_at", "2018-01-01 00:00:00").count() == 1
    assert since_cutoff(df, "created_at", "2018-01-01 00:00:00", inclusive=False).count() == 0


def _children(spark):
    # One hot parent holds most child rows; NULL and dangling keys included.
    data = [(i, 7) for i in range(60)] + [(100 + i, i % 5) for i in range(20)]
    data += [(200, None), (201, -1), (202, 99), (203, 7)]
    return spark.createDataFrame(data, "id bigint, parent_id bigint")


def test_filter_by_parent_same_result_on_every_path(spark):
    child = _children(spark)
    parent = spark.createDataFrame([(k, k % 2 == 1) for k in range(10)], "id bigint, ok boolean")
    expected = Counter((i, p) for i, p in ((r.id, r.parent_id) for r in child.collect())
                       if p is not None and 0 <= p < 10 and p % 2 == 1)
    broadcast = filter_by_parent(child, parent, "parent_id", predicate=F.col("ok"))
    shuffled = filter_by_parent(child, parent, "parent_id", predicate=F.col("ok"),
                                max_broadcast_rows=0, min_share=0.5)
    split = filter_by_parent(child, parent, "parent_id", predicate=F.col("ok"),
                             max_broadcast_rows=0, min_share=0.1)
    assert rows(broadcast) == expected
    assert rows(shuffled) == expected
    assert rows(split) == expected


def test_hot_keys_exact(spark):
    child = _children(spark)
    assert hot_keys(child, "parent_id", 0.5) == [7]
    assert sorted(hot_keys(child, "parent_id", 0.04)) == [0, 1, 2, 3, 4, 7]


def test_keyed_join_left_and_anti_keep_null_keys(spark):
    child = _children(spark)
    parent = spark.createDataFrame([(k, f"p{k}") for k in range(10)], "id bigint, label string")
    for opts in ({}, {"max_broadcast_rows": 0, "min_share": 0.1}):
        left = keyed_join(child, parent, "parent_id", "id", "left", **opts)
        assert left.count() == child.count()
        anti = keyed_join(child, parent, "parent_id", "id", "left_anti", **opts)
        assert sorted(r.id for r in anti.collect()) == [200, 201, 202]


def test_link_table_drops_null_and_dangling(spark):
    entity = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "eid bigint, cat bigint")
    lookup = spark.createDataFrame([(10, "A")], "id bigint, name string")
    out = link_table(entity, lookup, "cat", "id", ["eid", "cat", "name"])
    assert rows(out) == Counter({(1, 10, "A"): 1, (4, 10, "A"): 1})


def test_clean_lookup_quirks(spark):
    df = spark.createDataFrame([(1, " Arte "), (2, "Arte"), (3, "arte"), (4, ""), (5, "  "), (6, None),
                                (7, "Arte\t")], "id bigint, name string")
    assert rows(clean_lookup(df)) == Counter({(1, "Arte"): 1, (3, "arte"): 1, (5, ""): 1,
                                              (7, "Arte\t"): 1})
    assert rows(survivor_map(df)) == Counter({(1, 1): 1, (2, 1): 1, (3, 3): 1, (5, 5): 1, (7, 7): 1})


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 50)), min_size=1, max_size=40))
def test_dedupe_keeps_smallest_and_is_idempotent(spark, data):
    df = spark.createDataFrame(data, "k int, v int")
    once = dedupe_by_key(df, "k", "v")
    assert rows(once) == Counter({(k, min(v for kk, v in data if kk == k)): 1 for k, _ in data})
    assert rows(dedupe_by_key(once, "k", "v")) == rows(once)
    assert rows(dedupe_by_key(df.repartition(5), "k", "v")) == rows(once)


def _numbered_ok(out, n):
    got = sorted((r.seq, r.id) for r in out.collect())
    assert [s for s, _ in got] == list(range(1, n + 1))
    assert [i for _, i in got] == sorted(i for _, i in got)


def test_sequence_number_keeps_every_row(spark):
    # One id holds a third of the rows; ids are NULL or shared by different rows too.
    data = ([(i, f"n{i}") for i in range(50)] + [(7, "n7")] * 40 + [(1, "a"), (1, "b"), (1, None)]
            + [(None, "x"), (None, None)])
    df = spark.createDataFrame(data, "id bigint, note string").repartition(4)
    out = sequence_number(df, "seq", "id")
    got = sorted(out.collect(), key=lambda r: r.seq)
    assert [r.seq for r in got] == list(range(1, len(data) + 1))
    assert [r.id for r in got] == sorted((i for i, _ in data), key=lambda i: (i is not None, i))
    assert rows(out.drop("seq")) == rows(df)


def test_sequence_number_does_not_depend_on_splits(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 50).alias("id"), F.col("id").alias("v"))
    assert rows(sequence_number(df.repartition(3), "seq", "id")) == rows(sequence_number(df.repartition(7), "seq", "id"))


def test_sequence_number_of_an_empty_table(spark):
    assert sequence_number(spark.range(0), "seq", "id").collect() == []


def test_dedupe_keeps_rows_without_order_values(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (2, 5, "c")], "k int, at int, v string")
    assert rows(dedupe_by_key(df, "k", "at")) == Counter({(1, None, "a"): 1, (2, None, "b"): 1})


def test_column_profile_of_an_empty_table(spark):
    got = column_profile(spark.createDataFrame([], "id bigint, v string"))
    assert rows(got) == Counter({("id", 0, 0, 0.0): 1, ("v", 0, 0, 0.0): 1})


def test_preview_rows(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("id"))
    assert [r.id for r in preview_rows(df, 5, "id").collect()] == [0, 1, 2, 3, 4]
    assert preview_rows(df.limit(3), 20, "id").count() == 3


def test_reference_check_brute_force(spark):
    child = _children(spark)
    parent = spark.createDataFrame([(k,) for k in range(5)], "id bigint")
    r = reference_check(child, "parent_id", parent).first()
    data = [x.parent_id for x in child.collect()]
    missing = [p for p in data if p is not None and not 0 <= p < 5]
    assert (r.rows, r.null_rows, r.missing_rows, r.missing_values) == (
        len(data), data.count(None), len(missing), len(set(missing)))


def test_key_shares_and_quantiles(spark):
    child = _children(spark)
    shares = {r.key_value: (r.rows, r.share) for r in key_shares(child, "parent_id", 0.05).collect()}
    assert shares == {7: (61, 61 / 84)}
    counts = spark.createDataFrame([(i,) for i in range(1, 101)], "n long")
    q = {r.q: r.value for r in count_quantiles(counts, "n", [0.5, 0.9, 1.0]).collect()}
    assert abs(q[0.5] - 50) <= 1 and abs(q[0.9] - 90) <= 1 and q[1.0] == 100


def test_duplicate_and_column_profiles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (3, None), (4, "")],
                               "id bigint, v string")
    d = duplicate_profile(df).first()
    assert (d.rows, d.distinct_rows, d.distinct_ids, d.conflicting_ids) == (7, 5, 4, 1)
    prof = {r.column_name: r for r in column_profile(df).collect()}
    assert (prof["v"].rows, prof["v"].null_rows, prof["v"].approx_distinct) == (7, 2, 4.0)
    assert prof["id"].approx_distinct == 4.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 8)), min_size=1, max_size=60),
       st.lists(st.integers(0, 10), max_size=8, unique=True),
       st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_keyed_join_matches_brute_force_on_every_path(spark, keys, parents, how):
    left = spark.createDataFrame(list(enumerate(keys)), "row bigint, k bigint")
    right = spark.createDataFrame([(p, f"p{p}") for p in parents] or [(99, "none")], "id bigint, label string")
    pids = set(parents) if parents else {99}
    expected = Counter()
    for row, k in enumerate(keys):
        hit = k is not None and k in pids
        if how == "inner" and hit:
            expected[(row, k, f"p{k}")] += 1
        elif how == "left":
            expected[(row, k, f"p{k}" if hit else None)] += 1
        elif how == "left_semi" and hit:
            expected[(row, k)] += 1
        elif how == "left_anti" and not hit:
            expected[(row, k)] += 1
    for opts in ({}, {"max_broadcast_rows": 0, "min_share": 1.0}, {"max_broadcast_rows": 0, "min_share": 0.05}):
        assert rows(keyed_join(left, right, "k", "id", how, **opts)) == expected, opts


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=40))
def test_duplicate_profile_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "id bigint, v string")
    got = duplicate_profile(df, "id").first()
    distinct = set(data)
    ids = {i for i, _ in data if i is not None}
    conflicting = {i for i in ids if len({r for r in distinct if r[0] == i}) >= 2}
    assert (got.rows, got.distinct_rows, got.distinct_ids, got.conflicting_ids) == (
        len(data), len(distinct), len(ids), len(conflicting))
