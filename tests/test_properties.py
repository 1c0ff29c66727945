"""Property checks on random small inputs: salted joins equal plain joins, ordered counts equal brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import skew
from ledgerline.operators.ordered import cumulative_counts
from tests.frames import Rows, assert_same_rows

KEYS = st.sampled_from(["A", "B", "C", "a", " A", None])
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return Rows(df.columns, [tuple(r) for r in df.collect()])


@SLOW
@given(
    left=st.lists(st.tuples(KEYS, st.integers(-5, 5)), max_size=30),
    right=st.lists(st.tuples(KEYS, st.integers(0, 3)), max_size=8),
    hot=st.dictionaries(st.sampled_from(["A", "B", "C", "Z"]), st.integers(1, 6), max_size=3),
    how=st.sampled_from(["inner", "left"]),
)
def test_salted_join_is_the_plain_join(spark, left, right, hot, how):
    l_df = spark.createDataFrame(left, "customer_id string, v int")
    r_df = spark.createDataFrame(right, "customer_id string, w int")
    salted = skew.salted_join(l_df, r_df, "customer_id", hot, how=how)
    plain = l_df.join(r_df, "customer_id", how)
    assert_same_rows(_rows(salted.select(*plain.columns)), _rows(plain))


@SLOW
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["g1", "g2"]), st.floats(-1e7, 1e7, allow_nan=False), st.integers(1, 4)),
        min_size=1,
        max_size=25,
    ),
    descending=st.booleans(),
)
def test_cumulative_counts_are_brute_force(spark, rows, descending):
    df = spark.createDataFrame(rows, "g string, v double, n long").groupBy("g", "v").agg(F.sum("n").alias("n"))
    data = [(r.g, r.v, r.n) for r in df.collect()]
    got = {(r.g, r.v): r.c for r in cumulative_counts(df, ["g"], "v", "n", descending=descending, output="c").collect()}
    for g, v, _ in data:
        if descending:
            want = sum(n for gg, vv, n in data if gg == g and vv >= v)
        else:
            want = sum(n for gg, vv, n in data if gg == g and vv <= v)
        assert got[(g, v)] == want
