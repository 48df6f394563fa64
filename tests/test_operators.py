"""Compare operators with brute-force results, including on input split into many blocks."""

from __future__ import annotations

import math
import random
import statistics as by_hand
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tarn.operators import ordering, relational, statistics
from tarn.operators.audits import audit_value_set, has_exact_value_set
from tarn.operators.chains import resolve_chains
from tarn.operators.distributions import exact_median
from tarn.operators.graphs import connected_components, page_rank
from tarn.operators.joins import join_null_safe, lookup_join
from tarn.operators.ordering import running_totals, top_k, with_previous
from tarn.operators.sketches import find_frequent_values
from tarn.operators.trees import number_subtrees
from tarn.sources.files import create_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def skewed():
    """Return sorted (key, place, amount) rows with unique places and about half on one hot key."""
    rng = random.Random(2)
    keys = ["hot"] * 3 + ["a", "b", None]
    rows = [(rng.choice(keys), position, rng.randint(-5, 9)) for position in range(300)]
    return sorted(rows, key=lambda row: (str(row[0]), row[1]))


def make_shuffled_df(spark, rows):
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    return create_dataframe(spark, shuffled_rows, "key string, place int, amount int")


def groups(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def make_numeric_df(spark, values):
    return create_dataframe(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("block_size", [None, 1, 7])
def test_running_totals_and_previous_rows_span_blocks(
    spark, as_if_large, skewed, block_size
):
    df = make_shuffled_df(spark, skewed)
    block = F.floor(F.col("place") / block_size) if block_size else None
    totals_df = running_totals(
        df, ["key"], ["place"], {"total": F.col("amount")}, block
    )
    lagged_df = with_previous(df, ["key"], ["place"], ["place"], block)
    expected_totals, expected_previous = [], []
    for group in groups(skewed):
        positions = [position for _, position, _ in group]
        expected_totals += zip(positions, accumulate(amount for _, _, amount in group))
        expected_previous += zip(positions, [None, *positions])
    assert_same_rows(totals_df.select("place", "total"), expected_totals)
    assert_same_rows(lagged_df.select("place", "previous.place"), expected_previous)


@pytest.mark.parametrize("block_size", [None, 2])
def test_with_previous_handles_nulls_and_duplicates(
    spark, as_if_large, monkeypatch, block_size
):
    monkeypatch.setattr(ordering, "_BLOCK_BITS", 1)
    values = [(None, None), (1, None), (2, 5), (2, 5), (2, 5), (3, None), (9, 1)]
    rows = [(key, *value) for key in (None, "") for value in values] + [("alone", 4, 4)]
    block = F.floor(F.col("place") / block_size) if block_size else None
    args = ["key"], ["place"], ["place", "amount"], block
    lagged_df = with_previous(make_shuffled_df(spark, rows), *args)
    expected = []
    for group in groups(rows):
        previous_rows = [(True, None, None), *[(False, *row[1:]) for row in group]]
        expected += [(*row, *previous) for row, previous in zip(group, previous_rows)]
    assert lagged_df.columns == ["key", "place", "amount", "previous"]
    flattened_df = lagged_df.select(
        "key", "place", "amount", F.isnull("previous"), "previous.*"
    )
    assert_same_rows(flattened_df.collect(), expected)
    assert with_previous(make_shuffled_df(spark, []), *args).isEmpty()


def test_top_k_per_group_and_overall(spark, skewed):
    df = make_shuffled_df(spark, skewed)
    expected = [
        (*row, n)
        for group in groups(skewed)
        for n, row in enumerate(group[:2], start=1)
    ]
    assert_same_rows(top_k(df, ["key"], ["place"], 2), expected)
    overall_df = top_k(df, [], [F.desc("place")], 2).select("place", "position")
    assert_same_rows(overall_df, [(299, 1), (298, 2)])


def test_exact_median(spark, as_if_large, skewed):
    df = make_shuffled_df(spark, skewed + [("pair", 0, 1), ("pair", 1, 2)])
    counts_df = df.groupBy("key", "amount").count()
    expected = [
        (g[0][0], float(by_hand.median(row[2] for row in g))) for g in groups(skewed)
    ]
    assert_same_rows(
        exact_median(counts_df, ["key"], "amount", "count"), [*expected, ("pair", 1.5)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    facts_df = spark.range(0, 6000, numPartitions=8).withColumn("key", join_key)
    lookup_df = create_dataframe(
        spark, [(7, "hot"), (None, "null"), (10, "cold")], "key int, name string"
    )
    expected_df = join_null_safe(facts_df, lookup_df, ["key"], how)
    assert_same_rows(lookup_join(facts_df, lookup_df, ["key"], how), expected_df)


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(0, 6000, numPartitions=8).selectExpr("id % 2 * id AS id")
    joined_df = lookup_join(facts_df, spark.range(6000), ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = Counter(row.task for row in joined_df.collect() if row.id == 0)
    assert partition_counts.total() == 3000 and max(partition_counts.values()) < 1500


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 END"
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "'all' AS key", f"string(coalesce({value_expr}, id)) AS value"
    )
    estimates = dict(
        find_frequent_values(df, "key", "value", 0.002)
        .select("value", "estimate")
        .collect()
    )
    exact_counts = dict(df.groupBy("value").count().where("count >= 800").collect())
    assert len(exact_counts) == 2 and estimates == pytest.approx(exact_counts, abs=200)


def test_resolve_chains_reaches_root_of_shuffled_chain(spark, as_if_large):
    chain = random.Random(3).sample(range(10**6), 600)
    edges_df = create_dataframe(
        spark,
        [(a, b, 2) for a, b in zip(chain[1:], chain)],
        "node long, target long, cost int",
    )
    expected = [(node, chain[0], 2 * hops) for hops, node in enumerate(chain) if hops]
    assert_same_rows(resolve_chains(edges_df, ["cost"], []), expected)


def test_resolve_chains_rejects_cycles(spark):
    with pytest.raises(PythonException, match="cycle"):
        resolve_chains(
            create_dataframe(spark, [(1, 2), (2, 3), (3, 1)], "node int, target int"),
            [],
            [],
        )


def test_subtree_ranges_encode_ancestry(spark):
    rng, parents = random.Random(4), {}
    for node in rng.sample(range(-500, 500), 120):
        parents[node] = rng.choice(
            [None, 9999, *list(parents)[:1] * 4, *list(parents)[-6:]]
        )
    nodes_df = create_dataframe(spark, parents.items(), "id long, parent long")
    numbered_rows = number_subtrees(nodes_df, "id", "parent", F.lit(1), []).collect()
    assert len(numbered_rows) == len(parents)
    for row in numbered_rows:
        lineage = [row.id]
        while parents[lineage[-1]] in parents:
            lineage.append(parents[lineage[-1]])
        enclosing_ids = {
            other.id
            for other in numbered_rows
            if other.tree == row.tree and other.lo <= row.lo < other.hi
        }
        assert (enclosing_ids, row.depth) == (set(lineage), len(lineage))


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(10_000), 400)
    chain, star = nodes[:300], sorted(nodes[300:])
    edges = [*zip(chain, chain[1:]), *[(star[-1], leaf) for leaf in star]]
    expected = [
        (n, min(component))
        for component in (chain, star)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(
        connected_components(create_dataframe(spark, edges, "a int, b int")), expected
    )


def test_page_rank_converges_to_stationary_distribution(spark, monkeypatch):
    monkeypatch.setattr("tarn.operators.graphs.LINKS_PER_PIECE", 8)
    rng, n_nodes = np.random.default_rng(6), 30
    weights = rng.integers(0, 4, (n_nodes, n_nodes)) * (rng.random((n_nodes, 1)) < 0.8)
    weights[:, 0] = 0
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    exact_scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.ones(n_nodes)
    )
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    scores_df = page_rank(
        spark.range(n_nodes).toDF("node"),
        create_dataframe(spark, edges, "source long, target long, weight int"),
    )
    assert_same_rows(
        scores_df,
        enumerate((exact_scores / exact_scores.sum()).tolist()),
        tolerance=1e-8,
    )


@pytest.mark.parametrize(
    ("values", "faults"),
    [
        (["a", "b", "b"], {}),
        (["a"], {"b": "missing"}),
        (["a", "B"], {"b": "missing", "B": "unexpected"}),
        (["a", "b", None], {None: "unexpected"}),
        ([], {"a": "missing", "b": "missing"}),
    ],
)
def test_value_set_audit_requires_exact_match(spark, values, faults):
    df = create_dataframe(spark, [(value,) for value in values], "value string")
    violations_df = audit_value_set(df, "value", ["a", "b"]).where("status <> 'ok'")
    assert dict(violations_df.select("value", "status").collect()) == faults
    assert has_exact_value_set(df, "value", ["a", "b"]) == (not faults)


def test_histogram_includes_upper_bound_and_empty_bins(spark):
    df = make_numeric_df(spark, [0.0, 0.9, 1.0, 4.0, None, math.nan, math.inf])
    expected = [(0, 0.0, 1.0, 2), (1, 1.0, 2.0, 1), (2, 2.0, 3.0, 0), (3, 3.0, 4.0, 1)]
    assert_same_rows(statistics.histogram(df, "x", 4), expected)


def test_statistics_handle_constant_and_all_missing_values(spark):
    constant_df = make_numeric_df(spark, [0.1] * 7)
    missing_df = make_numeric_df(spark, [None, math.nan])
    assert_same_rows(
        statistics.histogram(constant_df, "x", 2), [(0, 0.1, 0.1, 7), (1, 0.1, 0.1, 0)]
    )
    assert statistics.histogram(missing_df, "x").isEmpty()
    assert statistics.trim_outliers(constant_df, "x").isEmpty()
    assert statistics.filter_below_deviations(missing_df, "x").isEmpty()
    assert list(statistics.trim_iteratively(constant_df, "x")) == [(7, 0.1, 0.0, 0)]
    assert list(statistics.trim_iteratively(missing_df, "x")) == []


def test_trims_value_at_exactly_three_standard_deviations(spark):
    passes = statistics.trim_iteratively(
        make_numeric_df(spark, [0.0] * 9 + [10.0]), "x"
    )
    assert list(passes) == [(10, 1.0, 3.0, 1), (9, 0.0, 0.0, 0)]
    for outlier in (5.3, 7.7, 52.1):
        passes = statistics.trim_iteratively(
            make_numeric_df(spark, [0.1] * 9 + [outlier]), "x"
        )
        assert [trim_pass.n_removed for trim_pass in passes] == [1, 0]


def test_basic_relational_operators(spark):
    df = create_dataframe(spark, [(1, "a%"), (2, ""), (3, None)], "id int, text string")
    timestamped_df = df.withColumn("time", F.timestamp_seconds("id"))

    def collect_ids(result_df):
        return sorted(row.id for row in result_df.collect())

    assert collect_ids(relational.filter_equal(df, "text", None)) == [3]
    assert collect_ids(relational.filter_like(df, "text", "%")) == [1, 2]
    assert collect_ids(
        relational.filter_since(timestamped_df, "time", "1969-12-31T19:00:02-05:00")
    ) == [2, 3]
    assert collect_ids(relational.preview(df, 1, [F.desc("id")])) == [3]
    assert collect_ids(relational.union_all([df, df.toDF("n", "t")])) == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    relational.register_temp_view("doubled", relational.project(df, id=F.col("id") * 2))
    assert collect_ids(spark.sql("SELECT * FROM doubled")) == [2, 4, 6]
    assert to_sorted_rows(relational.count_by(df)) == [(3,)]
