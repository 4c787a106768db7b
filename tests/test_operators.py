"""Test the generic operators against brute-force implementations. All inputs are synthetic."""

from itertools import product
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id, when

from reeltally.catalog import QUERIES
from reeltally.operators.components import with_component
from reeltally.operators.counters import lag_counters
from reeltally.operators.joins import join_skewed_aggregate
from reeltally.operators.similarity import fuzzy_match
from reeltally.operators.skew import SKEW_THRESHOLD_CONF_KEY, detect_skewed_groups
from reeltally.operators.solvers import conjugate_gradient
from reeltally.operators.windows import (
    median_from_distribution,
    percentile_from_distribution,
    compute_value_distribution,
    with_lag_columns,
)
from reeltally.schemas import VIDEO_STATS_SCHEMA
from reeltally.session import override_conf
from tests.brute_force import connected_components, edit_distance
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import create_df


def test_only_oversized_groups_are_detected_as_skewed(spark):
    df = spark.range(90_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    assert df.filter(detect_skewed_groups(df, "key")).distinct().collect() == [(None,)]
    assert detect_skewed_groups(df.dropna(), "key") is None


@pytest.mark.parametrize(
    "hot_value", ["id", "0L"], ids=["different rows", "identical rows"]
)
def test_lag_splits_skewed_key_across_tasks(spark, hot_value):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"if(id % 3 = 0, {hot_value}, id) AS value"
    )
    with (
        override_conf(spark, SKEW_THRESHOLD_CONF_KEY, 200),
        override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        lagged_df = with_lag_columns(df, ["key"], ["value"], {"before": "value"})
        skewed_pdf = (
            lagged_df.withColumn("task", spark_partition_id())
            .filter("key = -1")
            .toPandas()
        )
    assert (len(skewed_pdf), skewed_pdf.before.isna().sum()) == (10_000, 1)
    assert skewed_pdf.task.value_counts().max() < 3_000


@pytest.mark.parametrize(
    "views", ["1000000 + id % 5", "NULL"], ids=["near-equal", "null"]
)
def test_distinct_snapshots_of_one_video_day_are_split_across_tasks(spark, views):
    values = {
        "log_date": "'2026-04-03'",
        "total_views": views,
        "total_likes": "id * 7 % 90001",
    }
    columns = [
        f"CAST({values.get(c, 'NULL')} AS {dtype}) AS {c}"
        for c, dtype in VIDEO_STATS_SCHEMA.items()
    ]
    stats_df = spark.range(90_000).selectExpr(*columns)
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        lagged_pdf = (
            lag_counters(stats_df).withColumn("task", spark_partition_id()).toPandas()
        )
    lagged_pdf = lagged_pdf.sort_values(["total_views", "total_likes"])
    assert len(lagged_pdf) == 90_000 and lagged_pdf.prev_likes.equals(
        lagged_pdf.total_likes.shift()
    )
    assert lagged_pdf.task.value_counts().max() <= 30_000


def test_join_to_own_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(40_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, -1) AS key", "id"
    )
    joined_df = join_skewed_aggregate(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_exact_quantiles(spark):
    rng = Random(3)
    groups = {
        name: [rng.choice([-1, 1]) * rng.randrange(10) ** 9 for _ in range(size)]
        for name, size in {None: 100, "one": 1, "odd": 31}.items()
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(spark, rows, name="string", value="bigint")
    distribution_df = compute_value_distribution(df, ["name"], "value")
    expected = [
        (name, float(median(values)), sorted(values)[-(-len(values) * 9 // 10) - 1])
        for name, values in groups.items()
    ]
    actual_df = distribution_df.groupBy("name").agg(
        median_from_distribution("value"), percentile_from_distribution("value", 90)
    )
    assert_same_rows(actual_df, expected)


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(300, 400))]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    nodes_df = spark.range(510).toDF("node")
    edges_df = create_df(spark, edges, one="bigint", other="bigint")
    actual_df = (
        with_component(nodes_df, "node", edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    expected = sorted(map(sorted, connected_components(range(510), edges)))
    assert sorted(sorted(members) for _, members in actual_df.collect()) == expected


def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark):
    rng = Random(7)

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            char = rng.choice(["", "a", "ả", "📦"])
            text = text[:pos] + char + text[pos + rng.randint(0, 1) :]
        return text

    lengths = [*range(1, 30), 61, 200]
    originals = {
        "".join(rng.choices("abả📦", k=length)) for length in lengths for _ in range(2)
    }
    misspellings = {add_typos(text) for text in sorted(originals) for _ in range(4)}
    candidates = (
        pair
        for pair in product(misspellings, originals)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    distances = [(*pair, edit_distance(*pair)) for pair in candidates]
    actual_df = fuzzy_match(
        create_df(spark, zip(misspellings), typed="string"),
        create_df(spark, zip(originals), known="string"),
    )
    assert_same_rows(actual_df, [row for row in distances if row[2] <= 2])
    assert get_physical_plan(actual_df.select("*")).count("levenshtein") == 1


def test_conjugate_gradient_solves_small_system(spark):
    rng = np.random.default_rng(2)
    factor = rng.normal(size=(4, 4))
    targets = rng.normal(size=4)
    matrix = factor @ factor.T
    diagonal = [1.0, 2.0, 3.0, 4.0]
    entries = [(row, key, weight) for (row, key), weight in np.ndenumerate(matrix)]
    weights_df = create_df(spark, entries, row="int", key="int", weight="double")
    rows = zip(range(4), diagonal, targets)
    equations_df = create_df(spark, rows, key="int", diagonal="double", target="double")

    def multiply(vector_df):
        return weights_df.join(vector_df, "key").selectExpr(
            "row AS key", "weight * value AS value"
        )

    actual = (
        conjugate_gradient(equations_df, "key", multiply, 1e-10)
        .orderBy("key")
        .collect()
    )
    expected = np.linalg.solve(matrix + np.diag(diagonal), targets)
    assert [row.solution for row in actual] == pytest.approx(expected)
