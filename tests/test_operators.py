"""Test generic operators against brute-force results, covering hot keys, long chains and dense grid cells."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    nullif,
    spark_partition_id,
)

from tests import brute_force
from tests.builders import day, timestamp_at, make_df_from_tuples, values
from tremorline.operators import graphs, timeline
from tremorline.operators.nearest import find_nearest_site
from tremorline.operators.pick import first_per_key, last_per_key, top_n_per_key
from tremorline.operators.regression import fit_ridge
from tremorline.operators.skew import SaltedRows

SHUFFLE_JOINS_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_per_key_selection_returns_whole_rows_and_sorts_nulls_lowest(spark):
    df = make_df_from_tuples(
        spark,
        "key string, a int, b int",
        [("x", 2, None), ("x", 1, 9), (None, None, 5), (None, 0, 1)],
    )
    assert values(last_per_key(df, ["key"], ["a", "b"], rows=F.count("*"))) == [
        (None, 0, 1, 2),
        ("x", 2, None, 2),
    ]
    assert values(first_per_key(df, ["key"], ["a", "b"])) == [
        (None, None, 5),
        ("x", 1, 9),
    ]
    assert values(top_n_per_key(df, ["key"], [desc("b")], 1)) == [
        (None, None, 5, 1),
        ("x", 1, 9, 1),
    ]


def test_new_run_starts_when_condition_is_false(spark):
    df = make_df_from_tuples(
        spark,
        "key string, day date",
        [("x", day(offset)) for offset in (0, 1, 2, 4, 5)] + [("y", day(3))],
    )
    runs_df = timeline.with_run_start(
        df, ["key"], "day", timeline.days_since_previous(["key"], "day") == 1
    )
    assert values(runs_df, "run_start") == [
        day(0),
        day(0),
        day(0),
        day(3),
        day(4),
        day(4),
    ]


def test_forward_fill_stops_at_end_date(spark):
    df = make_df_from_tuples(
        spark,
        "key string, day date",
        [("x", day(0)), ("x", day(2)), ("x", day(9)), ("y", day(5))],
    )
    filled_df = timeline.forward_fill(df, ["key"], "day", lit(day(3)))
    assert values(filled_df, "calendar_date", "day") == [
        (day(n), day(n // 2 * 2)) for n in range(4)
    ]


def test_salted_join_distributes_hot_key_without_changing_result(spark, configure):
    configure(SHUFFLE_JOINS_ONLY)
    facts = [
        ("hot" if number % 2 else f"key {number % 40}", number)
        for number in range(2_000)
    ] + [(None, -1)]
    lookup = {"hot": 1, "key 2": 2, "unused": 3}
    salted = SaltedRows(
        make_df_from_tuples(spark, "key string, number int", facts),
        ["key"],
        "number",
        rows_per_task=20,
    )
    labels_df = make_df_from_tuples(spark, "key string, label int", lookup.items())

    joined_df = salted.join(labels_df, keep_unmatched=True)
    assert values(joined_df, "number", "label") == sorted(
        (number, lookup.get(key)) for key, number in facts
    )
    assert salted.join(labels_df).count() == 1_050
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 500


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(400)]
    star = [(1_000, 1_000 + node) for node in range(1, 300)]
    random_edges = [
        (rng.randrange(2_000, 2_500), rng.randrange(2_500, 3_000)) for _ in range(400)
    ]
    edges = chain + star + random_edges
    degenerate_edges = [(5_000, 5_000), (None, 7), (3, 2), (3, 2)]
    node_labels = values(
        graphs.connected_components(
            make_df_from_tuples(
                spark, "source long, target long", edges + degenerate_edges
            )
        )
    )
    assert brute_force.to_label_groups(node_labels) == brute_force.connected_components(
        edges
    )
    assert len(node_labels) == len(dict(node_labels))


def test_graph_operators_handle_empty_edge_list(spark):
    edges_df = make_df_from_tuples(
        spark, "source string, target string, weight long", []
    )
    assert graphs.connected_components(edges_df).isEmpty()
    assert graphs.page_rank(edges_df).isEmpty()


def test_page_rank_with_salted_hub_dangling_nodes_and_cycle(spark):
    rng = random.Random(2)
    weights = {
        (rng.randrange(40), rng.randrange(60)): rng.randint(1, 5) for _ in range(150)
    }
    weights |= {(0, node): 1 for node in range(1, 60)} | {
        (1, 70): 1,
        (70, 71): 1,
        (71, 70): 1,
    }
    edges_df = make_df_from_tuples(
        spark,
        "source int, target int, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = dict(values(graphs.page_rank(edges_df, rows_per_task=20), "node", "score"))
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_nearest_origin_has_no_hop_limit_and_breaks_ties_by_id(spark):
    edges_df = make_df_from_tuples(
        spark, "source int, target int", [(node + 1, node) for node in range(12)]
    )
    origins_df = make_df_from_tuples(
        spark,
        "search string, node int",
        [("far", 0), ("tie", 4), ("tie", 8), ("alone", 99)],
    )
    expected = [("alone", 99, 0, 99)] + [("far", node, node, 0) for node in range(13)]
    expected += [
        ("tie", node, *min((abs(node - origin), origin) for origin in (4, 8)))
        for node in range(13)
    ]
    assert (
        values(graphs.find_nearest_origin(edges_df, origins_df, ["search"])) == expected
    )


def random_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate coordinates near the pole, across the antimeridian, in a dense cluster and over a sparse region."""
    samplers = [
        lambda: (rng.uniform(87, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-3, 3), (rng.uniform(177, 183) + 180) % 360 - 180),
        lambda: (rng.gauss(40, 0.05), rng.gauss(10, 0.05)),
        lambda: (rng.uniform(20, 60), rng.uniform(-40, 60)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.mark.parametrize("sites_per_cell", [1_000, 40])
def test_nearest_site_by_distance(spark, sites_per_cell):
    rng = random.Random(3)
    points = [(i, *position) for i, position in enumerate(random_positions(rng, 300))]
    positions = random_positions(rng, 400)
    sites = [(i, *position) for i, position in enumerate(positions + positions[:50])]
    result_df = find_nearest_site(
        make_df_from_tuples(
            spark, "point int, latitude double, longitude double", points
        ),
        ["point"],
        make_df_from_tuples(
            spark, "name int, latitude double, longitude double", sites
        ),
        reach_km=300,
        sites_per_cell=sites_per_cell,
    )
    nearest = [
        min((brute_force.distance_km(*point[1:], *site[1:]), site[0]) for site in sites)
        for point in points
    ]
    expected = [
        (pytest.approx(km), name) if km <= 300 else (None, None) for km, name in nearest
    ]
    assert [
        row[1:] for row in values(result_df, "point", "distance_km", "site.name")
    ] == expected
    assert (None, None) in expected


def test_nearest_site_in_dense_cells_with_coordinates_as_key(spark):
    rng = random.Random(6)
    position_schema = "latitude double, longitude double"
    points = sorted((rng.gauss(40, 0.5), rng.gauss(10, 0.5)) for _ in range(30))
    sites = [(i, rng.gauss(40, 0.5), rng.gauss(10, 0.5)) for i in range(300)]
    points_df = make_df_from_tuples(spark, position_schema, points)
    sites_df = make_df_from_tuples(spark, f"name int, {position_schema}", sites)
    result_df = find_nearest_site(points_df, ["latitude", "longitude"], sites_df, 300)
    nearest = [
        min((brute_force.distance_km(*point, *site[1:]), site[0]) for site in sites)
        for point in points
    ]
    matches_df = result_df.select(
        "latitude", "longitude", col("site.name").alias("match")
    )
    assert values(matches_df) == [
        (*point, name) for point, (_, name) in zip(points, nearest)
    ]


def test_nearest_site_with_metre_scale_cluster_and_isolated_sites(spark):
    rng = random.Random(5)

    def make_locations(stddev: float, count: int) -> list[tuple]:
        clustered = [
            (rng.gauss(40, stddev), rng.gauss(10, stddev)) for _ in range(count)
        ]
        isolated = [(rng.uniform(39, 41), rng.uniform(9, 11)) for _ in range(10)]
        return [(i, *position) for i, position in enumerate(clustered + isolated)]

    points = make_locations(3e-5, 40)
    sites = make_locations(1e-5, 200)
    schema = "name int, latitude double, longitude double"
    result_df = find_nearest_site(
        make_df_from_tuples(spark, schema, points),
        ["name"],
        make_df_from_tuples(spark, schema, sites),
        300,
        sites_per_cell=8,
    )
    nearest = [
        min((brute_force.distance_km(*point[1:], *site[1:]), site[0]) for site in sites)
        for point in points
    ]
    matches_df = result_df.select("name", col("site.name").alias("match"))
    assert values(matches_df) == [(i, name) for i, (_, name) in enumerate(nearest)]


@pytest.mark.parametrize("sites_per_cell", [1_000, 8])
def test_nearest_site_by_time(spark, sites_per_cell):
    rng = random.Random(4)

    def make_timestamped_locations(count: int) -> list[tuple]:
        positions = enumerate(random_positions(rng, count))
        return [
            (i, *position, timestamp_at(rng.randrange(120) / 12))
            for i, position in positions
        ]

    points, sites = make_timestamped_locations(300), make_timestamped_locations(500)
    points.append((300, -50.0, 0.0, timestamp_at(0)))
    sites.append((500, -50.0, 0.0, timestamp_at(1)))
    # Force a tie-break by name: every site in this cluster is 30 minutes before or after the points.
    points += [
        (400 + n, rng.uniform(-22, -19), rng.uniform(59, 62), timestamp_at(5))
        for n in range(60)
    ]
    sites += [
        (
            600 + n,
            rng.uniform(-21, -20),
            rng.uniform(60, 61),
            timestamp_at(rng.choice([4.5, 5.5])),
        )
        for n in range(99)
    ]
    schema = "name int, latitude double, longitude double, at timestamp"
    hour = timedelta(hours=1)
    points_df = make_df_from_tuples(spark, schema, points)
    sites_df = make_df_from_tuples(spark, schema, sites)
    result_df = find_nearest_site(
        points_df,
        ["name"],
        sites_df,
        reach_km=100,
        window=hour,
        sites_per_cell=sites_per_cell,
    )

    def find_expected_site(point: tuple) -> int | None:
        nearby_sites = [
            site
            for site in sites
            if brute_force.distance_km(*point[1:3], *site[1:3]) <= 100
        ]
        time_gaps = [
            (abs(site[3] - point[3]), site[0])
            for site in nearby_sites
            if abs(site[3] - point[3]) <= hour
        ]
        return min(time_gaps)[1] if time_gaps else None

    matches_df = result_df.select("name", col("site.name").alias("match"))
    assert values(matches_df) == [
        (point[0], find_expected_site(point)) for point in points
    ]


def test_ridge_regression_per_group(spark):
    rng = np.random.default_rng(5)
    samples = {
        "many": rng.normal(size=(50, 4)),
        "fewer rows than features": rng.normal(size=(2, 4)),
    }
    rows = [
        (group, *map(float, row)) for group, sample in samples.items() for row in sample
    ]
    incomplete_row = ("many", 9.0, None, 9.0, 9.0)
    df = make_df_from_tuples(
        spark,
        "group string, a double, b double, c double, y double",
        [*rows, incomplete_row],
    )
    for group, weights, std_errors in values(
        fit_ridge(df, ["group"], ["a", "b", "c"], "y", penalty=0.5)
    ):
        features = samples[group][:, :3]
        target = samples[group][:, 3]
        assert weights == pytest.approx(
            np.linalg.solve(
                features.T @ features + 0.5 * np.eye(3), features.T @ target
            )
        )
        variance = ((target - features @ weights) ** 2).sum() / max(len(target) - 3, 1)
        expected = np.sqrt(
            variance * np.linalg.inv(features.T @ features + 0.5 * np.eye(3)).diagonal()
        )
        assert std_errors == (
            pytest.approx(expected) if group == "many" else [None] * 3
        )
    assert values(
        fit_ridge(df.filter("a > 99"), [], ["a", "b"], "y", penalty=0.5), "weights"
    ) == [[0.0, 0.0]]


def test_salted_join_splits_each_of_many_hot_keys(spark, configure):
    configure(SHUFFLE_JOINS_ONLY)
    df = spark.range(60_000).withColumn("key", col("id") % 1_500)
    joined_df = SaltedRows(df, ["key"], "id", rows_per_task=2).join(
        spark.range(1_500).toDF("key")
    )
    tasks_df = joined_df.withColumn("task", spark_partition_id())
    tasks_df = tasks_df.groupBy("key").agg(count_distinct("task").alias("tasks"))
    assert joined_df.count() == 60_000 and min(values(tasks_df, "tasks")) > 1


def test_iterative_graph_operators_keep_only_final_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tremorline.storage.workspace.shared_folder", lambda _: str(tmp_path)
    )
    chain_df = spark.range(40).select(
        col("id").alias("node"), nullif(col("id") - 1, lit(-1)).alias("parent")
    )
    assert values(graphs.find_tree_roots(chain_df), "root") == [0] * 40
    assert (
        len(
            set(
                values(
                    graphs.connected_components(chain_df.toDF("source", "target")),
                    "component",
                )
            )
        )
        == 1
    )
    assert len(list(tmp_path.iterdir())) == 2
