"""Compare operators with brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from keyloom.operators import distances, graph, ordering, search, similarity
from keyloom.operators.shaping import conform_to_schema
from keyloom.operators.similarity import find_similar_sets
from keyloom.operators.skew import (
    collect_top_n_per_group,
    lookup_join,
    many_to_many_join,
)
from keyloom.operators.splitting import bounded_components
from keyloom.sources.scratch import materialize_counted, create_literal_df
from tests.support import use_cluster_settings, to_multiset, sorted_rows, settings


@pytest.fixture(autouse=True)
def cluster(spark):
    with use_cluster_settings(spark):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    id_col = F.col("id")
    join_key = (
        F.when(id_col % 3 == 0, 7)
        .when(id_col % 7 == 0, 99)
        .when(id_col % 5 != 0, id_col % 50)
        .cast("int")
    )
    df = spark.range(0, 3000, 1, 4).select(
        join_key.alias("k"), (id_col % 10).alias("v")
    )
    lookup_df = create_literal_df(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (1000, "e")],
        "k bigint, w string",
    )
    assert to_multiset(lookup_join(df, lookup_df, ["k"], how)) == to_multiset(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, payload):
    df = spark.range(0, 60_000, 1, 40).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", f"{payload} AS v"
    )
    joined_df = lookup_join(df, spark.range(60_000).toDF("k"), ["k"])
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000 / 3
    )


def test_many_to_many_join_matches_plain_join(spark):
    left = spark.range(0, 900, 1, 4).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 3 WHEN 2 THEN id END AS k", "id"
    )
    right = spark.range(0, 600, 1, 3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 2 THEN 3 ELSE id END AS k", "id % 5 v"
    )
    assert to_multiset(many_to_many_join(left, right, ["k"])) == to_multiset(
        left.join(right, "k")
    )


def test_many_to_many_join_balances_skew_on_both_sides(spark):
    left, right = (
        spark.range(0, 60_000, 1, 8).selectExpr(
            f"if(id % 2 = 0, {hot_key}, id) AS k", "id"
        )
        for hot_key in (1, 3)
    )
    sizes = [
        row[1]
        for row in many_to_many_join(left, right, ["k"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 6


def test_collect_top_n_per_group_respects_order_and_limit(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr("if(id < 2, NULL, 'hot') AS g", "id")
    assert sorted_rows(
        collect_top_n_per_group(df, ["g"], [F.desc("id")], 3, ids="id")
    ) == [(None, (1, 0)), ("hot", (2999, 2998, 2997))]


def test_positions_are_consecutive_across_partitions(spark):
    numbers = random.Random(1).sample(range(9999), 700)
    result_df = ordering.with_position(
        create_literal_df(spark, [(n,) for n in numbers], "n int"), [F.desc("n")]
    )
    assert sorted_rows(result_df.select("position", "n")) == list(
        enumerate(sorted(numbers, reverse=True))
    )


def test_offsets_accumulate_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabcdefgh"), i, rng.randint(1, 5))
        for i in rng.sample(range(9999), 700)
    ]
    df = create_literal_df(spark, rows, "g string, n int, w int")
    expected_grouped = [
        (
            g,
            n,
            w,
            sum(x for h, m, x in rows if h == g and m < n),
            sum(x for h, _, x in rows if h == g),
        )
        for g, n, w in rows
    ]
    assert sorted_rows(
        ordering.with_offset(df, ["n"], within=["g"], weight="w")
    ) == sorted(expected_grouped)
    expected_global = [
        (n, offset, 700) for offset, n in enumerate(sorted(n for _, n, _ in rows))
    ]
    assert sorted_rows(ordering.with_offset(df.select("n"), ["n"])) == expected_global


def test_as_of_join_matches_across_empty_time_buckets(spark):
    rng = random.Random(3)
    times = [
        rng.randint(-9, 9) * rng.choice([1, 65_536, 10**9]) + rng.randint(-1, 1)
        for _ in range(80)
    ]
    events = [
        (rng.choice("aab"), rng.choice(times), rng.randrange(5)) for _ in range(90)
    ]
    queries = [
        (key, time) for key in "abc" for time in [*times, ordering.MAX_TIMESTAMP]
    ]
    expected = Counter(
        (
            key,
            time,
            max(((t, v) for k, t, v in events if k == key and t <= time), default=None),
            min((t for k, t, _ in events if k == key and t > time), default=None),
        )
        for key, time in set(queries)
    )
    events = create_literal_df(spark, events, "k string, t long, v int")
    queries = create_literal_df(spark, queries, "k string, t long")
    assert to_multiset(ordering.as_of(events, queries, ["k"], "t")) == expected


def test_conform_to_schema_matches_nested_fields_by_name(spark):
    df = spark.sql(
        "SELECT 1 AS extra, array(named_struct('b', 2, 'a', named_struct('x', 3)), NULL) AS items"
    )
    result_df = conform_to_schema(
        df, "missing string, items array<struct<a: struct<y: int, x: bigint>, c: int>>"
    )
    assert to_multiset(result_df) == Counter([(None, (((None, 3), None), None))])


def _make_edges() -> list[tuple[str, str]]:
    """Build a graph with a sorted 1,500-edge chain, a star, and small random components."""
    rng = random.Random(4)
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(1500)]
    star = [("hub", f"s{i}") for i in range(900)]
    random_edges = [
        tuple(f"r{i}" for i in rng.sample(range(600), 2)) for _ in range(330)
    ]
    return chain + star + random_edges


def _bfs_distances(edges, seeds) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = [
            (hops + 1, seed, dst)
            for node, (hops, seed) in frontier.items()
            for dst in neighbours[node]
        ]
        frontier = {
            node: (hops, seed)
            for hops, seed, node in sorted(candidates, reverse=True)
            if node not in visited
        }
        visited = visited | frontier
    return visited


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_connected_components_match_bfs_with_small_partitions(spark, adaptive):
    edges, expected = _make_edges(), {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            component = _bfs_distances(edges, [node])
            expected |= dict.fromkeys(component, (node, len(component)))
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
            "spark.sql.adaptive.enabled": adaptive,
        },
    ):
        result_df = graph.components_with_sizes(
            create_literal_df(spark, edges, "src string, dst string"), piece_size=200
        )
        assert sorted_rows(result_df) == sorted(
            (node, *group) for node, group in expected.items()
        )


def test_nearest_seeds_match_bfs_on_long_chain(spark):
    edges = _make_edges()
    seeds = ["c0100", "c0700", "s5", "s3", "r1", "r2", "alone"]
    # Enable partition coalescing so that piece_size determines how the graph is split into blocks.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        result_df = distances.find_nearest_seeds(
            create_literal_df(spark, edges, "src string, dst string"),
            create_literal_df(spark, [(seed,) for seed in seeds], "node string"),
            piece_size=700,
        )
    assert sorted_rows(result_df) == sorted(
        (node, *nearest) for node, nearest in _bfs_distances(edges, seeds).items()
    )


def test_route_preserves_locality_of_chain_contracted_across_partitions(spark):
    nodes = [f"n{i}" for i in random.Random(9).sample(range(20_000), 20_000)]
    members_df = graph.connected_components(
        create_literal_df(spark, pairwise(nodes), "src string, dst string"),
        with_route=True,
    )
    quartiles = {
        node: position // 5000
        for position, (_, node) in enumerate(
            sorted_rows(members_df.select("route", "node"))
        )
    }
    assert sum(quartiles[a] != quartiles[b] for a, b in pairwise(nodes)) <= 15


def test_iterations_scale_with_blocks_not_hops_on_randomly_ordered_chain(spark):
    nodes = [f"n{i}" for i in random.Random(8).sample(range(4000), 4000)]
    edges_df = create_literal_df(spark, pairwise(nodes), "src string, dst string")
    seeds = [(nodes[0],)]
    coalescing = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    )
    with coalescing, patch.object(
        distances, "_search_blocks", wraps=distances._search_blocks
    ) as search_spy:
        result_df = distances.find_nearest_seeds(
            edges_df, create_literal_df(spark, seeds, "node string"), piece_size=3000
        )
    assert sorted_rows(result_df) == sorted(
        (node, hops, nodes[0]) for hops, node in enumerate(nodes)
    )
    assert search_spy.call_count <= 6


@pytest.mark.parametrize("piece_size", [100, 2], ids=["within a task", "across tasks"])
def test_oversized_components_split_at_weakest_edges(spark, piece_size):
    edges = [("a", "b", 9), ("b", "c", 9), ("c", "d", 1), ("d", "e", 9), ("x", "y", 1)]
    edges += [("hub", f"s{i}", 5) for i in range(5)]
    result_df = bounded_components(
        create_literal_df(spark, edges, "src string, dst string, strength long"),
        3,
        piece_size,
    )
    assert sorted_rows(result_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 2),
        ("e", "d", 2),
        ("x", "x", 2),
        ("y", "x", 2),
    ]


@pytest.mark.parametrize("seed", range(2))
def test_bounded_components_do_not_depend_on_partition_size(spark, seed):
    rng = random.Random(seed)
    edges = [("a", "b", 9), ("b", "c", 1), ("c", "d", 2)]
    edges += [
        (
            f"{subgraph}-{rng.randrange(14)}",
            f"{subgraph}-{rng.randrange(14)}",
            rng.randrange(6),
        )
        for subgraph in range(30)
        for _ in range(14)
    ]
    edges_df = create_literal_df(spark, edges, "src string, dst string, strength long")
    fast_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with settings(spark, fast_conf):
        single_task, distributed = (
            sorted_rows(bounded_components(edges_df, 2 + 3 * seed, size))
            for size in (100, 2 + 3 * seed)
        )
    assert single_task == distributed and len(single_task) > 50


def test_distance_iterations_materialize_only_block_boundary_nodes(spark):
    nodes = [f"n{i:04d}" for i in range(1500)]
    edges_df = create_literal_df(spark, pairwise(nodes), "src string, dst string")
    seeds = [(nodes[0],)]
    row_counts = []

    def record_row_count(*args):
        materialized_df, count = materialize_counted(*args)
        row_counts.append(count)
        return materialized_df, count

    coalescing = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    )
    with coalescing, patch.object(distances, "materialize_counted", record_row_count):
        assert (
            distances.find_nearest_seeds(
                edges_df,
                create_literal_df(spark, seeds, "node string"),
                piece_size=1200,
            ).count()
            == 1500
        )
    assert len(row_counts) > 3 and max(row_counts) < 30


def _words(rng: random.Random, count: int) -> set[str]:
    lengths = [1, 2, 3, 4, 7, 8, 9, 17, 40]
    return {
        "".join(rng.choices("ab😀é", [5, 5, 1, 1], k=rng.choice(lengths)))
        for _ in range(count)
    }


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_join_within_one_edit_matches_brute_force(spark):
    rng = random.Random(5)
    texts = _words(rng, 250)
    terms = _words(rng, 50)
    for word in sorted(texts):
        pos = rng.randint(0, len(word))
        terms.add(
            word[:pos]
            + rng.choice(["", "a", "😀", "ab"])
            + word[pos + rng.randint(0, 2) :]
            or "a"
        )
    candidates = [
        (a, b, _edit_distance(a, b))
        for a in terms
        for b in texts
        if abs(len(a) - len(b)) < 2
    ]
    result_df = search.join_within_one_edit(
        create_literal_df(spark, [(term,) for term in terms], "term string"),
        create_literal_df(spark, [(text,) for text in texts], "text string"),
    )
    assert sorted_rows(result_df.select("term", "text", "distance")) == sorted(
        pair for pair in candidates if pair[2] <= 1
    )


def test_join_on_prefix_matches_brute_force(spark):
    rng = random.Random(6)
    values = _words(rng, 300) | {"", "a" * 5000}
    prefixes = {
        word[: rng.randint(1, len(word))] for word in sorted(values) if word
    } | _words(rng, 30)
    result_df = search.join_on_prefix(
        create_literal_df(
            spark,
            [("qq", value) for value in values],
            "attriname string, attrivalue string",
        ),
        create_literal_df(
            spark,
            [("qq", prefix) for prefix in prefixes] + [("wx", "a")],
            "attriname string, prefix string",
        ),
    )
    expected = [
        (value, prefix)
        for value in values
        for prefix in prefixes
        if value.startswith(prefix)
    ]
    assert sorted_rows(result_df.select("attrivalue", "prefix")) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similarity_join_is_exact(spark, threshold):
    rng = random.Random(7)
    sets = {
        f"k{i}": {int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 14))}
        for i in range(200)
    }
    sets |= {
        "huge": set(range(400)),
        "large": set(range(120)),
        "three": {5, 6, 7},
        "ten": set(range(5, 15)),
    }
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(key for key in sets if len(sets[key]) >= 3), 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    members_df = create_literal_df(
        spark,
        [(key, member) for key in sets for member in sets[key]],
        "key string, member long",
    )
    assert (
        sorted_rows(find_similar_sets(members_df, threshold, 3).drop("similarity"))
        == expected
    )


def test_sets_sharing_one_frequent_member_are_not_candidate_pairs(spark):
    grid = [(f"k{i}", (i // 50, 100 + i % 50, 1000 + i)) for i in range(2500)]
    members_df = create_literal_df(
        spark,
        [(key, member) for key, members in grid for member in members],
        "key string, member long",
    )
    assert similarity._generate_candidate_pairs(
        similarity._shared_members(members_df, 3), 0.3, 3
    ).isEmpty()
