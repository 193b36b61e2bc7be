"""Graph jobs against brute-force computations on small inputs."""

import numpy as np

from conftest import data_dir
from reelframe.operators.graph import connected_components
from reelframe.plans import graphs
from reelframe.sources.tables import read_table


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_of_a_small_graph(spark):
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("z", "y"), ("q", "q")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x", "q": "q"}


def test_node_between_two_stars_gets_one_label(spark):
    # After one round node 5 points at both 1 and 2; the rounds must go on
    # until the whole component hangs off 1.
    edges = [("9", "5"), ("9", "1"), ("6", "5"), ("6", "2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = connected_components(df).collect()
    assert sorted((r.node, r.component) for r in got) == [
        ("1", "1"), ("2", "1"), ("5", "1"), ("6", "1"), ("9", "1")]


def test_random_graphs_match_union_find(spark):
    import random
    rnd = random.Random(11)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(45)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find_components(edges)


def test_user_movie_components_match_union_find(spark):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    result = graphs.user_movie_components(ratings).collect()
    likes = graphs.liked_edges(ratings).collect()
    comps = union_find_components([("0" + r.user_id, "1" + r.movie_id) for r in likes])
    expected = {node[1:]: root[1:] for node, root in comps.items() if node.startswith("0")}
    assert {r.user_id: r.component for r in result} == expected
    sizes = {}
    for label in expected.values():
        sizes[label] = sizes.get(label, 0) + 1
    assert all(r.component_size == sizes[r.component] for r in result)


def test_components_split_a_graph_with_several_parts(spark):
    # Made-up ratings forming two separate user-movie groups and a loner.
    rows = [("u1", "m1", 5), ("u2", "m1", 4), ("u2", "m2", 4), ("u3", "m2", 5),
            ("u4", "m9", 4), ("u5", "m9", 5), ("u6", "m7", 2)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int")
    got = {r.user_id: (r.component, r.component_size)
           for r in graphs.user_movie_components(df).collect()}
    assert got == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3),
                   "u4": ("u4", 2), "u5": ("u4", 2)}


def exact_pagerank(likes):
    users = {}
    for r in likes:
        users.setdefault(r.user_id, set()).add(r.movie_id)
    movies = sorted({m for s in users.values() if len(s) >= 2 for m in s})
    index = {m: i for i, m in enumerate(movies)}
    n = len(movies)
    w = np.zeros((n, n))
    for s in users.values():
        ids = [index[m] for m in s if m in index]
        for a in ids:
            for b in ids:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    transition = (w / out[:, None]).T
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * transition @ r
    return dict(zip(movies, r))


def test_pagerank_matches_dense_power_iteration(spark):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    got = {r.movie_id: r.pagerank for r in graphs.movie_pagerank(ratings).collect()}
    expected = exact_pagerank(graphs.liked_edges(ratings).collect())
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[m] - expected[m]) <= 1e-4 * expected[m] for m in expected)


def test_pagerank_of_a_hand_built_graph(spark):
    # Made-up likes: u1 likes a, b, c; u2 likes c, d; u3 likes a alone; a
    # 2-star rating is not a like.
    rows = [("u1", "a", 5), ("u1", "b", 4), ("u1", "c", 4), ("u2", "c", 5), ("u2", "d", 5),
            ("u3", "a", 5), ("u3", "d", 2)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int")
    got = {r.movie_id: r.pagerank for r in graphs.movie_pagerank(df).collect()}
    expected = exact_pagerank(graphs.liked_edges(df).collect())
    assert set(got) == {"a", "b", "c", "d"}
    assert all(abs(got[m] - expected[m]) <= 1e-4 * expected[m] for m in expected)
    assert max(got, key=got.get) == "c"
