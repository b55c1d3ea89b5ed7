"""Graph jobs against direct Python computations on small inputs."""

from __future__ import annotations

import os
from collections import defaultdict, deque

from marquee.operators import graph
from marquee.operators.graph import breadth_first_hops, component_sizes, connected_components, link_components
from marquee.plans import network, staging


def python_components(pairs):
    by_group = defaultdict(set)
    for n, g in pairs:
        by_group[g].add(n)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in by_group.values():
        members = sorted(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in groups.values() for n in ms}


def python_hops(pairs, source):
    by_node, by_group = defaultdict(set), defaultdict(set)
    for n, g in pairs:
        by_node[n].add(g)
        by_group[g].add(n)
    dist, q = {source: 0}, deque([source])
    while q:
        x = q.popleft()
        for g in by_node[x]:
            for y in by_group[g]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
    return dist


def test_components_small(spark):
    pairs = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 4), ("f", 4), ("a", 5)]
    df = spark.createDataFrame(pairs, "node string, group int")
    got = {r.node: (r.component, r.component_size) for r in component_sizes(connected_components(df)).collect()}
    assert got == python_components(pairs)


def test_bfs_small(spark):
    pairs = [("s", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 3), ("z", 9)]
    df = spark.createDataFrame(pairs, "node string, group int")
    got = {r.node: r.hops for r in breadth_first_hops(df, "s").collect()}
    assert got == python_hops(pairs, "s")


def _tokens(s):
    return [t.strip(" ") for t in s.split("|") if t.strip(" ")] if s else []


def test_network_jobs_match_python(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    cleaned = staging.stg_movies_cleaned(raw)
    films = cleaned.select("movie_title", "release_year", "director_raw", "actors_raw").collect()
    actor_pairs = [(a, (f.movie_title, f.release_year)) for f in films for a in _tokens(f.actors_raw)]
    got = {r.actor_name: (r.component, r.component_size)
           for r in network.actor_collaboration_components(cleaned).collect()}
    assert got == python_components(actor_pairs)

    people = [(p, (f.movie_title, f.release_year)) for f in films
              for p in _tokens(f.director_raw) + _tokens(f.actors_raw)]
    counts = defaultdict(set)
    for f in films:
        for d in _tokens(f.director_raw):
            counts[d].add((f.movie_title, f.release_year))
    source = sorted(counts, key=lambda d: (-len(counts[d]), d))[0]
    got = {r.person_name: r.hops for r in network.person_separation(cleaned).collect()}
    assert got == python_hops(people, source)


def test_bfs_exchanges_names_once_and_reads_no_group_again(spark, monkeypatch):
    stored = []

    def keep(df, cut=graph.cut_lineage):
        stored.append(cut(df))
        return stored[-1]
    monkeypatch.setattr(graph, "cut_lineage", keep)
    members = spark.createDataFrame([(f"p{i + k}", i) for i in range(5) for k in (0, 1)] + [("p9", 9), ("p0", 0)], "node string, group long")
    assert dict(breadth_first_hops(members, "p0").collect()) == {f"p{i}": i for i in range(6)}
    assert sum("string" in dict(df.dtypes).values() for df in stored) == 1
    read = [df.count() for df in stored if "reached" in df.columns]
    assert read == sorted(read, reverse=True) and read[-1] <= 2


def test_size_estimates_do_not_multiply_from_step_to_step(spark):
    found = link_components(spark.createDataFrame([(n, n + 1) for n in range(40)], "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(n, 0) for n in range(1, 41)}
    estimate = found._jdf.queryExecution().optimizedPlan().stats().simpleString()
    assert len(estimate) < 100 and "E+" not in estimate
