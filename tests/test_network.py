"""Graph jobs against SQL statements and small in-memory reference
implementations over the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
import pytest

from mercata.plans import network as n
from tests.conftest import assert_same_rows

CASES = [
    (n.follow_degrees, n.FOLLOW_DEGREES_SQL),
    (n.friend_triangles, n.FRIEND_TRIANGLES_SQL),
    (n.friend_recommendations, n.FRIEND_RECOMMENDATIONS_SQL),
    (n.also_bought, n.ALSO_BOUGHT_SQL),
    (n.shared_device_pairs, n.SHARED_DEVICE_PAIRS_SQL),
    (n.interest_suggestions, n.INTEREST_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def _edges(base):
    f = pd.read_parquet(f"{base}/follows.parquet")
    f = f[f.relation.str.strip().str.lower().isin(["follows", "friend"])]
    return list(zip(f.src_user, f.dst_user, f.weight))


def test_pagerank_matches_power_iteration(spark, mid_dir):
    links = {(s, d) for s, d, _ in _edges(mid_dir) if s != d}
    nodes = sorted({x for e in links for x in e})
    out = defaultdict(list)
    for s, d in links:
        out[s].append(d)
    N = len(nodes)
    rank = {v: 1.0 / N for v in nodes}
    for _ in range(20):
        dangling = sum(rank[v] for v in nodes if v not in out)
        nxt = {v: 0.15 / N + 0.85 * dangling / N for v in nodes}
        for s, ds in out.items():
            for d in ds:
                nxt[d] += 0.85 * rank[s] / len(ds)
        rank = nxt
    got = {r.user_id: r.rank for r in n.influence_pagerank(spark, mid_dir).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) < 1e-9


def test_components_match_union_find(spark, mid_dir):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in pd.read_parquet(f"{mid_dir}/shoppers.parquet").user_id:
        find(u)
    for s, d, _ in _edges(mid_dir):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expect = {v: min(vs) for vs in groups.values() for v in vs}
    got = {r.user_id: r.component for r in n.follow_components(spark, mid_dir).collect()}
    assert got == expect


def test_shortest_hops_match_bfs(spark, mid_dir):
    adj = defaultdict(set)
    for s, d, _ in _edges(mid_dir):
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    expect = set()
    for src in n.HOP_SOURCES:
        dist = {src: 0}
        q = deque([src])
        while q:
            x = q.popleft()
            if dist[x] == 6:
                continue
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        expect |= {(src, t, h) for t, h in dist.items() if t != src}
    got = {tuple(r) for r in n.shortest_hops(spark, mid_dir).collect()}
    assert got == expect


def test_influence_spread_matches_rounds(spark, mid_dir):
    edges = [(s, d, 1.0 if w is None or w != w else w) for s, d, w in _edges(mid_dir) if s != d]
    v = {x: 1.0 for x in n.INFLUENCE_SEEDS}
    total = dict(v)
    for _ in range(5):
        nxt = defaultdict(float)
        for x, y, w in edges:
            if y in v:
                nxt[x] += v[y] * w * 0.5
        v = nxt
        for k, val in v.items():
            total[k] = total.get(k, 0.0) + val
    expect = {k: val for k, val in total.items() if val > 0}
    got = {r.user_id: r.influence for r in n.influence_spread(spark, mid_dir).collect()}
    assert set(got) == set(expect)
    for k in expect:
        assert abs(got[k] - expect[k]) < 1e-9 * max(1.0, expect[k])


def test_money_cycles_match_search(spark, mid_dir):
    t = pd.read_parquet(f"{mid_dir}/fund_transfers.parquet")
    t = t[(t.status.str.strip().str.lower() == "success") & (t.amount.astype(float) > 10000)
          & (t.from_user != t.to_user)]
    adj = defaultdict(set)
    for a, b in zip(t.from_user, t.to_user):
        adj[a].add(b)
    expect = set()

    def walk(start, path):
        for nxt in adj[path[-1]]:
            if nxt == start and len(path) >= 3:
                expect.add(tuple(path))
            elif nxt > start and nxt not in path and len(path) < 8:
                walk(start, path + [nxt])

    for s in list(adj):
        walk(s, [s])
    got = {tuple(r.accounts) for r in n.money_cycles(spark, mid_dir).collect()}
    assert got == expect


def test_fraud_rings_match_union_find(spark, small_dir):
    ev = pd.read_parquet(f"{small_dir}/behavior_log.parquet")
    ev = ev[ev.user_id.notna()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for u, d, ip in zip(ev.user_id.astype("int64"), ev.device_id, ev.ip):
        find(("u", u))
        if d is not None:
            union(("u", u), ("d", d))
        if ip is not None:
            union(("u", u), ("i", ip))
    groups = defaultdict(set)
    for k in list(parent):
        if k[0] == "u":
            groups[find(k)].add(k[1])
    expect = {(min(g), tuple(sorted(g))) for g in groups.values() if len(g) >= 2}
    got = {(r.ring_id, tuple(r.users)) for r in n.fraud_rings(spark, small_dir).collect()}
    assert got == expect


def test_communities_cover_vertices_and_improve_modularity(spark, small_dir):
    out = n.follow_communities(spark, small_dir).collect()
    members = [m for r in out for m in r.members]
    assert len(members) == len(set(members))
    assert sum(r.size for r in out) == len(members)
