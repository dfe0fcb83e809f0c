"""Graph algorithms as DataFrame joins and aggregations.

Edges are rows ``(src, dst)``; iterative algorithms checkpoint every round in
the session's checkpoint folder so plans stay small and a lost executor only
recomputes one round.  Loops run on the Spark driver but only ever collect scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import cut_lineage, release_shuffles

# Rounds over small tables spend their time on starting tasks, so tables get tasks by their rows.
ROWS_PER_TASK = 200_000


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs as both directions ``(a, b)``, without self-loops."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every vertex tells its larger neighbours the smallest vertex it knows."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("_least"))
    return both.join(least, "u").filter(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.least("u", "_least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every vertex tells its smaller neighbours, and itself, the smallest one."""
    least = links.groupBy("u").agg(F.min("v").alias("_least"))
    told = links.join(least, "u").filter(F.col("v") > F.col("_least")).select(
        F.col("v").alias("u"), F.col("_least").alias("v"))
    return told.unionByName(least.withColumnRenamed("_least", "v")).distinct()


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    Alternates large-star and small-star rounds, which turn every component
    into a star around its smallest vertex.  Both keep the number of links
    near that of the input, and long paths shrink geometrically, so a path of
    hundreds of vertices takes about ten rounds.  Vertices are ``vertices``
    plus every edge endpoint; null endpoints link nothing.
    ``vertices(id)``, ``edges(src, dst)``; returns ``(id, component)``.
    """
    links = cut_lineage(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    ids = vertices.select("id").union(edges.select("src")).union(edges.select("dst")).filter(
        F.col("id").isNotNull()).distinct()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = cut_lineage(_small_star(_large_star(links)))
        release_shuffles(links.sparkSession)
    return ids.join(links.select(F.col("u").alias("id"), F.col("v").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def pagerank(links: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank over distinct directed links ``(src, dst)``; dangling vertices
    spread their rank evenly.  Returns ``(id, rank)``; ranks sum to 1."""
    links = links.select("src", "dst").distinct()
    vertices = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    outdeg = cut_lineage(links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_out")))
    vertices = cut_lineage(vertices.join(outdeg, "id", "left").select("id", F.col("_out").isNull().alias("_ends")))
    n = vertices.count()
    weighted = cut_lineage(links.join(outdeg.withColumnRenamed("id", "src"), "src")
                           .select("src", "dst", (1.0 / F.col("_out")).alias("_w")))
    ranks = cut_lineage(vertices.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(iterations):
        dangling = ranks.filter("_ends").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
        ranks = vertices.join(contrib, "id", "left").select(
            "id", "_ends", (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                                               + F.lit(dangling / n))).alias("rank"))
        ranks = cut_lineage(ranks)
    return ranks.drop("_ends")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Edges are oriented from lower to higher (degree, id), so every vertex has
    at most about sqrt(2m) out-neighbours and each triangle is found once as
    u -> v -> w with u -> w.  Returns ``(id, triangles)`` for vertices with an
    edge (0 when in none).
    """
    und = undirected(edges)
    deg = und.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    ranked = (und.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a")
              .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b"))
    out = ranked.filter(F.struct("da", "a") < F.struct("db", "b")).select(F.col("a").alias("u"), F.col("b").alias("v"))
    out = cut_lineage(out)
    paths = out.join(out.select(F.col("u").alias("v"), F.col("v").alias("w")), "v")
    tri = paths.join(out.select("u", F.col("v").alias("w")), ["u", "w"], "left_semi")
    per = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return deg.select("id").join(per, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def bfs_hops(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Least hop count from each source to every vertex within ``max_hops``
    over undirected edges.  ``sources(source)``; returns ``(source, target, hops)``."""
    nb = cut_lineage(undirected(edges))
    visited = sources.select("source", F.col("source").alias("target"), F.lit(0).alias("hops"))
    frontier = visited
    for hop in range(1, max_hops + 1):
        nxt = (frontier.join(nb.withColumnRenamed("a", "target"), "target")
               .select("source", F.col("b").alias("target")).distinct()
               .join(visited.select("source", "target"), ["source", "target"], "left_anti")
               .withColumn("hops", F.lit(hop)))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt
    return visited.filter(F.col("hops") > 0)


def spread(edges: DataFrame, seeds: DataFrame, rounds: int, decay: float) -> DataFrame:
    """Accumulated value passed along weighted edges ``(to, frm, w)`` for a
    number of rounds: v_r(x) = sum over edges x <- y of v_{r-1}(y) * w * decay.
    ``seeds(id, value)``; returns ``(id, influence)``."""
    cur = seeds.select("id", F.col("value"))
    total = cur
    for _ in range(rounds):
        cur = (edges.join(cur.withColumnRenamed("id", "frm"), "frm")
               .groupBy(F.col("to").alias("id")).agg(F.sum(F.col("value") * F.col("w") * decay).alias("value")))
        cur = cut_lineage(cur)
        total = cut_lineage(total.unionByName(cur).groupBy("id").agg(F.sum("value").alias("value")))
    return total.withColumnRenamed("value", "influence")


def louvain_level(vertices: DataFrame, edges: DataFrame, rounds: int | None = None) -> DataFrame:
    """One level of modularity optimisation (the local-moving phase of the
    Louvain method) over weighted undirected edges ``(a, b, w)`` given in both
    directions; a link from a vertex to itself counts once, with its full weight.

    Each round, a vertex may move to the neighbouring community with the best
    positive modularity gain  k_i,in(C) - k_i * tot(C) / 2m.  So that two
    neighbours don't swap forever, a new half of the vertices may move in each round.
    It ends when no vertex wants to move, when four rounds in a row brought no better
    partition, or after ``rounds``.  Returns the best partition seen, ``(id, community)``.
    """
    k = edges.groupBy(F.col("a").alias("id")).agg(F.sum("w").alias("k"), F.sum(
        F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0.0)).alias("own"))
    links, two_m = edges.agg(F.count(F.lit(1)), F.sum("w")).first()
    two_m, width = two_m or 1.0, 1 + links // ROWS_PER_TASK
    comm = best = cut_lineage(vertices.select("id").join(k, "id", "left").select(
        "id", F.coalesce("k", F.lit(0.0)).alias("k"), F.coalesce("own", F.lit(0.0)).alias("own"), F.col("id").alias("community")).coalesce(width))
    highest, idle, done = float("-inf"), 0, 0
    while True:
        tot = comm.groupBy("community").agg(F.sum("k").alias("tot"))
        links = (edges.filter(F.col("a") != F.col("b")).join(comm.select(F.col("id").alias("b"), F.col("community").alias("c")), "b")
                 .groupBy(F.col("a").alias("id"), "c").agg(F.sum("w").alias("k_in")))
        here = F.col("c") == F.col("community")
        offers = links.join(comm, "id").join(tot.withColumnRenamed("community", "c"), "c").groupBy("id").agg(
            F.max(F.when(~here, F.struct((F.col("k_in") - F.col("k") * F.col("tot") / two_m).alias("gain"),
                                         F.negative("c").alias("neg_c")))).alias("best"),
            F.sum(F.when(here, F.col("k_in")).otherwise(0.0)).alias("k_in"))
        stay = F.coalesce("k_in", F.lit(0.0)) - F.col("k") * (F.col("tot") - F.col("k")) / two_m
        state = cut_lineage(comm.join(tot, "community").join(offers, "id", "left").select(
            "id", "k", "own", "community", (F.coalesce("k_in", F.lit(0.0)) + F.col("own")).alias("inside"),
            F.when(F.col("best.gain") > stay + 1e-12, -F.col("best.neg_c")).alias("better")).coalesce(width))
        wishes, inside = state.agg(F.count("better"), F.sum("inside")).first()
        squares = tot.agg(F.sum(F.col("tot") * F.col("tot"))).first()[0]
        reached = (inside or 0.0) / two_m - (squares or 0.0) / (two_m * two_m)
        if reached > highest + 1e-9:
            highest, best, idle = reached, state, 0
        else:
            idle += 1
        if not wishes or idle == 4 or done == rounds:
            return best.select("id", "community")
        done += 1
        moves = F.col("better").isNotNull() & (F.pmod(F.xxhash64("id", F.lit(done)), F.lit(2)) == 0)
        comm = state.select("id", "k", "own", F.when(moves, F.col("better")).otherwise(F.col("community")).alias("community"))


def communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Communities of high modularity on several levels (the Louvain method).

    The communities of one level become the vertices of the next, with the
    weights between and inside them added up, until no two of them are better off
    together.  Every level starts from the partition before it and never returns a worse
    one.  ``vertices(id)``, ``edges(a, b, w)`` in both directions; returns
    ``(id, community)``, each community named after its smallest member."""
    found = nodes = None
    edges = cut_lineage(edges)
    edges = edges.coalesce(1 + edges.count() // ROWS_PER_TASK)
    while True:
        level = louvain_level(vertices if nodes is None else nodes, edges)
        before = found.select("community").distinct().count() if found is not None else -1
        names = level.withColumnRenamed("id", "_node").withColumnRenamed("community", "_up")
        found = level if found is None else cut_lineage(
            found.join(names, F.col("community") == F.col("_node")).select("id", F.col("_up").alias("community")))
        nodes = level.select(F.col("community").alias("id")).distinct()
        if nodes.count() == before:
            break
        ends = [names.select(F.col("_node").alias(end), F.col("_up").alias(f"_{end}")) for end in "ab"]
        edges = cut_lineage(edges.join(ends[0], "a").join(ends[1], "b").groupBy(
            F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("w").alias("w")))
        edges = edges.coalesce(1 + edges.count() // ROWS_PER_TASK)
    least = found.groupBy("community").agg(F.min("id").alias("_least"))
    return found.join(least, "community").select("id", F.col("_least").alias("community"))


def modularity(assign: DataFrame, edges: DataFrame) -> float:
    """Modularity of a partition ``(id, community)`` of weighted edges ``(a, b, w)`` (both directions)."""
    two_m = edges.agg(F.sum("w")).first()[0] or 1.0
    e = (edges.join(assign.select(F.col("id").alias("a"), F.col("community").alias("ca")), "a")
         .join(assign.select(F.col("id").alias("b"), F.col("community").alias("cb")), "b"))
    inside = e.filter(F.col("ca") == F.col("cb")).agg(F.sum("w")).first()[0] or 0.0
    k = edges.groupBy(F.col("a").alias("id")).agg(F.sum("w").alias("k")).join(assign, "id")
    tot = k.groupBy("community").agg(F.sum("k").alias("t")).agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0.0
    return inside / two_m - tot / (two_m * two_m)


def simple_cycles(edges: DataFrame, min_len: int, max_len: int) -> DataFrame:
    """Simple directed cycles of ``min_len`` to ``max_len`` vertices over
    ``(src, dst)``, each listed once, starting at its smallest vertex.

    Paths grow one join per hop and only through vertices larger than their
    start, which lists each cycle exactly once.  Returns ``(path array)``.
    """
    e = edges.select("src", "dst")
    paths = e.filter(F.col("dst") > F.col("src")).select(F.array("src", "dst").alias("path"),
                                                        F.col("src").alias("start"), F.col("dst").alias("last"))
    found = None
    for length in range(2, max_len + 1):
        step = paths.join(e.withColumnRenamed("src", "last"), "last")
        if length >= min_len:
            closed = step.filter(F.col("dst") == F.col("start")).select("path")
            found = closed if found is None else found.unionByName(closed)
        if length == max_len:
            break
        paths = step.filter((F.col("dst") > F.col("start")) & ~F.array_contains("path", F.col("dst"))).select(
            F.concat("path", F.array("dst")).alias("path"), "start", F.col("dst").alias("last"))
        paths = cut_lineage(paths)
    return found


def rank_neighbors(pairs: DataFrame, key: str, other: str, score: str, n: int) -> DataFrame:
    """Top ``n`` ``other`` per ``key`` by ``score`` descending, ties by ``other``."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(other).asc())
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .withColumn("rank", F.col("rank").cast("int"))


def entity_profile(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Neighbours of each vertex in ``ids(id)`` by edge type and direction:
    ``edges(src, dst, type)``; returns ``(id, type, direction, neighbours)``."""
    out = edges.select(F.col("src").alias("id"), "type", F.lit("out").alias("direction"), F.col("dst").alias("n"))
    inc = edges.select(F.col("dst").alias("id"), "type", F.lit("in").alias("direction"), F.col("src").alias("n"))
    both = out.unionByName(inc).join(ids.select("id").distinct(), "id", "left_semi")
    return both.groupBy("id", "type", "direction").agg(F.sort_array(F.collect_set("n")).alias("neighbours"))


def typed_paths(edges: DataFrame, edge_types: list[str]) -> DataFrame:
    """Paths that follow a fixed chain of edge types, one join per hop.
    Returns ``(path array)`` of vertex ids."""
    first = edges.filter(F.col("type") == edge_types[0]).select(F.array("src", "dst").alias("path"),
                                                                 F.col("dst").alias("last"))
    for t in edge_types[1:]:
        step = edges.filter(F.col("type") == t).select(F.col("src").alias("last"), "dst")
        first = first.join(step, "last").select(F.concat("path", F.array("dst")).alias("path"),
                                                F.col("dst").alias("last"))
    return first.select("path")


def nearest_paths(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Shortest way from any source to every vertex within ``max_hops`` undirected links.

    All sources spread at once, and a vertex keeps one way only: of those with
    the fewest links, the first when compared vertex by vertex.  The first way
    to a vertex extends the first way to the vertex before it, so no other has
    to be carried along.  ``edges(src, dst)``, ``sources(id)``; returns ``(id,
    distance, path)``, where a path runs from the source to the vertex."""
    links = cut_lineage(undirected(edges))
    seen = last = cut_lineage(sources.select("id").distinct().select(
        "id", F.lit(0).alias("distance"), F.array("id").alias("path")))
    for hop in range(1, max_hops + 1):
        reached = last.join(links, F.col("id") == F.col("a")).select(F.col("b").alias("id"), "path").join(
            seen.select("id"), "id", "left_anti").groupBy("id").agg(F.min("path").alias("path"))
        last = cut_lineage(reached.select("id", F.lit(hop).alias("distance"), F.concat("path", F.array("id")).alias("path")))
        if last.isEmpty():
            break
        seen = seen.unionByName(last)
    return seen
