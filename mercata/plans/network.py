"""Graph analytics over the follow graph, purchases, shared devices and money
transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import norm
from mercata.operators import graph as g
from mercata.operators.timeline import MICROS, with_halo
from mercata.plans.common import sold_orders
from mercata.session import cut_lineage
from mercata.sources.tables import Tables

# Seed and source accounts of the influence and hop queries.
INFLUENCE_SEEDS = (100000000, 100000001, 100000002, 100000003, 100000004)
HOP_SOURCES = (100000000, 100000001, 100000002)
WAYS_PER_TASK = 1_000_000


def follow_edges(follows: DataFrame) -> DataFrame:
    """Follow and friend rows as directed edges ``(src, dst, w)``; repeats kept."""
    return follows.filter(norm("relation").isin("follows", "friend")).select(
        F.col("src_user").alias("src"), F.col("dst_user").alias("dst"), F.col("weight").alias("w"))


def friendships(follows: DataFrame) -> DataFrame:
    """Undirected friend pairs ``(a, b)``, both directions, a != b."""
    f = follows.filter(norm("relation") == "friend").select(F.col("src_user").alias("src"),
                                                            F.col("dst_user").alias("dst"))
    return g.undirected(f)


def follow_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In- and out-degree of every user, parallel edges and self-loops counted."""
    t = Tables(spark, base_dir)
    e = follow_edges(t.follows)
    ends = e.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("x"))
    deg = ends.groupBy(F.col("x.id").alias("user_id")).agg(F.sum("x.i").alias("in_degree"),
                                                            F.sum("x.o").alias("out_degree"))
    users = t.shoppers.select("user_id").unionByName(deg.select("user_id")).distinct()
    return users.join(deg, "user_id", "left").select(
        "user_id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))


FOLLOW_DEGREES_SQL = """
WITH e AS (SELECT src_user, dst_user FROM follows WHERE lower(trim(relation)) IN ('follows', 'friend')),
v AS (SELECT user_id FROM shoppers UNION SELECT src_user FROM e UNION SELECT dst_user FROM e),
i AS (SELECT dst_user AS user_id, count(*) AS n FROM e GROUP BY 1),
o AS (SELECT src_user AS user_id, count(*) AS n FROM e GROUP BY 1)
SELECT v.user_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
FROM v LEFT JOIN i USING (user_id) LEFT JOIN o USING (user_id)
"""


def influence_pagerank(spark: SparkSession, base_dir: str, iterations: int = 20,
                       damping: float = 0.85) -> DataFrame:
    """PageRank over distinct follow links (no self-links), damping 0.85."""
    e = follow_edges(Tables(spark, base_dir).follows).filter(F.col("src") != F.col("dst"))
    return g.pagerank(e, iterations, damping).withColumnRenamed("id", "user_id")


def follow_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weakly connected components labelled by their smallest user id."""
    t = Tables(spark, base_dir)
    e = follow_edges(t.follows)
    v = (t.shoppers.select(F.col("user_id").alias("id")).unionByName(e.select(F.col("src").alias("id")))
         .unionByName(e.select(F.col("dst").alias("id"))))
    return g.components(v, e).withColumnRenamed("id", "user_id")


def friend_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through each user of the simple undirected follow graph."""
    e = follow_edges(Tables(spark, base_dir).follows)
    return g.triangle_counts(e).withColumnRenamed("id", "user_id")


FRIEND_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT least(src_user, dst_user) AS a, greatest(src_user, dst_user) AS b FROM follows
           WHERE lower(trim(relation)) IN ('follows', 'friend') AND src_user <> dst_user),
t AS (SELECT x.a AS u, x.b AS v, y.b AS w FROM e x JOIN e y ON y.a = x.b JOIN e z ON z.a = x.a AND z.b = y.b),
c AS (SELECT u AS id FROM t UNION ALL SELECT v FROM t UNION ALL SELECT w FROM t),
vs AS (SELECT a AS id FROM e UNION SELECT b FROM e)
SELECT vs.id AS user_id, count(c.id) AS triangles FROM vs LEFT JOIN c USING (id) GROUP BY vs.id
"""


def shortest_hops(spark: SparkSession, base_dir: str, sources=HOP_SOURCES, max_hops: int = 6) -> DataFrame:
    """Undirected hop distance from each source user to every user within six hops."""
    e = follow_edges(Tables(spark, base_dir).follows)
    src = spark.createDataFrame([(s,) for s in sources], "source BIGINT")
    return g.bfs_hops(e, src, max_hops).select("source", "target", F.col("hops").cast("int"))


def influence_spread(spark: SparkSession, base_dir: str, seeds=INFLUENCE_SEEDS, rounds: int = 5,
                     decay: float = 0.5) -> DataFrame:
    """Influence flowing from followed to follower, halving each hop, over five rounds."""
    e = follow_edges(Tables(spark, base_dir).follows).filter(F.col("src") != F.col("dst"))
    # x follows y: value flows from y (dst) to x (src).
    edges = e.select(F.col("src").alias("to"), F.col("dst").alias("frm"), F.coalesce("w", F.lit(1.0)).alias("w"))
    s = spark.createDataFrame([(x, 1.0) for x in seeds], "id BIGINT, value DOUBLE")
    out = g.spread(edges, s, rounds, decay)
    return out.filter(F.col("influence") > 0).select(F.col("id").alias("user_id"), "influence")


def friend_recommendations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Friends of friends who are not yet friends, ranked by mutual friends."""
    fr = cut_lineage(friendships(Tables(spark, base_dir).follows))
    two = (fr.select(F.col("a").alias("u"), F.col("b").alias("f"))
           .join(fr.select(F.col("a").alias("f"), F.col("b").alias("candidate")), "f")
           .filter(F.col("u") != F.col("candidate")).select("u", "candidate", F.lit(1).alias("via")))
    # A user's candidates, friends among them, are counted and ranked in one task, and the
    # number of ways to them is known beforehand, so more ways make more tasks, not larger ones.
    ways = fr.groupBy("b").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    both = two.union(fr.withColumn("via", F.lit(0))).repartition(1 + ways // WAYS_PER_TASK, "u")
    mutual = both.groupBy("u", "candidate").agg(F.sum("via").alias("mutual"), F.min("via").alias("_new")).filter("_new = 1")
    best = g.rank_neighbors(mutual, "u", "candidate", "mutual", n)
    return best.select(F.col("u").alias("user_id"), "rank", "candidate", "mutual")


FRIEND_RECOMMENDATIONS_SQL = """
WITH f0 AS (SELECT src_user AS a, dst_user AS b FROM follows WHERE lower(trim(relation)) = 'friend' AND src_user <> dst_user),
f AS (SELECT a, b FROM f0 UNION SELECT b, a FROM f0),
m AS (SELECT x.a AS u, y.b AS candidate, count(DISTINCT x.b) AS mutual FROM f x JOIN f y ON y.a = x.b
      WHERE y.b <> x.a AND NOT EXISTS (SELECT 1 FROM f z WHERE z.a = x.a AND z.b = y.b) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY mutual DESC, candidate) AS rank FROM m)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, candidate, mutual FROM r WHERE rank <= 10
"""


def also_bought(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For each product, the other products with most shared buyers."""
    buys = (sold_orders(Tables(spark, base_dir).order_log, ["user_id", "product_id"]).filter(F.col("user_id").isNotNull())
            .select("user_id", "product_id").distinct())
    pairs = (buys.join(buys.select("user_id", F.col("product_id").alias("other_product")), "user_id")
             .filter(F.col("product_id") != F.col("other_product")))
    shared = pairs.groupBy("product_id", "other_product").agg(F.count(F.lit(1)).alias("shared"))
    best = g.rank_neighbors(shared, "product_id", "other_product", "shared", n)
    return best.select("product_id", "rank", "other_product", "shared")


ALSO_BOUGHT_SQL = """
WITH l AS (SELECT * FROM order_log
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
b AS (SELECT DISTINCT user_id, product_id FROM l
      WHERE user_id IS NOT NULL AND lower(trim(order_status)) IN ('paid', 'shipped', 'completed')),
s AS (SELECT x.product_id, y.product_id AS other_product, count(*) AS shared FROM b x JOIN b y
      ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, other_product) AS rank FROM s)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product, shared FROM r WHERE rank <= 10
"""


def shared_device_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account pairs sharing devices, with shared addresses, risk and combined spend."""
    t = Tables(spark, base_dir)
    ev = t.behavior_log.filter(F.col("user_id").isNotNull())
    dev = ev.filter(F.col("device_id").isNotNull()).select("user_id", "device_id").distinct()
    ips = ev.filter(F.col("ip").isNotNull()).select("user_id", "ip").distinct()
    def pair(d, k):
        return (d.select(F.col("user_id").alias("user_a"), k)
                             .join(d.select(F.col("user_id").alias("user_b"), k), k)
                             .filter(F.col("user_a") < F.col("user_b")))
    sd = pair(dev, "device_id").groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("shared_devices"))
    si = pair(ips, "ip").groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("shared_ips"))
    spend = sold_orders(t.order_log, ["user_id", "total_amount"]).filter(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.sum("total_amount").alias("spend"))
    r = sd.join(si, ["user_a", "user_b"], "left")
    r = (r.join(spend.select(F.col("user_id").alias("user_a"), F.col("spend").alias("_sa")), "user_a", "left")
         .join(spend.select(F.col("user_id").alias("user_b"), F.col("spend").alias("_sb")), "user_b", "left"))
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0))
    return r.select("user_a", "user_b", "shared_devices", zero("shared_ips").cast("bigint").alias("shared_ips"),
                    (F.col("shared_devices") + zero("shared_ips")).cast("bigint").alias("risk"),
                    (zero("_sa") + zero("_sb")).cast("decimal(26,2)").alias("combined_spend"))


SHARED_DEVICE_PAIRS_SQL = """
WITH l AS (SELECT * FROM order_log
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
sp AS (SELECT user_id, sum(total_amount) AS spend FROM l
       WHERE user_id IS NOT NULL AND lower(trim(order_status)) IN ('paid', 'shipped', 'completed') GROUP BY 1),
d AS (SELECT DISTINCT user_id, device_id FROM behavior_log WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
i AS (SELECT DISTINCT user_id, ip FROM behavior_log WHERE user_id IS NOT NULL AND ip IS NOT NULL),
sd AS (SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS shared_devices FROM d x JOIN d y
       ON x.device_id = y.device_id AND x.user_id < y.user_id GROUP BY 1, 2),
si AS (SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS shared_ips FROM i x JOIN i y
       ON x.ip = y.ip AND x.user_id < y.user_id GROUP BY 1, 2)
SELECT sd.user_a, sd.user_b, sd.shared_devices, coalesce(si.shared_ips, 0) AS shared_ips,
       sd.shared_devices + coalesce(si.shared_ips, 0) AS risk,
       CAST(coalesce(a.spend, 0) + coalesce(b.spend, 0) AS DECIMAL(26,2)) AS combined_spend
FROM sd LEFT JOIN si USING (user_a, user_b) LEFT JOIN sp a ON a.user_id = sd.user_a
LEFT JOIN sp b ON b.user_id = sd.user_b
"""


def money_cycles(spark: SparkSession, base_dir: str, min_amount: float = 10000, min_len: int = 3,
                 max_len: int = 8) -> DataFrame:
    """Closed rings of large transfers among 3 to 8 accounts, each listed once."""
    tr = Tables(spark, base_dir).fund_transfers
    q = tr.filter((norm("status") == "success") & (F.col("amount") > min_amount)
                  & (F.col("from_user") != F.col("to_user")))
    e = q.groupBy(F.col("from_user").alias("src"), F.col("to_user").alias("dst")).agg(F.sum("amount").alias("amt"))
    cycles = g.simple_cycles(e, min_len, max_len)
    hops = cycles.select("path", F.posexplode("path").alias("i", "a")).withColumn(
        "b", F.element_at("path", ((F.col("i") + 1) % F.size("path")) + 1))
    hops = hops.join(e.select(F.col("src").alias("a"), F.col("dst").alias("b"), "amt"), ["a", "b"])
    agg = hops.groupBy("path").agg(F.sum("amt").alias("total_flow"), F.min("amt").alias("_lo"),
                                   F.max("amt").alias("_hi"))
    return agg.select(F.col("path").alias("accounts"), F.size("path").cast("int").alias("length"),
                      F.col("total_flow").cast("decimal(26,2)"),
                      (F.lit(1.0) - F.col("_lo").cast("double") / F.col("_hi").cast("double")).alias("loss_ratio"))


def fraud_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account groups linked through shared devices or addresses (two or more accounts)."""
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("user_id").isNotNull())
    node_u = F.concat(F.lit("u:"), F.lpad(F.col("user_id").cast("string"), 20, "0"))
    links = (ev.filter(F.col("device_id").isNotNull()).select(node_u.alias("src"),
                                                              F.concat(F.lit("d:"), "device_id").alias("dst"))
             .unionByName(ev.filter(F.col("ip").isNotNull()).select(node_u.alias("src"),
                                                                     F.concat(F.lit("i:"), "ip").alias("dst")))
             .distinct())
    users = ev.select(node_u.alias("id"), F.col("user_id")).distinct()
    comp = g.components(users.select("id"), links)
    members = users.join(comp, "id")
    rings = members.groupBy("component").agg(F.sort_array(F.collect_set("user_id")).alias("users"))
    rings = rings.withColumn("size", F.size("users").cast("bigint")).filter(F.col("size") >= 2)
    return rings.select(F.element_at("users", 1).alias("ring_id"), "users", "size")


def interest_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories a user is not into but more than half of their friends are."""
    t = Tables(spark, base_dir)
    sold = sold_orders(t.order_log, ["user_id", "product_id"]).filter(F.col("user_id").isNotNull())
    per = (sold.join(t.products.select("product_id", "category"), "product_id")
           .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")))
    interested = per.filter((F.col("n") >= 2) & F.col("category").isNotNull()).select("user_id", "category")
    fr = friendships(t.follows)
    nfriends = fr.groupBy(F.col("a").alias("user_id")).agg(F.count(F.lit(1)).alias("friends"))
    votes = (fr.join(interested.withColumnRenamed("user_id", "b"), "b")
             .groupBy(F.col("a").alias("user_id"), "category").agg(F.count(F.lit(1)).alias("interested_friends")))
    s = votes.join(nfriends, "user_id").filter(F.col("interested_friends") * 2 > F.col("friends"))
    s = s.join(interested, ["user_id", "category"], "left_anti")
    return s.select("user_id", "category", "interested_friends", "friends")


INTEREST_SUGGESTIONS_SQL = """
WITH l AS (SELECT * FROM order_log
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
i AS (SELECT l.user_id, p.category FROM l JOIN products p USING (product_id)
      WHERE l.user_id IS NOT NULL AND lower(trim(l.order_status)) IN ('paid', 'shipped', 'completed')
      GROUP BY 1, 2 HAVING count(*) >= 2),
f0 AS (SELECT src_user AS a, dst_user AS b FROM follows WHERE lower(trim(relation)) = 'friend' AND src_user <> dst_user),
f AS (SELECT a, b FROM f0 UNION SELECT b, a FROM f0),
n AS (SELECT a AS user_id, count(*) AS friends FROM f GROUP BY 1),
v AS (SELECT f.a AS user_id, i.category, count(*) AS interested_friends FROM f JOIN i ON i.user_id = f.b GROUP BY 1, 2)
SELECT v.user_id, v.category, v.interested_friends, n.friends FROM v JOIN n USING (user_id)
WHERE v.interested_friends * 2 > n.friends
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.user_id = v.user_id AND i.category = v.category)
"""


def follow_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted modularity communities of the follow graph, with size, members
    and mean spend of the members' sold orders."""
    t = Tables(spark, base_dir)
    e = follow_edges(t.follows).filter(F.col("src") != F.col("dst"))
    w = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                 F.coalesce("w", F.lit(1.0)).alias("w")).groupBy("a", "b").agg(F.sum("w").alias("w"))
    both = w.unionByName(w.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    v = both.select(F.col("a").alias("id")).distinct()
    comm = g.communities(v, both)
    spend = sold_orders(t.order_log, ["user_id", "total_amount"]).filter(F.col("user_id").isNotNull()) \
        .groupBy(F.col("user_id").alias("id")) \
        .agg(F.sum("total_amount").alias("spend"))
    m = comm.join(spend, "id", "left")
    out = m.groupBy("community").agg(F.count(F.lit(1)).alias("size"),
                                     F.sort_array(F.collect_list("id")).alias("members"),
                                     F.avg(F.coalesce(F.col("spend"), F.lit(0)).cast("double")).alias("mean_spend"))
    return out.select(F.col("community").alias("community_id"), F.col("size").cast("bigint"), "members",
                      "mean_spend")


RISK_BY_DISTANCE = {1: 0.9, 2: 0.6, 3: 0.3}
MOST_ACCOUNTS = 3


def risk_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts up to three links from one on a crowded device, with their risk and the linking path.

    Every account on a device of more than three is flagged itself, so links
    through devices only matter where at most three accounts share one, and no
    device gives more than a few pairs."""
    t = Tables(spark, base_dir)
    uses = t.logins.select(F.lower(F.trim("device_id")).alias("device"), F.col("user_id").alias("id")).dropna().distinct()
    crowds = uses.groupBy("device").agg((F.count(F.lit(1)) > MOST_ACCOUNTS).alias("crowded"))
    uses = cut_lineage(uses.join(crowds, "device"))
    few = uses.filter("not crowded")
    links = few.select("device", F.col("id").alias("src")).join(few.select("device", F.col("id").alias("dst")), "device").filter(
        "src < dst").select("src", "dst")
    for table in (t.fund_transfers, t.wallet_transfers):
        links = links.union(table.filter(norm("status") == "success").select("from_user", "to_user"))
    near = g.nearest_paths(links, uses.filter("crowded").select("id"), max(RISK_BY_DISTANCE)).filter("distance > 0")
    risk = F.create_map(*[F.lit(x) for pair in RISK_BY_DISTANCE.items() for x in pair])
    return near.select(F.col("id").alias("user_id"), "distance", risk[F.col("distance")].alias("risk"), "path")


RISK_PROPAGATION_SQL = """
WITH u AS (SELECT DISTINCT lower(trim(device_id)) AS d, user_id AS a FROM logins WHERE device_id IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT DISTINCT a FROM u WHERE d IN (SELECT d FROM u GROUP BY d HAVING count(*) > 3)),
t AS (SELECT from_user AS a, to_user AS b, status FROM fund_transfers
      UNION ALL SELECT from_user, to_user, status FROM wallet_transfers),
s AS (SELECT a, b FROM t WHERE lower(trim(status)) = 'success'
      UNION SELECT x.a, y.a FROM u x JOIN u y ON x.d = y.d),
e AS (SELECT a, b FROM s WHERE a <> b UNION SELECT b, a FROM s WHERE a <> b),
p1 AS (SELECT e.b AS a, min([f.a, e.b]) AS p FROM f JOIN e ON e.a = f.a WHERE e.b NOT IN (SELECT a FROM f) GROUP BY 1),
p2 AS (SELECT e.b AS a, min(list_append(p1.p, e.b)) AS p FROM p1 JOIN e ON e.a = p1.a
       WHERE e.b NOT IN (SELECT a FROM f UNION SELECT a FROM p1) GROUP BY 1),
p3 AS (SELECT e.b AS a, min(list_append(p2.p, e.b)) AS p FROM p2 JOIN e ON e.a = p2.a
       WHERE e.b NOT IN (SELECT a FROM f UNION SELECT a FROM p1 UNION SELECT a FROM p2) GROUP BY 1)
SELECT a AS user_id, 1 AS distance, CAST(0.9 AS DOUBLE) AS risk, p AS path FROM p1
UNION ALL SELECT a, 2, CAST(0.6 AS DOUBLE), p FROM p2 UNION ALL SELECT a, 3, CAST(0.3 AS DOUBLE), p FROM p3
"""


def transfer_velocity_alerts(spark: SparkSession, base_dir: str, most: int = 10, most_amount: int = 10_000) -> DataFrame:
    """Moments at which an account sent too much or too often within the hour before, both ends included.

    Transfers of a moment are added up first, and each hour also reads the hour
    before it, so a very active account is spread over its hours."""
    t = Tables(spark, base_dir)
    columns = ["from_user", "to_user", "currency", "transfer_time", "amount", "status"]
    sent = t.fund_transfers.select(columns).union(t.wallet_transfers.select(columns)).filter(
        (norm("status") == "success") & (F.col("from_user") != F.col("to_user")))
    moments = sent.groupBy("from_user", "currency", "transfer_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sum"))
    hour = 3600
    window = Window.partitionBy("from_user", "currency", "_bucket").orderBy(F.unix_micros("transfer_time")).rangeBetween(
        -hour * MICROS, 0)
    found = with_halo(moments, "transfer_time", hour, back_secs=hour).withColumns({
        "transfers": F.sum("n").over(window), "total": F.sum("sum").over(window)}).filter("_own")
    many, much = F.col("transfers") > most, F.col("total") > most_amount
    return found.filter(many | much).select(
        F.col("from_user").alias("user_id"), "currency", F.col("transfer_time").alias("alert_time"), "transfers",
        F.col("total").cast("decimal(26,2)").alias("amount"),
        F.when(many & much, "both").when(much, "amount").otherwise("count").alias("reason"))


TRANSFER_VELOCITY_ALERTS_SQL = """
WITH t AS (SELECT from_user, to_user, currency, transfer_time, amount, status FROM fund_transfers
           UNION ALL SELECT from_user, to_user, currency, transfer_time, amount, status FROM wallet_transfers),
s AS (SELECT * FROM t WHERE lower(trim(status)) = 'success' AND from_user <> to_user),
w AS (SELECT x.from_user, x.currency, x.transfer_time, count(*) AS n, sum(y.amount) AS total
      FROM (SELECT DISTINCT from_user, currency, transfer_time FROM s) x JOIN s y
      ON y.from_user = x.from_user AND y.currency = x.currency
         AND y.transfer_time BETWEEN x.transfer_time - INTERVAL 1 HOUR AND x.transfer_time GROUP BY ALL)
SELECT from_user AS user_id, currency, transfer_time AS alert_time, n AS transfers, total AS amount,
       CASE WHEN n > 10 AND total > 10000 THEN 'both' WHEN total > 10000 THEN 'amount' ELSE 'count' END AS reason
FROM w WHERE n > 10 OR total > 10000
"""
