"""Lineage and operational analytics.

Lineage is a graph of datasets and job runs: a run reads its inputs and
writes its outputs, so an edge goes input -> run -> output.  Keeping runs as
nodes means a run with many inputs and outputs adds edges in proportion to
them, never their product.  Tracing is a frontier join per hop, with visited
nodes removed, until no new node is found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import norm
from mercata.operators.timeline import leads_across_buckets
from mercata.session import cut_lineage
from mercata.sources.tables import Tables

# Resource names that hold personal data at the source.
PII_PATTERN = r"(?i)(user|member|customer|payment|secure|phone|email)"


def run_events_from_access(requests: DataFrame, window: str = "1 minute") -> DataFrame:
    """Job runs from a data-platform access log: one run per principal and
    minute; read requests are its inputs, write requests its outputs."""
    r = requests.filter(F.col("action").isin("read", "write"))
    run = F.concat_ws("@", F.col("principal"), F.date_format(F.window("request_time", window).start,
                                                             "yyyy-MM-dd'T'HH:mm"))
    dataset = F.concat_ws(":", F.col("service"), F.col("resource"))
    return r.select(run.alias("run_id"), "principal", F.window("request_time", window).start.alias("run_time"),
                    dataset.alias("dataset"), F.col("action").alias("role")).distinct()


def lineage_edges(run_events: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst)``: dataset -> run for inputs, run -> dataset for outputs."""
    ins = run_events.filter(F.col("role") == "read").select(F.col("dataset").alias("src"), F.col("run_id").alias("dst"))
    outs = run_events.filter(F.col("role") == "write").select(F.col("run_id").alias("src"),
                                                              F.col("dataset").alias("dst"))
    return ins.unionByName(outs).distinct()


def trace(edges: DataFrame, roots: DataFrame, direction: str = "down", max_depth: int | None = None) -> DataFrame:
    """Nodes reachable from each root downstream (or upstream) with the hop
    count.  ``roots(root)``; returns ``(root, node, hops)``.  Stops when no new
    node appears (or at ``max_depth`` when given)."""
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")) if direction == "down" else \
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    e = cut_lineage(e)
    visited = roots.select("root", F.col("root").alias("node"), F.lit(0).alias("hops"))
    frontier = visited
    hop, width = 0, int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while max_depth is None or hop < max_depth:
        hop += 1
        nxt = (frontier.join(e.withColumnRenamed("a", "node"), "node").select("root", F.col("b").alias("node"))
               .distinct().join(visited.select("root", "node"), ["root", "node"], "left_anti")
               .withColumn("hops", F.lit(hop)))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        # Every hop is stored already; without coalescing, each would add its own tasks to all later ones.
        visited = visited.unionByName(nxt).coalesce(width)
        frontier = nxt
    return visited.filter(F.col("hops") > 0)


def propagate_tags(assets: DataFrame, edges: DataFrame, tagged: DataFrame) -> DataFrame:
    """Assets that inherit a tag from any upstream tagged asset, with the
    nearest distance; ``tagged(root)``, ``assets(asset)``."""
    reach = trace(edges, tagged, "down")
    inherited = reach.groupBy(F.col("node").alias("asset")).agg(F.min("hops").alias("hops_from_tag"))
    return assets.join(inherited, "asset", "left")


def lineage_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: runs reading and writing it, whether it holds personal data
    at the source or inherits it through lineage (and how far away), how many
    datasets lie downstream of it, and whether it is a lineage gap (never
    written, never read)."""
    ev = run_events_from_access(Tables(spark, base_dir).access_requests)
    ev = cut_lineage(ev)
    edges = lineage_edges(ev)
    assets = ev.groupBy(F.col("dataset").alias("asset")).agg(
        F.countDistinct(F.when(F.col("role") == "read", F.col("run_id"))).alias("reader_runs"),
        F.countDistinct(F.when(F.col("role") == "write", F.col("run_id"))).alias("writer_runs"))
    pii = assets.filter(F.col("asset").rlike(PII_PATTERN)).select(F.col("asset").alias("root"))
    tagged = propagate_tags(assets, edges, pii)
    # Downstream datasets of personal-data sources, counted per source.
    down = trace(edges, pii, "down").filter(~F.col("node").contains("@"))
    spread = down.groupBy(F.col("root").alias("asset")).agg(F.count(F.lit(1)).alias("downstream_datasets"))
    out = tagged.join(spread, "asset", "left")
    return out.select(
        "asset", F.col("reader_runs").cast("bigint"), F.col("writer_runs").cast("bigint"),
        F.col("asset").rlike(PII_PATTERN).alias("pii_source"),
        (F.col("hops_from_tag").isNotNull() & ~F.col("asset").rlike(PII_PATTERN)).alias("pii_inherited"),
        (F.col("hops_from_tag") / 2).cast("int").alias("datasets_from_pii"),
        F.coalesce("downstream_datasets", F.lit(0)).cast("bigint").alias("downstream_datasets"),
        (F.col("writer_runs") == 0).alias("never_written"), (F.col("reader_runs") == 0).alias("never_read"))


def lineage_gaps(assets: DataFrame, edges: DataFrame, required: DataFrame | None = None) -> DataFrame:
    """Assets with no edge at all, and required hops ``(src, dst)`` missing from the edges."""
    ends = edges.select(F.col("src").alias("asset")).unionByName(edges.select(F.col("dst").alias("asset")))
    isolated = assets.join(ends.distinct(), "asset", "left_anti").select("asset", F.lit("isolated").alias("gap"))
    if required is None:
        return isolated
    missing = required.join(edges, ["src", "dst"], "left_anti").select(
        F.concat_ws(" -> ", "src", "dst").alias("asset"), F.lit("missing_hop").alias("gap"))
    return isolated.unionByName(missing)


def governance_report(assets: DataFrame) -> DataFrame:
    """Per layer and domain: asset counts and missing owner, description and
    tags; score = mean of 100 - 2 * issues per asset, floored at 0, graded."""
    issues = (F.col("owner").isNull().cast("int") + F.col("description").isNull().cast("int")
              + (F.coalesce(F.size("tags"), F.lit(0)) == 0).cast("int"))
    g = assets.withColumn("_issues", issues).groupBy("layer", "domain").agg(
        F.count(F.lit(1)).alias("assets"), F.count_if(F.col("owner").isNull()).alias("no_owner"),
        F.count_if(F.col("description").isNull()).alias("no_description"),
        F.count_if(F.coalesce(F.size("tags"), F.lit(0)) == 0).alias("no_tags"),
        F.avg(F.greatest(F.lit(0), F.lit(100) - 2 * F.col("_issues"))).alias("score"))
    grade = F.when(F.col("score") >= 90, "A").when(F.col("score") >= 75, "B").when(F.col("score") >= 60, "C") \
        .otherwise("D")
    return g.withColumn("grade", grade)


def schema_drift(column_history: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between consecutive versions of each
    dataset: ``column_history(dataset, version, column, type, required)``.
    Dropping a required column is breaking."""
    w = Window.partitionBy("dataset").orderBy("version")
    versions = column_history.select("dataset", "version").distinct().withColumn(
        "prev", F.lag("version").over(w)).filter(F.col("prev").isNotNull())
    cur = column_history.alias("c")
    pairs = versions.alias("v")
    new = pairs.join(cur, (F.col("v.dataset") == F.col("c.dataset")) & (F.col("v.version") == F.col("c.version")))
    new = new.select(F.col("v.dataset").alias("dataset"), F.col("v.version").alias("version"),
                     F.col("v.prev").alias("prev"), "c.column", F.col("c.type").alias("new_type"))
    old = pairs.join(cur, (F.col("v.dataset") == F.col("c.dataset")) & (F.col("v.prev") == F.col("c.version")))
    old = old.select(F.col("v.dataset").alias("dataset"), F.col("v.version").alias("version"),
                     F.col("v.prev").alias("prev"), "c.column", F.col("c.type").alias("old_type"),
                     F.col("c.required").alias("required"))
    j = new.join(old, ["dataset", "version", "prev", "column"], "full")
    change = (F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "dropped")
              .when(F.col("old_type") != F.col("new_type"), "retyped"))
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).withColumn(
        "breaking", (F.col("change") == "dropped") & F.coalesce(F.col("required"), F.lit(False)))


def pipeline_health(runs: DataFrame, slas: DataFrame | None = None) -> DataFrame:
    """Per pipeline: success rate, mean and p95 duration, SLA attainment and
    whether it failed twice in a row.  ``runs(pipeline, started, seconds, ok)``."""
    w = Window.partitionBy("pipeline").orderBy("started")
    r = runs.withColumn("_two", (~F.col("ok")) & (~F.lag("ok").over(w)))
    if slas is not None:
        r = r.join(slas, "pipeline", "left").withColumn("_met", F.col("seconds") <= F.col("sla_seconds"))
    else:
        r = r.withColumn("_met", F.lit(None).cast("boolean"))
    return r.groupBy("pipeline").agg(
        F.avg(F.col("ok").cast("double")).alias("success_rate"), F.avg("seconds").alias("mean_seconds"),
        F.percentile(F.col("seconds").cast("double"), 0.95).alias("p95_seconds"),
        F.avg(F.col("_met").cast("double")).alias("sla_attainment"),
        F.max(F.coalesce(F.col("_two"), F.lit(False)).cast("int")).cast("boolean").alias("two_failures_in_row"))


def counter_rate(samples: DataFrame, span_secs: int) -> DataFrame:
    """Reset-aware per-second rate of a monotonic counter over a trailing span:
    ``samples(metric, labels, ts, value)``.  A drop is a reset: the new value
    counts from zero."""
    key = ["metric", "labels"]
    w = Window.partitionBy(*key).orderBy("ts")
    d = samples.withColumn("_prev", F.lag("value").over(w))
    d = d.withColumn("_inc", F.when(F.col("_prev").isNull(), 0.0)
                     .when(F.col("value") < F.col("_prev"), F.col("value"))
                     .otherwise(F.col("value") - F.col("_prev")))
    span = Window.partitionBy(*key).orderBy(F.unix_micros("ts")).rangeBetween(-span_secs * 1_000_000, 0)
    return d.withColumn("rate", F.sum("_inc").over(span) / F.lit(float(span_secs))).drop("_prev", "_inc")


def histogram_quantile(buckets: DataFrame, q: float, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Quantile from cumulative histogram buckets ``(keys..., le, count)``,
    interpolated linearly within the bucket that crosses the rank."""
    w = Window.partitionBy(*keys).orderBy("le")
    b = buckets.withColumn("_total", F.max("count").over(Window.partitionBy(*keys)))
    b = b.withColumn("_prev_le", F.coalesce(F.lag("le").over(w), F.lit(0.0))) \
        .withColumn("_prev_c", F.coalesce(F.lag("count").over(w), F.lit(0)))
    rank = F.lit(q) * F.col("_total")
    hit = b.filter((F.col("count") >= rank) & (F.col("_prev_c") < rank) | ((F.col("count") >= rank) & (F.col("_prev_c") == 0)
                                                                           & (rank == 0)))
    hit = hit.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    frac = F.try_divide(rank - F.col("_prev_c"), (F.col("count") - F.col("_prev_c")).cast("double"))
    return hit.select(*keys, (F.col("_prev_le") + (F.col("le") - F.col("_prev_le")) * F.coalesce(frac, F.lit(0.0)))
                      .alias("quantile"))


# --------------------------------------------------------------------------- columns


def column_links(run_events: DataFrame) -> DataFrame:
    """Which column is computed from which, over all completed runs: ``(src, dst)``
    structs of dataset and field.  Entries with a missing part or from a column to itself are left out."""
    links = run_events.filter(norm("event_type") == "complete").select(F.explode("column_lineage").alias("e")).select(
        F.struct(F.col("e.input_dataset").alias("dataset"), F.col("e.input_field").alias("field")).alias("src"),
        F.struct(F.col("e.output_dataset").alias("dataset"), F.col("e.output_field").alias("field")).alias("dst"))
    parts = [F.col(f"{end}.{part}").isNotNull() for end in ("src", "dst") for part in ("dataset", "field")]
    return links.filter(parts[0] & parts[1] & parts[2] & parts[3] & (F.col("src") != F.col("dst"))).distinct()


def column_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every computed column with the source columns it comes from, and the fewest steps between them.

    Tracing starts at the columns that nothing feeds, so circles end by themselves
    and each round only follows pairs found in the round before."""
    links = cut_lineage(column_links(Tables(spark, base_dir).run_events))
    sources = links.select(F.col("src").alias("root")).join(
        links.select(F.col("dst").alias("root")), "root", "left_anti").distinct()
    return trace(links, sources).select(
        "node.dataset", "node.field", F.col("root.dataset").alias("origin_dataset"),
        F.col("root.field").alias("origin_field"), "hops")


COLUMN_ORIGINS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT x.output_dataset AS od, x.output_field AS ofd, x.input_dataset AS id, x.input_field AS ifd
  FROM (SELECT unnest(column_lineage) AS x FROM run_events WHERE lower(trim(event_type)) = 'complete')
  WHERE x.output_dataset IS NOT NULL AND x.output_field IS NOT NULL AND x.input_dataset IS NOT NULL
    AND x.input_field IS NOT NULL AND (x.output_dataset <> x.input_dataset OR x.output_field <> x.input_field)),
r AS (SELECT od, ofd, id, ifd, 1 AS hops FROM e WHERE (id, ifd) NOT IN (SELECT (od, ofd) FROM e)
      UNION SELECT e.od, e.ofd, r.id, r.ifd, hops + 1 FROM r JOIN e ON e.id = r.od AND e.ifd = r.ofd WHERE hops < 40)
SELECT od AS dataset, ofd AS field, id AS origin_dataset, ifd AS origin_field, min(hops) AS hops FROM r GROUP BY ALL
"""


def dataset_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields added, dropped or retyped between successive versions of each dataset.

    Every completed run gives a version of the datasets it wrote.  Each version's
    fields meet those of the next one in a single grouping by version and field."""
    fields = Tables(spark, base_dir).run_events.filter(norm("event_type") == "complete").select(
        "event_id", "event_time", F.posexplode("output_fields").alias("_at", "_f")).filter(
        F.col("_f.dataset").isNotNull() & F.col("_f.field").isNotNull()).groupBy(
        "event_id", "event_time", F.col("_f.dataset").alias("dataset"), F.col("_f.field").alias("field")).agg(
        F.max(F.struct("_at", F.col("_f.type").alias("type"))).getField("type").alias("type"))
    fields = cut_lineage(fields)
    versions = leads_across_buckets(
        fields.select("dataset", "event_id", "event_time").distinct(), "dataset", F.to_date("event_time"),
        [F.col("event_time"), F.col("event_id")], ["event_time", "event_id"], 1)
    first = versions.groupBy("dataset").agg(F.min(F.struct("event_time", "event_id")).getField("event_id").alias("event_id"))
    kind = F.struct("type").alias("kind")
    new = fields.join(first, ["dataset", "event_id"], "left_anti").select(
        "dataset", "event_id", "event_time", "field", kind, F.lit(True).alias("new"))
    old = fields.join(versions.select("dataset", "event_id", "_lead1").filter("_lead1 IS NOT NULL"), ["dataset", "event_id"]).select(
        "dataset", F.col("_lead1.event_id"), F.col("_lead1.event_time"), "field", kind, F.lit(False))
    both = new.union(old).groupBy("event_id", "event_time", "dataset", "field").agg(
        F.max(F.when(F.col("new"), F.col("kind"))).alias("_new"), F.max(F.when(~F.col("new"), F.col("kind"))).alias("_old"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped").when(
        ~F.col("_old.type").eqNullSafe(F.col("_new.type")), "retyped")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "event_id", "event_time", "dataset", "field", "change", F.col("_old.type").alias("old_type"),
        F.col("_new.type").alias("new_type"), (F.col("change") != "added").alias("breaking"))


DATASET_SCHEMA_DRIFT_SQL = """
WITH f AS (SELECT event_id, event_time, output_fields AS o, unnest(range(len(output_fields))) + 1 AS k FROM run_events
           WHERE lower(trim(event_type)) = 'complete'),
v AS (SELECT event_id, event_time, o[k].dataset AS dataset, o[k].field AS field, o[k].type AS type FROM f
      WHERE o[k].dataset IS NOT NULL AND o[k].field IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY event_id, o[k].dataset, o[k].field ORDER BY k DESC) = 1),
n AS (SELECT *, lag(event_id) OVER (PARTITION BY dataset ORDER BY event_time, event_id) AS before
      FROM (SELECT DISTINCT dataset, event_id, event_time FROM v)),
a AS (SELECT n.event_id, n.event_time, n.dataset, field, type, true AS new FROM n JOIN v USING (dataset, event_id)
      WHERE before IS NOT NULL
      UNION ALL SELECT n.event_id, n.event_time, n.dataset, field, type, false FROM n JOIN v
      ON v.dataset = n.dataset AND v.event_id = n.before),
g AS (SELECT event_id, event_time, dataset, field, bool_or(new) AS has_new, bool_or(NOT new) AS has_old,
             max(type) FILTER (NOT new) AS old_type, max(type) FILTER (new) AS new_type FROM a GROUP BY 1, 2, 3, 4)
SELECT event_id, event_time, dataset, field,
       CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type, has_old AS breaking
FROM g WHERE NOT has_old OR NOT has_new OR old_type IS DISTINCT FROM new_type
"""
