"""URL filters whose lists change over time.

A list's history says when an entry was added or removed.  It becomes validity
intervals, and each capture is joined to the entries that were active when it
was fetched, whatever the lists say today.  An entry is a host, which also
covers its subdomains, or a host with the beginning of a path.  Hosts are
compared without case, paths with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port or final dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(F.char_length(host) > 0, host)


def url_keys(url: Column, most_labels: int = 127, most_folders: Column | None = None) -> Column:
    """Everything that an entry can name to cover ``url``: its host and parent
    domains, and its host with each leading part of the path.  A host name has
    at most 127 labels; parts of more than ``most_folders`` folders are left out, none by default."""
    labels = F.slice(F.split(url_host(url), r"\."), 1, most_labels)
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.regexp_extract(url, r"://[^/?#]*+/([^?#]*+)", 1)
    folders = F.filter(F.split(path, "/"), lambda p: p != "")
    if most_folders is not None:
        folders = F.slice(folders, F.lit(1), most_folders)
    paths = F.transform(folders, lambda _, i: F.concat(url_host(url), F.lit("/"), F.array_join(
        F.slice(folders, 1, i + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def _entry(entry: Column) -> Column:
    """An entry in the form of ``url_keys``."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(entry), "/+", "/"), "/$", "")
    return F.concat(F.lower(F.substring_index(plain, "/", 1)), F.regexp_extract(plain, "(?s)/.*", 0))


def list_intervals(history: DataFrame) -> DataFrame:
    """``(list, entry, valid_from, valid_to)`` from ``history(list, entry, at, listed)``.

    An entry is active from the moment it is added until just before it is
    removed; ``valid_to`` is null while it stays.  Repeated additions or removals
    change nothing, and of several changes at one moment an addition wins.  Rows
    without list, entry, time or state are left out."""
    changes = history.select("list", _entry(F.col("entry")).alias("entry"), "at", "listed").dropna().groupBy("list", "entry", "at").agg(
        F.max("listed").alias("listed"))
    order = Window.partitionBy("list", "entry").orderBy("at")
    turns = changes.withColumn("_was", F.lag("listed", 1, False).over(order)).filter(F.col("_was") != F.col("listed"))
    return turns.withColumn("valid_to", F.lead("at").over(order)).filter("listed").select(
        "list", "entry", F.col("at").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, history: DataFrame, key: str = "page_id", url: str = "url",
                fetched: str = "fetched_at") -> DataFrame:
    """Whether each capture's URL was listed when it was fetched.

    Returns one row per row of ``captures``: ``key``, ``url``, ``fetched``,
    ``blocked``, ``lists`` (names of the lists that cover it), ``entry`` (the
    longest active entry, the first by name among equals) and ``valid_from``
    (since when it was listed).  A URL without host, a null URL or a null time
    is never blocked; captures with equal keys, URLs and times are judged alike.
    """
    seen = captures.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(fetched).alias("_at"))
    deepest = history.agg(F.coalesce(F.max(F.size(F.split(_entry(F.col("entry")), "/")) - 1), F.lit(0)).alias("_deepest"))
    keys = seen.filter(F.col("_url").isNotNull() & F.col("_at").isNotNull()).distinct().crossJoin(F.broadcast(deepest)).select(
        "_key", "_url", "_at", F.explode(url_keys(F.col("_url"), most_folders=F.col("_deepest"))).alias("entry"))
    active = keys.join(list_intervals(history), "entry").filter(
        (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
    found = active.groupBy("_key", "_url", "_at").agg(
        F.sort_array(F.collect_set("list")).alias("lists"),
        F.min(F.struct((-F.char_length("entry")).alias("size"), "entry", "valid_from")).alias("best"))
    found = found.select(F.col("_key").alias("_k"), F.col("_url").alias("_u"), F.col("_at").alias("_t"), "lists", "best")
    return seen.join(found, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_url") == F.col("_u")) & (
        F.col("_at") == F.col("_t")), "left").select(
        F.col("_key").alias(key), F.col("_url").alias(url), F.col("_at").alias(fetched),
        F.col("best").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("best.entry").alias("entry"), F.col("best.valid_from").alias("valid_from"))
