"""Privacy and access analytics: masking, detection and classification of
personal data, column encryption, policy decisions over the access log and
the reports built on them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions import masks as m
from mercata.functions.columns import ratio
from mercata.operators.ranking import top_k
from mercata.sources.tables import Tables

# --------------------------------------------------------------------------- masking


def shopper_masking(spark: SparkSession, base_dir: str) -> DataFrame:
    """User table with names, phones, ID cards, emails and cities masked by type."""
    s = Tables(spark, base_dir).shoppers
    return s.select("user_id", m.mask_name(F.col("username")).alias("username"),
                    m.mask_phone(F.col("phone")).alias("phone"), m.mask_id_card(F.col("id_card")).alias("id_card"),
                    m.mask_email(F.col("email")).alias("email"), m.mask_address(F.col("city")).alias("city"))


def auto_mask_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """User columns masked wherever a value matches a personal-data pattern."""
    s = Tables(spark, base_dir).shoppers
    cols = ["username", "email", "phone", "id_card", "city"]
    return s.select("user_id", *[m.auto_mask(F.col(c)).alias(c) for c in cols])


# Column-name rules, first match wins (substring, any case).
LEVEL_RULES = [
    ("secret", ("password", "secret", "token", "id_card")),
    ("confidential", ("phone", "email", "birth", "address")),
    ("internal", ("user", "name", "city", "province", "status", "vip")),
]


def level_of(name: str) -> str:
    low = name.lower()
    for level, words in LEVEL_RULES:
        if any(w in low for w in words):
            return level
    return "public"


def discover_sensitive(df: DataFrame) -> DataFrame:
    """Per column: sensitivity level by name and the share of values that look
    like personal data, with the commonest pattern found."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns
    ])).alias("x")).select("x.*")
    cells = cells.filter(F.col("v").isNotNull()).withColumn("kind", m.detect(F.col("v")))
    totals = cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"), F.count("kind").alias("_hits"))
    order = F.lit(None).cast("int")
    for i, (k, _) in enumerate(m.PATTERNS):
        order = F.when(F.col("kind") == k, F.lit(i)).otherwise(order)
    kinds = cells.filter(F.col("kind").isNotNull()).groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("c"))
    # Commonest pattern; ties go to the earlier pattern in detection order.
    best = kinds.groupBy("column_name").agg(F.max(F.struct("c", (-order).alias("o"), "kind")).alias("b")) \
        .select("column_name", F.col("b.kind").alias("detected"))
    names = df.sparkSession.createDataFrame([(c, level_of(c)) for c in df.columns], "column_name STRING, level STRING")
    out = names.join(totals, "column_name", "left").join(best, "column_name", "left")
    return out.select("column_name", "level",
                      F.coalesce(ratio(F.col("_hits"), F.col("_n")), F.lit(0.0)).alias("hit_rate"), "detected")


def sensitive_column_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitivity level and personal-data hit rates of every user-table column."""
    return discover_sensitive(Tables(spark, base_dir).shoppers)


# --------------------------------------------------------------------------- encryption


def encrypt_columns(df: DataFrame, keys: dict[str, bytes], master_key: bytes | None = None,
                    suffix: str = "_enc") -> DataFrame:
    """AES-256-GCM per column: random 12-byte IV, then ciphertext and tag.
    A column without its own key uses the master key; nulls stay null."""
    out = df
    for col, key in keys.items():
        k = key if key is not None else master_key
        out = out.withColumn(col + suffix, F.aes_encrypt(F.col(col), F.lit(k), F.lit("GCM")))
    return out


def decrypt_column(c: Column, key: bytes) -> Column:
    """Decrypted text of an encrypted column; fails on a wrong key."""
    return F.aes_decrypt(c, F.lit(key), F.lit("GCM")).cast("string")


def column_encryption(spark: SparkSession, base_dir: str, keys: dict[str, bytes] | None = None,
                      master_key: bytes | None = None) -> DataFrame:
    """Phone, ID card and email encrypted with per-column keys (email with the
    master key).  Without keys from the caller, fresh random keys are used."""
    master = master_key or os.urandom(32)
    keys = keys or {"phone": os.urandom(32), "id_card": os.urandom(32)}
    plan = {"phone": keys.get("phone"), "id_card": keys.get("id_card"), "email": keys.get("email")}
    s = Tables(spark, base_dir).shoppers
    enc = encrypt_columns(s, plan, master)
    return enc.select("user_id", "phone_enc", "id_card_enc", "email_enc")


# --------------------------------------------------------------------------- access policies


@dataclass(frozen=True)
class Policy:
    name: str
    priority: int
    effect: str
    groups: tuple[str, ...] | None
    actions: tuple[str, ...] | None
    resource_contains: str | None = None

    def matches(self) -> Column:
        cond = F.lit(True)
        if self.groups is not None:
            cond = cond & F.col("user_group").isin(*self.groups)
        if self.actions is not None:
            cond = cond & F.col("action").isin(*self.actions)
        if self.resource_contains is not None:
            cond = cond & F.col("resource").contains(self.resource_contains)
        return F.coalesce(cond, F.lit(False))


# The role policies of the data platform, highest priority first.
ROLE_POLICIES = (
    Policy("deny_secure", 100, "DENY", None, None, "secure"),
    Policy("deny_intern_change", 90, "DENY", ("intern",), ("write", "delete", "admin")),
    Policy("allow_read", 50, "ALLOW", ("analyst", "auditor"), ("read",)),
    Policy("allow_read_write", 40, "ALLOW", ("engineer", "etl", "admin"), ("read", "write")),
    Policy("allow_admin", 30, "ALLOW", ("admin",), None),
)


def _first_match(policies, effect: str) -> Column:
    out = F.lit(None).cast("string")
    for p in sorted((p for p in policies if p.effect == effect), key=lambda p: p.priority):
        out = F.when(p.matches(), F.lit(p.name)).otherwise(out)
    return out


def decide(requests: DataFrame, policies=ROLE_POLICIES) -> DataFrame:
    """Add ``decision`` and ``policy``: any matching DENY wins, then ALLOW, else
    deny; the policy named is the highest-priority match of the deciding effect.
    Policies compile to column expressions, so no join is needed."""
    deny, allow = _first_match(policies, "DENY"), _first_match(policies, "ALLOW")
    return requests.withColumns({
        "decision": F.when(deny.isNotNull(), "deny").when(allow.isNotNull(), "allow").otherwise("deny"),
        "policy": F.coalesce(deny, allow),
    })


def access_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access request labelled allowed or denied, with the deciding policy."""
    return decide(Tables(spark, base_dir).access_requests).select("request_id", "decision", "policy")


def write_access_audit(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """One audit row per request with its decision, partitioned by request day."""
    d = decide(Tables(spark, base_dir).access_requests).withColumn("dt", F.to_date("request_time"))
    d.write.mode("overwrite").partitionBy("dt").parquet(out_dir)


def _policy_sql_case() -> str:
    def cond(p: Policy) -> str:
        parts = []
        if p.groups is not None:
            parts.append("user_group IN (" + ", ".join(f"'{g}'" for g in p.groups) + ")")
        if p.actions is not None:
            parts.append("action IN (" + ", ".join(f"'{a}'" for a in p.actions) + ")")
        if p.resource_contains is not None:
            parts.append(f"contains(resource, '{p.resource_contains}')")
        return "coalesce(" + " AND ".join(parts or ["true"]) + ", false)"

    def first(effect):
        ps = sorted((p for p in ROLE_POLICIES if p.effect == effect), key=lambda p: -p.priority)
        return "CASE " + " ".join(f"WHEN {cond(p)} THEN '{p.name}'" for p in ps) + " END"

    return first("DENY"), first("ALLOW")


_DENY_SQL, _ALLOW_SQL = _policy_sql_case()

ACCESS_DECISIONS_SQL = f"""
WITH d AS (SELECT *, {_DENY_SQL} AS deny_p, {_ALLOW_SQL} AS allow_p FROM access_requests)
SELECT request_id, CASE WHEN deny_p IS NOT NULL THEN 'deny' WHEN allow_p IS NOT NULL THEN 'allow' ELSE 'deny' END
       AS decision, coalesce(deny_p, allow_p) AS policy FROM d
"""


def access_anomalies(spark: SparkSession, base_dir: str, max_denials: int = 10,
                     max_requests: int = 100) -> DataFrame:
    """Principals with more than ten denials or a hundred requests in a minute."""
    d = decide(Tables(spark, base_dir).access_requests)
    g = d.groupBy("principal", F.window("request_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("decision") == "deny").alias("denials"))
    hot_d, hot_r = F.col("denials") > max_denials, F.col("requests") > max_requests
    return g.filter(hot_d | hot_r).select(
        "principal", F.col("w.start").alias("window_start"), "requests", "denials",
        F.when(hot_d & hot_r, "both").when(hot_d, "denials").otherwise("requests").alias("reason"))


ACCESS_ANOMALIES_SQL = f"""
WITH d AS (SELECT *, {_DENY_SQL} AS deny_p, {_ALLOW_SQL} AS allow_p FROM access_requests),
g AS (SELECT principal, time_bucket(INTERVAL 1 MINUTE, request_time) AS window_start, count(*) AS requests,
             count(*) FILTER (WHERE deny_p IS NOT NULL OR allow_p IS NULL) AS denials FROM d GROUP BY 1, 2)
SELECT principal, window_start, requests, denials,
       CASE WHEN denials > 10 AND requests > 100 THEN 'both' WHEN denials > 10 THEN 'denials' ELSE 'requests' END
         AS reason
FROM g WHERE denials > 10 OR requests > 100
"""


def compliance_report(spark: SparkSession, base_dir: str, flag_above: float = 0.3) -> DataFrame:
    """Allowed and denied counts and shares per service and overall."""
    d = decide(Tables(spark, base_dir).access_requests)
    g = d.groupingSets([["service"], []], "service").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("decision") == "allow").alias("allowed"),
        F.count_if(F.col("decision") == "deny").alias("denied"))
    share = ratio(F.col("denied"), F.col("requests"))
    return g.select(F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("service")).alias("service"),
                    "requests", "allowed", "denied", share.alias("deny_share"),
                    F.coalesce(share > flag_above, F.lit(False)).alias("flagged"))


def top_denied_principals(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    d = decide(Tables(spark, base_dir).access_requests).filter(F.col("decision") == "deny")
    per = d.groupBy("principal").agg(F.count(F.lit(1)).alias("denied"))
    return top_k(per, [F.col("denied").desc(), F.col("principal").asc()], n)


def top_deciding_policies(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    d = decide(Tables(spark, base_dir).access_requests).filter(F.col("policy").isNotNull())
    per = d.groupBy("policy").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(per, [F.col("requests").desc(), F.col("policy").asc()], n)


COMPLIANCE_REPORT_SQL = f"""
WITH d AS (SELECT service, CASE WHEN {_DENY_SQL} IS NOT NULL THEN 'deny' WHEN {_ALLOW_SQL} IS NOT NULL
                                THEN 'allow' ELSE 'deny' END AS decision FROM access_requests),
g AS (SELECT coalesce(service, 'ALL') AS service, count(*) AS requests,
             count(*) FILTER (WHERE decision = 'allow') AS allowed,
             count(*) FILTER (WHERE decision = 'deny') AS denied
      FROM d GROUP BY GROUPING SETS ((service), ()))
SELECT *, denied::DOUBLE / requests AS deny_share, denied::DOUBLE / requests > 0.3 AS flagged FROM g
"""


@dataclass(frozen=True)
class ViewPolicy:
    """What a role sees of a table: a row filter, masked and hidden columns."""
    role: str
    row_filter: Column | None = None
    masks: tuple[tuple[str, str], ...] = ()
    hidden: tuple[str, ...] = ()


def secure_view(df: DataFrame, role: str, policies) -> DataFrame:
    """The table as ``role`` may see it: rows filtered, columns masked by type
    (``phone``, ``email``, ``name``, ...) and hidden columns dropped.  A role
    without a policy sees nothing."""
    policy = next((p for p in policies if p.role == role), None)
    if policy is None:
        return df.limit(0)
    out = df.filter(F.coalesce(policy.row_filter, F.lit(False))) if policy.row_filter is not None else df
    for col, kind in policy.masks:
        out = out.withColumn(col, m.MASKS[kind](F.col(col)))
    return out.drop(*policy.hidden)
