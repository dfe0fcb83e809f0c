"""Secrets in texts, found through an inverted index of trigrams.

From each rule's regex follows a Boolean query on trigrams: every match of
``token *=`` holds ``tok``, ``oke`` and ``ken``.  The index lists the
documents of each trigram that a query names; intersecting its lists gives the
rule's candidates, and only their texts are matched with the regex.  A rule
without mandatory trigrams, such as a run of hexadecimal digits, scans all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.spans import SPANS, digest, listing, marks, match_spans
from mercata.sources.tables import read_table

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``regex`` whose part that ``value`` matches
    from its end backwards (the whole match if empty) has ``least`` characters."""

    kind: str
    regex: str
    least: int = 1
    value: str = ""


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6,
         r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
)

Query = frozenset[frozenset[str]]
ALWAYS: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    product = frozenset(x | y for x in a for y in b)
    return product if len(product) <= MOST_STRINGS else a


def _trigrams(strings: set[str]) -> Query:
    if any(len(s) < 3 for s in strings):
        return ALWAYS
    return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def _analyse(parts) -> tuple[set[str] | None, Query]:
    """The strings that a parsed regex matches, if they are few, and the
    trigrams that its matches hold, as alternatives of sets."""
    strings, query, exact = {""}, ALWAYS, True
    for code, value in parts:
        name, own, needs = str(code), None, ALWAYS
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(c) == "LITERAL" for c, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own, needs = _analyse(value[-1])
        elif name == "BRANCH":
            found = [_analyse(branch) for branch in value[1]]
            own = None if any(s is None for s, _ in found) else set().union(*[s for s, _ in found])
            needs = frozenset().union(*[q if s is None else _trigrams(s) for s, q in found])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            inside, inner_needs = _analyse(inner)
            needs = inner_needs if least else ALWAYS
            if inside is not None and most == 1:
                own = inside | (set() if least else {""})
            elif inside is not None and least == most and len(inside) == 1:
                own = {s * least for s in inside}
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            own = {""}
        if own is not None and len(own) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            query, strings, exact = _both(_both(query, _trigrams(strings)), needs), {""}, False
    return (strings, query) if exact else (None, _both(query, _trigrams(strings)))


def trigram_query(regex: str) -> Query:
    """Alternatives of lower-case trigram sets, one of which every match holds;
    one empty set means that nothing is mandatory."""
    strings, query = _analyse(_parser.parse(regex))
    return query if strings is None else _trigrams(strings)


def trigram_index(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, key)`` of the given trigrams, letters folded to lower case."""
    low = F.lower(F.col(text))
    held = F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), F.col(key).alias("key"))


def _holds(found: Column, query: Query) -> Column:
    return reduce(lambda a, b: a | b, [
        F.size(F.array_intersect(found, F.array(*[F.lit(t) for t in sorted(s)]))) == len(s) for s in query])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: for each rule an array of its spans.

    All columns and rows stay, whatever the columns are called; one named
    ``secrets`` is replaced.  A null or empty text has no secrets.  Rows with
    equal keys share index entries, which only adds candidates; a null key is a
    key of its own.
    """
    queries = {r.kind: trigram_query(r.regex) for r in rules}
    queries = {kind: query for kind, query in queries.items() if frozenset() not in query}
    plain = F.coalesce(F.col("_row")[text].cast("string"), F.lit(""))
    postings = trigram_index(docs, key, text, sorted({t for q in queries.values() for s in q for t in s}))
    # At most as many trigrams as the rules name gather in one row.
    held = postings.groupBy(F.col("key").alias("_key")).agg(F.collect_set("trigram").alias("_held"))
    candidates = held.select("_key", F.array_compact(F.array(*[
        F.when(_holds(F.col("_held"), query), F.lit(kind)) for kind, query in queries.items()])).alias("_rules"))
    # The candidates have no bound, so both sides are always shuffled.
    joined = docs.select(F.struct("*").alias("_row")).join(
        candidates.filter(F.size("_rules") > 0).hint("merge"), F.col("_row")[key].eqNullSafe(F.col("_key")), "left")

    def spans(rule: Rule) -> Column:
        found = match_spans(plain, rule.regex)
        if rule.kind in queries:
            found = F.when(F.array_contains("_rules", rule.kind), found).otherwise(F.array().cast(SPANS))
        value = (lambda s: F.regexp_replace(s["value"], rule.value, "")) if rule.value else (lambda s: s["value"])
        return F.filter(found, lambda s: F.char_length(value(s)) >= rule.least).alias(rule.kind)

    return joined.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "secrets"],
                         F.struct(*[spans(r) for r in rules]).alias("secrets"))


def redact(docs: DataFrame, text: str = "text", secrets: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with every stretch covered by secrets replaced by ``mark``."""
    fields = docs.schema[secrets].dataType.names
    spans = F.sort_array(F.concat(*[marks(F.col(secrets)[f], 0) for f in fields]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), so_far["at"] + 1, s["start"] - so_far["at"])
        parts = F.when(s["start"] >= so_far["at"], F.concat(so_far["parts"], F.array(gap, F.lit(mark)))).otherwise(
            so_far["parts"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), parts.alias("parts"))

    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col(text), s["at"] + 1, F.char_length(F.col(text))))))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every whole document: counts, the places of all of them and a
    checksum of the places of the three general kinds."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in RULES]
    all_marks = F.concat(*[marks(F.col("secrets")[k], i) for i, k in enumerate(kinds)])
    general = F.concat(*[marks(F.col("secrets")[k], i) for i, k in enumerate(kinds[:3])])
    return found.select("doc_id", *[F.size(F.col("secrets")[k]).cast("bigint").alias(f"n_{k}") for k in kinds[:3]],
                        digest(listing(general, kinds)).alias("base_sha256"), listing(all_marks, kinds).alias("spans"))
