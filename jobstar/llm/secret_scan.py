"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over trigrams that every match must contain.  The index
lists, for each trigram that any rule asks for, the documents that hold it; intersecting these postings leaves the
candidates, and only they are searched with the expression itself.  A rule without mandatory trigrams (such as long
runs of hexadecimal digits) searches all documents.

The index ignores case, so it can only name too many documents, never too few.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.spans import labels, match_spans, no_spans, of_kind
from jobstar.llm.staging import staged

#: An AND of clauses; a clause is an OR of trigram sets, each of which must be present as a whole.
Query = list[set[frozenset[str]]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long a match or one of its groups must be."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0

    def keeps(self, found: Column) -> Column:
        part = F.regexp_extract(found, self.pattern, self.group) if self.group else found
        return F.length(part) >= self.least


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def strings(token) -> set[str] | None:
    """The few strings that a piece of a parsed expression can match, or None if there are many."""
    kind, value = str(token[0]), token[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v) for _, v in value}
    if kind == "SUBPATTERN":
        return sequence_strings(value[3])
    if kind == "BRANCH":
        options = [sequence_strings(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[1] == 1:
        inner = sequence_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def sequence_strings(tokens) -> set[str] | None:
    """The few strings that a sequence of pieces can match, or None."""
    out = {""}
    for token in tokens:
        options = strings(token)
        if options is None or len(out) * len(options) > 64:
            return None
        out = {a + b for a, b in product(out, options)}
    return out


def trigram_query(pattern: str) -> Query:
    """Trigrams (lower case) that any match must contain; empty if none are mandatory."""
    clauses, current = [], {""}

    def close() -> None:
        if min(map(len, current)) >= 3:
            sets = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in current}
            clauses.append({s for s in sets if not any(other < s for other in sets)})

    for token in expressions.parse(pattern):
        options = strings(token)
        if options is not None and len(current) * len(options) <= 64:
            current = {a + b for a, b in product(current, options)}
        else:
            close()
            current = {""}
    close()
    return clauses


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, doc_id) for each of the given trigrams that a text holds."""
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), t) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_id, rules): the rules whose trigram query a document's postings satisfy."""
    def satisfied(query: Query) -> Column:
        return reduce(Column.__and__, (reduce(Column.__or__, (
            F.size(F.array_except(F.array(*map(F.lit, sorted(t))), "held")) == 0 for t in clause)) for clause in query))

    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    rules = F.array_compact(F.array(*[F.when(satisfied(q), name) for name, q in queries.items()]))
    return held.select("doc_id", rules.alias("rules")).where(F.size("rules") > 0)


def secrets(documents: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``documents`` (doc_id, text).

    ``spans`` lists kind:start:end of all secrets by start, comma-joined; ``base_sha256`` digests those of the base rules.
    A NULL text has no secrets.  Repeated rows each give a row, also if they share a doc_id but not a text.
    """
    rules = [*BASE_RULES, *more_rules]
    queries = {rule.name: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for s in clause for t in s})
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = staged(postings(texts, trigrams), "trigram-postings")
    named = staged(candidates(index, queries), "secret-candidates").withColumnRenamed("doc_id", "_id")
    spans = [F.when(F.array_contains("rules", rule.name) if rule.name in queries else F.col("text").rlike(rule.pattern),
                    match_spans(F.col("text"), rule.pattern, kind, rule.name, rule.keeps)).otherwise(no_spans())
             for kind, rule in enumerate(rules)]
    found = (texts.join(named, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
             .select("doc_id", F.array_sort(F.concat(*spans)).alias("found")))
    base = F.filter("found", lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", *[of_kind(F.col("found"), kind).alias(f"n_{rule.name}") for kind, rule in enumerate(BASE_RULES)],
                           F.sha2(labels(base), 256).alias("base_sha256"), labels(F.col("found")).alias("spans"))
