"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression is analysed once for the trigrams that every
match must hold. Their postings are intersected into candidate documents, and
only those are searched with the expression itself. A rule without mandatory
trigrams is searched in every document. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``group`` of each match must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<start:int,rank:int,kind:string,stop:int>>"
#: Alternatives followed at once; a longer list is cut into two requirements.
_MOST_ALTERNATIVES = 16


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match holds: all clauses, each with all trigrams of one alternative.

    Trigrams are lower case. An empty list means that nothing is mandatory.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(run: list[str]) -> None:
        options = [frozenset(text[i : i + 3].lower() for i in range(len(text) - 2)) for text in run]
        if run and all(options):
            clauses.append(sorted(set(options), key=sorted))

    def strings(items) -> list[str] | None:
        """All texts that ``items`` can match, or None if they are open or too many."""
        texts = [""]
        for code, value in items:
            if (more := choices(code, value)) is None or len(texts) * len(more) > _MOST_ALTERNATIVES:
                return None
            texts = [a + b for a, b in product(texts, more)]
        return texts

    def choices(code, value) -> list[str] | None:
        if code is op.LITERAL:
            return [chr(value)]
        if code is op.SUBPATTERN:
            return strings(value[3])
        if code is op.IN and all(kind is op.LITERAL for kind, _ in value):
            return [chr(letter) for _, letter in value]
        if code is op.BRANCH:
            each = [strings(branch) for branch in value[1]]
            return None if None in each else [text for texts in each for text in texts]
        if code is op.MAX_REPEAT and value[1] == 1:
            once = strings(value[2])
            return once if value[0] or once is None else ["", *once]
        return None

    run: list[str] = []
    for code, value in regex_parser.parse(pattern):
        more = choices(code, value)
        if more is None or len(run or [""]) * len(more) > _MOST_ALTERNATIVES:
            close(run)
            run = more or []
        else:
            run = [a + b for a, b in product(run or [""], more)]
    close(run)
    return clauses


def candidates(docs: DataFrame, key: str, queries: dict[str, list]) -> DataFrame:
    """Documents whose trigrams satisfy a query: ``key`` and the array ``kinds``.

    The index has a posting for each needed trigram of each document; its
    postings are intersected and united per document as the queries say.
    """
    needed = sorted({gram for clauses in queries.values() for options in clauses for grams in options for gram in grams})
    lowered = docs.select(key, F.lower("text").alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(gram)), F.lit(gram)) for gram in needed]))
    postings = lowered.select(key, F.explode(held).alias("_gram"))
    has = {gram: F.max(F.col("_gram") == gram) for gram in needed}
    listed = postings.groupBy(key).agg(*[column.alias(f"_{i}") for i, column in enumerate(has.values())])
    found = {gram: F.col(f"_{i}") for i, gram in enumerate(has)}

    def met(clauses) -> Column:
        every = F.lit(True)
        for options in clauses:
            some = F.lit(False)
            for grams in options:
                each = F.lit(True)
                for gram in sorted(grams):
                    each = each & found[gram]
                some = some | each
            every = every & some
        return every

    kinds = F.array_compact(F.array(*[F.when(met(clauses), F.lit(kind)) for kind, clauses in queries.items()]))
    return listed.select(key, kinds.alias("kinds")).where(F.size("kinds") > 0)


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Start and end (code points) of each match that is long enough."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(between.alias("between"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["between"])
        stop = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        spans = F.when(F.length(part["value"]) >= max(1, rule.least), F.concat(done["spans"], F.array(span)))
        return F.struct(stop.alias("at"), spans.otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done["spans"])


def with_secret_spans(docs: DataFrame, column: str, rules: tuple[SecretRule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """Add ``column``: the spans of all secrets in ``text``, by start, then in rule order.

    NULL and empty texts have none. All rows and columns are kept; rows that
    share a key are candidates together and searched one by one.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    listed = candidates(docs, key, {kind: clauses for kind, clauses in queries.items() if clauses})
    listed = listed.select(F.col(key).alias("_key"), F.col("kinds").alias("_kinds"))
    joined = docs.join(listed, docs[key].eqNullSafe(listed["_key"]), "left")
    text, none = F.coalesce("text", F.lit("")), F.lit([]).cast(SPANS)
    found = []
    for rank, rule in enumerate(rules):
        wanted = text.rlike(rule.pattern)
        if queries[rule.kind]:
            wanted = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & wanted
        found.append(F.when(wanted, _rule_spans(text, rule, rank)).otherwise(none))
    return joined.withColumn(column, F.array_sort(F.concat(*found))).drop("_key", "_kinds")


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end of every secret of every document."""
    return with_secret_spans(docs.select("doc_id", "text"), "secrets", rules).select("doc_id", "secrets")


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask`` and ``n_chars`` counted anew."""
    marked = with_secret_spans(docs, "_secrets", rules)
    text = F.col("text")
    rest = lambda at: F.substring(text, at + 1, F.length(text))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        piece = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(F.concat(done["text"], piece, F.lit(mask)).alias("text"), span["stop"].alias("at"))
        inside = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["stop"]).alias("at"))
        return F.when(span["start"] >= done["at"], new).otherwise(inside)

    clean = F.aggregate("_secrets", start, step, lambda done: F.concat(done["text"], rest(done["at"])))
    marked = marked.withColumn("text", F.when(F.size("_secrets") > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return marked.select(*docs.columns)
