"""Secret scanning: regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over the three-letter
strings that any match has to contain.  An inverted index from trigram to
documents answers the queries by intersecting postings, and only the
documents that survive a rule's query are searched with its expression.  A
rule without mandatory trigrams, such as a run of hex digits, searches every
document.  Everything runs as built-in functions.

The index is folded to lower case, so one index serves rules that ignore case
as well; it may let through a few more documents, never fewer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates from left to right without overlap.

    Those whose group ``group`` has under ``least`` characters are dropped.
    ``screen`` is a cheaper test that every text with a lasting match passes.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    screen: str | None = None


BASE_RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=8),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]+", least=32, screen="[0-9a-f]{32}"),
]

#: Published formats of provider tokens and key files.
PROVIDER_RULES = [
    SecretRule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("stripe", r"[sr]k_live_[0-9A-Za-z]{20,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

#: Matches that are placed in one go.
BLOCK = 256

#: Largest set of characters of which each becomes an alternative.
SMALL_SET = 8

Query = frozenset  # of alternatives, each a frozenset of trigrams that all have to occur


def trigram_query(pattern: str) -> Query:
    """Alternatives of lower-case trigrams, one of which any match of ``pattern`` contains whole.

    An alternative without trigrams means that the pattern gives no guarantee.
    """
    return _strings_query(_walk(regex_parser.parse(pattern)))


def _strings_query(alternatives: list[list[str]]) -> Query:
    return frozenset(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)) for runs in alternatives)


def _walk(tree) -> list[list[str]]:
    """Alternatives, each the runs of literal text found in order; runs break at anything open."""
    ways: list[list[str]] = [[""]]

    def follow(parts: list[list[str]]) -> None:
        nonlocal ways
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in parts]

    for kind, value in tree:
        if kind is op.LITERAL:
            follow([[chr(value).lower()]])
        elif kind is op.IN and len(value) <= SMALL_SET and all(k is op.LITERAL for k, _ in value):
            follow([[chr(c).lower()] for _, c in value])
        elif kind is op.SUBPATTERN:
            follow(_walk(value[-1]))
        elif kind is op.BRANCH:
            follow([way for branch in value[1] for way in _walk(branch)])
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            follow([[""], *_walk(value[2])])
        elif kind is op.MAX_REPEAT and value[0] >= 1:
            follow([[*way, ""] for way in _walk(value[2])])
        else:
            follow([["", ""]])
    return ways


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index, one row (trigram, document id) per trigram that a text contains."""
    folded = docs.select(F.col(id_col).alias("_id"), F.lower(text_col).alias("_folded"))
    found = F.array_compact(F.array(*[F.when(F.contains("_folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("_id", F.explode(found).alias("trigram"))


def _spans(rule: SecretRule, text: str) -> Column:
    """Matches of a rule as an array of (start, end), counted in code points."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # The text between the matches gives their places: each starts after all earlier pieces and matches.
    gaps = F.split(text, rule.pattern, -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.arrays_zip(found.alias("m"), checked.alias("c")),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["m"]).alias("n"),
                                               (F.length(m["c"]) >= rule.least).alias("ok")))

    def add(acc: Column, s: Column) -> Column:
        start = acc["at"] + s["gap"]
        span = F.struct(start.alias("start"), (start + s["n"]).alias("end"))
        return F.struct((start + s["n"]).alias("at"),
                        F.when(s["ok"], F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    def place(at: Column, some: Column) -> Column:
        state = F.struct(at.alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
        return F.aggregate(some, state, add, lambda acc: acc["spans"])

    # Each step copies the spans before it, so long lists are placed in blocks, each from where it starts.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")),
                         lambda i: F.slice(steps, i * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(found) <= BLOCK, place(F.lit(0), steps)).otherwise(_in_blocks(blocks, place))


def _in_blocks(blocks: Column, place) -> Column:
    """Places the matches of every block, which starts where the lengths of all earlier ones end."""
    length = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, s: n + s["gap"] + s["n"]))
    starts = F.aggregate(length, F.array(F.lit(0)), lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n))
    return F.flatten(F.zip_with(F.slice(starts, F.lit(1), F.size(blocks)), blocks, place))


def find_secrets(docs: DataFrame, rules: list[SecretRule] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, order, kind, end).

    Spans come by start, then in the order of the rules; ends are exclusive.
    Null and empty texts have none.  Rows that share an id are searched one by
    one, rows without an id too.  Other columns of ``docs`` are ignored.
    """
    rules = BASE_RULES + PROVIDER_RULES if rules is None else rules
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    indexed = sorted({t for q in queries.values() if frozenset() not in q for way in q for t in way})
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    if indexed:
        postings = trigram_postings(docs, indexed, id_col, text_col)
        hits = postings.groupBy("_id").agg(F.collect_set("trigram").alias("_trigrams"))
        texts = (texts.alias("t").join(hits.alias("h"), F.col("t._id").eqNullSafe(F.col("h._id")), "left")
                 .select("t._id", "t._text", F.coalesce("h._trigrams", F.array().cast("array<string>")).alias("_trigrams")))
    else:
        texts = texts.withColumn("_trigrams", F.array().cast("array<string>"))

    def candidate(rule: SecretRule) -> Column:
        ways = [reduce(lambda a, b: a & b, [F.array_contains("_trigrams", t) for t in sorted(way)], F.lit(True))
                for way in sorted(queries[rule.name], key=sorted)]
        # A quick look for one match spares most texts the work of placing all of them.
        return reduce(lambda a, b: a | b, ways) & F.col("_text").rlike(rule.screen or rule.pattern)

    def labelled(order: int, rule: SecretRule) -> Column:
        spans = F.transform(_spans(rule, "_text"), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.name).alias("kind"), s["end"].alias("end")))
        return F.when(candidate(rule), spans).otherwise(
            F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))

    return texts.select(F.col("_id").alias(id_col), F.array_sort(F.concat(*[labelled(k, r) for k, r in enumerate(rules)])).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
