"""Heuristic quality rules, compiled from a threshold table into one projection.

Every measure is an expression over built-in functions, so a corpus is judged
in a single scan without a shuffle and without leaving generated code.  The
rules are data: each names a measure and the range it has to lie in, and a
document is kept if it breaks none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import is_blank, words

WINDOW = 5

#: Languages that ``STOP_WORDS`` has words of.
LISTED = ["en", "de", "fr", "es"]

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "it", "for", "was", "on", "this",
    "der", "die", "das", "und", "den", "dem", "des", "ist", "mit", "von", "zu", "ein", "eine", "nicht", "auf",
    "le", "la", "les", "et", "de", "du", "un", "une", "est", "dans", "pour", "que", "qui", "par", "sur",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "no", "su", "para", "al", "lo", "como",
]


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule if ``measure`` lies outside ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("too_long", "n_words", most=1_000_000),
    Rule("word_length", "mean_word_length", least=2, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("few_stop_words", "stop_word_ratio", least=0.02),
    Rule("repeated_lines", "duplicate_line_ratio", most=0.3),
    Rule("bullet_lines", "bullet_line_ratio", most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
]


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _window_hashes(ws: Column) -> Column:
    """One hash per window of consecutive words; ``ws`` holds at least one window."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    # The one-element array binds the word hashes to a name, so they are computed once.
    return F.get(F.transform(F.array(F.transform(ws, lambda w: F.xxhash64(w))), windows), F.lit(0))


def _repeated_window_words(starts: str) -> Column:
    """Words covered by the windows that start at ``starts``, an ascending array."""
    last = F.size(starts) - 1
    gains = F.transform(starts, lambda p, k: F.when(
        k < last, F.least(F.lit(WINDOW), F.get(F.col(starts), k + 1) - p)).otherwise(F.lit(WINDOW)))
    return F.aggregate(gains, F.lit(0), lambda a, b: a + b).cast("long")


def _has_stop_words(text: Column, lang: Column) -> Column:
    """Whether the stop words suit a text: by its label, and by its script, which must be mostly Latin."""
    latin = F.regexp_count(text, F.lit(r"\p{IsLatin}+")) >= F.regexp_count(text, F.lit(r"[\p{L}&&[^\p{IsLatin}]]+"))
    return F.coalesce(F.lower(F.substring(lang, 1, 2)).isin(LISTED), F.lit(True)) & latin


def measure_quality(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                    lang_col: str | None = None) -> DataFrame:
    """The ``keep`` columns with the counts and ratios that the rules refer to.

    A null text counts as an empty one: all counts and ratios are 0.  Other
    columns of ``docs`` are ignored, whatever their names, and repeated rows
    are measured one by one.  ``stop_word_ratio`` is null, and breaks no rule,
    where the text's language has no stop words here.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ids = [F.col(c) for c in keep]
    lang = F.col(lang_col) if lang_col else F.lit(None).cast("string")
    base = docs.select(*ids, text.alias("_text"), _has_stop_words(text, lang).alias("_listed"), words(text).alias("_words"),
                       F.filter(F.split(text, "\n"), lambda x: ~is_blank(x)).alias("_lines"))
    base = base.withColumn("_hashes", F.when(F.size("_words") >= WINDOW, _window_hashes(F.col("_words"))).otherwise(
        F.array().cast("array<bigint>")))
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    base = base.withColumn("_ordered", ordered)
    at = lambda i: F.get(F.col("_ordered"), i)["h"]
    same = lambda x, k: F.coalesce(x["h"] == at(k), F.lit(False))
    twins = F.filter("_ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    base = base.withColumn("_starts", F.sort_array(F.transform(twins, lambda x: x["i"])))
    n_lines, n_words = F.size("_lines"), F.size("_words").cast("long")
    counted = base.select(
        *keep, n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_starts").isNull(), F.lit(0)).otherwise(_repeated_window_words("_starts"))
        .cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        n_lines.cast("long").alias("n_lines"), "_listed",
        F.size(F.filter("_lines", lambda x: F.ltrim(x).rlike(r"^[-*•]"))).alias("_bullets"),
        F.size(F.filter("_lines", lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$"))).alias("_ellipses"))
    ratios = {
        "mean_word_length": ("word_chars", "n_words"), "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"), "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("_bullets", "n_lines"), "ellipsis_line_ratio": ("_ellipses", "n_lines"),
    }
    measured = counted.withColumns({k: _ratio(F.col(a), F.col(b)) for k, (a, b) in ratios.items()})
    return measured.withColumn("stop_word_ratio", F.when(F.col("_listed"), F.col("stop_word_ratio"))).drop(
        "_bullets", "_ellipses", "_listed")


def broken_rules(rules: list[Rule]) -> Column:
    """Names of the rules that a measured document breaks, as an array."""
    def broken(r: Rule) -> Column:
        c = F.col(r.measure)
        tests = ([c < r.least] if r.least is not None else []) + ([c > r.most] if r.most is not None else [])
        return reduce(lambda a, b: a | b, tests, F.lit(False))
    return F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, text_col: str = "text",
                  keep: tuple[str, ...] = ("doc_id",), lang_col: str | None = None) -> DataFrame:
    """Measures of every document, the rules it breaks and whether it stays.

    ``base_failed`` marks documents of under ten words, or with over a fifth of
    their words in repeated five-word windows; they never stay.
    """
    measured = measure_quality(docs, text_col, keep, lang_col)
    return (measured
            .withColumn("base_failed", (F.col("n_words") < 10)
                        | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20))
            .withColumn("broken_rules", broken_rules(RULES if rules is None else rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))
