"""Finding benchmark passages in a corpus with spaced seeds.

A seed is a mask that looks at six of up to eleven consecutive words.  The hash
of these words is looked up for every position of every document, so a passage
is still found if words that the mask ignores were replaced.  Each hit puts a
document and a benchmark item next to each other, and their words are compared:
four in five have to agree, over the whole item or over any fifteen words of it.
The three masks are chosen so that at least one of them fits every such passage,
wherever the replaced words are.

The benchmark's hashes are sent to every task in blocks of bounded size.  Hits
are reduced to the distinct places at which an item may begin, without any
text; the words join them once per document.  So a text of one word over and
over costs no more than its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.row_keys import row_key
from marquee.sources.storage import cut_lineage

#: Places that each mask looks at.  One of them at least avoids any 2 of 12, 3 of 15, 4 of 20 and 5 of 25 words.
MASKS = [(0, 1, 2, 4, 5, 6), (0, 3, 5, 6, 7, 8), (0, 1, 2, 3, 7, 10)]
#: Shortest item of which words may be replaced.
SPAN = 12
SHORTEST = 5
OVERLAP = 15
BLOCK_SEEDS = 1_000_000
#: Words of a text that are looked up together.
PART = 256


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text; anything but letters and digits separates words."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(plain, " "), lambda w: F.xxhash64(w)))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda x, y: x + y)


def _hits(words: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """Rows (keys, i, seed): at every place ``i``, one hash per mask that fits and one per whole short length."""
    def at(number: int, span: int, places, least: int = 0) -> Column:
        fits = (F.col("k") + span <= F.size("_part")) & (F.col("_n") >= least)
        return F.when(fits, F.xxhash64(F.lit(number), *[F.get("_part", F.col("k") + p) for p in places]))
    seeds = F.array(*[at(m, places[-1] + 1, places, SPAN) for m, places in enumerate(MASKS)],
                    *[at(100 + n, n, range(n)) for n in lengths])
    # Places carry a short part of the text with them, so each costs the same in a text of any length.
    overlap = max(SPAN, *lengths, 0) - 1
    parts = F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(PART)), lambda start: F.struct(
        start.alias("start"), F.slice("words", start + 1, F.lit(PART + overlap)).alias("part")))
    return (words.where(F.size("words") >= SHORTEST).select(*keys, F.size("words").alias("_n"), F.explode(parts).alias("_p"))
            .select(*keys, "_n", F.col("_p.start").alias("_start"), F.col("_p.part").alias("_part"))
            .select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(PART), F.size("_part")) - 1)).alias("k"))
            .select(*keys, (F.col("_start") + F.col("k")).alias("i"), F.explode(seeds).alias("seed")).where("seed is not null"))


def _best_place(places: str, words: Column, item_words: str) -> Column:
    """Of the places at which the item may begin, the one with most shared words: (shared, sure, -place); null if none will do."""
    n = F.size(item_words)
    part = F.least(n, F.lit(OVERLAP))

    def judge(same: Column, place: Column) -> Column:
        shared = _total(same)
        in_part = F.exists(F.sequence(F.lit(1), n - part + 1), lambda k: _total(F.slice(same, k, part)) * 5 >= part * 4)
        return F.struct(shared.alias("shared"), ((shared * 5 >= n * 4) | ((shared * 5 >= part * 4) & in_part)).alias("sure"),
                        (-place).alias("p"))

    def check(own: Column, place: Column) -> Column:
        same = F.transform(item_words, lambda w, k: F.coalesce(F.get(own, k + place) == w, F.lit(False)).cast("int"))
        return F.get(F.transform(F.array(same), lambda s: judge(s, place)), F.lit(0))
    # The one-element array binds the words to a name, so they are hashed once.
    judged = F.get(F.transform(F.array(words), lambda own: F.transform(places, lambda p: check(own, p))), F.lit(0))
    return F.array_max(F.filter(judged, lambda c: c["sure"]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: id, item, item_words, shared_words, first_word.

    ``shared_words`` counts the item's words that the document has in the same
    places, ``first_word`` is the place of the item's first word in the
    document (below 0 if the document has the item's later part only).  Items
    of five to eleven words are found only whole and unchanged; shorter ones,
    null and empty texts are never found.  Rows that share id and text count as
    one document, all others as documents of their own.
    """
    items = cut_lineage(benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
                        .where(F.size("words") >= SHORTEST).distinct())
    lengths = [r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct()
               .orderBy("n").collect()]
    seeds = _hits(items, ["item", "words"], lengths)
    # A short item is looked up whole, not by its parts.
    own_length = F.when(F.size("words") < SPAN, F.col("i") == 0).otherwise(F.lit(True))
    seeds = cut_lineage(seeds.where(own_length).select("seed", "item", F.col("i").alias("j"),
                                                       F.xxhash64("words").alias("version")))
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    hashed = texts.select("key", word_hashes(F.col("text")).alias("words"))
    blocks = max(1, -(-seeds.count() // BLOCK_SEEDS))
    found = [_hits(hashed, ["key"], lengths).join(F.broadcast(seeds.where(F.pmod("seed", F.lit(blocks)) == b)), "seed")
             .select("key", "item", "version", (F.col("i") - F.col("j")).alias("place"))
             for b in range(blocks)]
    places = cut_lineage(reduce(DataFrame.unionByName, found).groupBy("key", "item", "version")
                         .agg(F.collect_set("place").alias("places")))
    versions = items.select(F.col("item").alias("_item"), F.col("words").alias("item_words"), F.xxhash64("words").alias("version"))
    pairs = places.join(versions, "version").where(F.col("item").eqNullSafe(F.col("_item")))
    checked = (texts.join(pairs, "key")
               .select("key", "item", F.size("item_words").alias("n"),
                       _best_place("places", word_hashes(F.col("text")), "item_words").alias("best"))
               .where("best is not null"))
    return (checked.groupBy("key", "item").agg(F.max(F.struct("best.shared", F.col("n").alias("item_words"), "best.p")).alias("m"))
            .select(F.col("key.id").alias(id_col), F.col("item").alias(item_col), "m.item_words",
                    F.col("m.shared").alias("shared_words"), (-F.col("m.p")).alias("first_word")))
