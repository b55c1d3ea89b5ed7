"""The most similar films of every film, by the genres, directors and actors they share.

Comparing all films that share a trait would compare nearly all with all.
Films are compared in *blocks* instead, each of which holds all films that have a
certain set of traits:

* A block starts from one trait.  With up to ``COMMON`` films all of them are compared, in one task.
* A larger one is left to the blocks of one trait more, taken from the more common ones of each film.

Two films thus meet in a block, or all that they share is the set of a larger
one.  The films of such a set are equally good partners or better, so the first
few of the heaviest such set stand for all.  Nothing is estimated: the films
left out can only tie with those found.  Films with the same traits are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.tokens import split_tokens
from marquee.plans.staging import UNKNOWN
from marquee.sources.storage import cut_lineage

TRAIT_LISTS = ["genres_raw", "director_raw", "actors_raw"]
COMMON = 2000
#: Weights are whole numbers of this size, so that a sum is the same in any order.
UNIT = 2.0 ** 44
FOUND = "c long, found array<struct<behind: long, other: long>>"


def film_traits(films: DataFrame, n: int) -> DataFrame:
    """Rows (film, traits) of films that share a trait, from rows (film, names); ``n`` is the number of films.

    A trait is the number of films that have it, times 2 ** 32, plus a number of its own; the rarest come first.
    Traits of a single film or of all films add nothing to a score and are left out.
    """
    single = films.select("film", F.explode("names").alias("name"))
    counts = cut_lineage(single.groupBy("name").agg(F.count("*").alias("films")).where(F.col("films").between(2, n - 1))
                         .withColumn("id", F.monotonically_increasing_id()))
    part, row = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    sizes = dict(counts.groupBy(part).count().collect())
    before = np.cumsum([0, *[sizes.get(i, 0) for i in range(max(sizes, default=0))]]).tolist()
    number = row + F.get(F.array(*[F.lit(b).cast("long") for b in before]), part.cast("int"))
    return (single.join(counts.select("name", (F.shiftleft("films", 32) + number).alias("trait")), "name")
            .groupBy("film").agg(F.array_sort(F.collect_list("trait")).alias("traits")))


def _weights(traits: np.ndarray, n: int) -> np.ndarray:
    """ln(films / films having it) of every trait, in whole units."""
    return np.round(np.log(n / (traits >> 32)) * UNIT)


def _rows(c: np.ndarray, found: np.ndarray, behind: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Rows of ``c`` with as many of the pairs (behind, other) as ``found`` tells."""
    pairs = pa.StructArray.from_arrays([pa.array(behind.astype(np.int64)), pa.array(other)], ["behind", "other"])
    ends = np.concatenate(([0], np.cumsum(found))).astype(np.int32)
    return pa.record_batch({"c": pa.array(c), "found": pa.ListArray.from_arrays(pa.array(ends), pairs)})


def _best_of_block(traits: np.ndarray, sizes: np.ndarray, n: int, places: int) -> Iterator[tuple]:
    """Arrays (film, other, score) with the best others of each film of a block; ties by position."""
    each, column, holders = np.unique(traits, return_inverse=True, return_counts=True)
    shared = holders > 1
    used = shared[column]
    has = np.zeros((len(sizes), int(shared.sum())))
    has[np.repeat(np.arange(len(sizes)), sizes)[used], (np.cumsum(shared) - 1)[column[used]]] = 1
    weighed, places = has * _weights(each[shared], n), min(places, len(sizes) - 1)
    for start in range(0, len(sizes), 256):
        score = weighed[start:start + 256] @ has.T
        at = np.arange(len(score))
        score[at, start + at] = -1
        least = np.partition(score, -places, axis=1)[:, -places]
        a, b = np.nonzero(score >= least[:, None])
        order = np.lexsort((b, -score[a, b], a))
        a, b = a[order], b[order]
        first = np.arange(len(a)) - np.searchsorted(a, a) < places
        yield start + a[first], b[first], score[a[first], b[first]]


def best_in_blocks(rows: DataFrame, n: int, places: int) -> DataFrame:
    """Best others of every film within each of its blocks, from rows (key, c, traits)."""
    def compared(block: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        c, lists = block["c"].to_numpy(), block["traits"].combine_chunks()
        traits, sizes = lists.flatten().to_numpy(), np.asarray(lists.value_lengths())
        at, found = np.concatenate(([0], np.cumsum(sizes))), []
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 1:
                found += [(a + i, a + j, s) for i, j, s in _best_of_block(traits[at[a]:at[b]], sizes[a:b], n, places)]
        if found:
            film, other, score = (np.concatenate(x) for x in zip(*found))
            each, counts = np.unique(film, return_counts=True)
            yield _rows(c[each], counts, -score, c[other])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if rows.num_rows:
                key = rows["key"].to_numpy()
                starts = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1))
                yield from compared(rows, starts)
                held = rows.slice(int(starts[-1]))  # the last block may go on in the next batch
        if held is not None:
            yield from compared(held, np.array([0, held.num_rows]))
    return rows.repartition("key").sortWithinPartitions("key", "c").mapInArrow(blocks, FOUND)


def weigh_shared(pairs: DataFrame, n: int) -> DataFrame:
    """Score of given pairs, from rows (c, other, shared traits)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one = np.ones(batch.num_rows, np.int64)
            pair = np.repeat(np.arange(len(one)), np.asarray(batch["shared"].value_lengths()))
            score = np.bincount(pair, _weights(batch["shared"].flatten().to_numpy(), n), len(one))
            yield _rows(batch["c"].to_numpy(), one, -score, batch["other"].to_numpy())
    return pairs.select("c", "other", "shared").mapInArrow(weigh, FOUND)


def _first(rows: DataFrame, key: str, order: str, n: int) -> DataFrame:
    """The first ``n`` rows per key; each task lets only ``n`` of its rows through to the exchange."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def similar_sets(sets: DataFrame, n: int, places: int) -> DataFrame:
    """Rows (c, found) with the best others of all ``sets`` (c, traits) of traits; a set may have several rows."""
    def weight(trait: str) -> Column:
        return F.log(F.lit(n) / F.shiftright(trait, 32))

    rows = sets.select("c", "traits", F.posexplode("traits").alias("at", "trait")).select(
        "c", "traits", "at", F.xxhash64("trait").alias("key"), weight("trait").alias("weight"))
    blocks, large = None, None
    while True:
        # Each of these holds many rows, so they are few.  One that has enough others for every film may be left.
        keys = cut_lineage(rows.groupBy("key").agg(F.count("*").alias("films"))
                           .where(F.col("films") > max(COMMON, places)).select("key"))
        more = not keys.isEmpty()
        small = (rows.join(F.broadcast(keys), "key", "left_anti") if more else rows).select("key", "c", "traits")
        blocks = small if blocks is None else blocks.unionByName(small)
        if not more:
            break
        rows = rows.join(F.broadcast(keys), "key")
        large = rows if large is None else large.unionByName(rows)
        rows = rows.select("c", "traits", "key", "weight", "at", F.posexplode(
            F.slice("traits", F.col("at") + 2, F.size("traits"))).alias("next", "trait")).select(
            "c", "traits", (F.col("at") + F.col("next") + 1).alias("at"), F.xxhash64("key", "trait").alias("key"),
            (F.col("weight") + weight("trait")).alias("weight"))
    found = best_in_blocks(blocks, n, places)
    if large is None:
        return found
    some = cut_lineage(_first(large.select("key", F.col("c").alias("other"), F.col("traits").alias("theirs")),
                              "key", "other", places + 1))
    heaviest = large.groupBy("c").agg(F.max_by("key", "weight").alias("key"))
    pairs = (sets.join(heaviest, "c").join(some, "key").where("c != other")
             .withColumn("shared", F.array_intersect("traits", "theirs")))
    return found.unionByName(weigh_shared(pairs, n))


def similar_films(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """For every film the ``n`` films of highest summed weight of shared traits, best first; ties by title and year."""
    def names(column: str) -> Column:
        tokens = F.filter(F.coalesce(split_tokens(column), F.array().cast("array<string>")), lambda t: t != UNKNOWN)
        return F.transform(F.array_distinct(tokens), lambda t: F.concat(F.lit(column[0]), t))

    # Films are numbered in the order that breaks ties.
    films = cut_lineage(cleaned.select("movie_title", "release_year", *TRAIT_LISTS).orderBy("movie_title", "release_year")
                        .withColumn("film", F.monotonically_increasing_id()))
    total = films.count()
    traits = film_traits(films.select("film", F.concat(*[names(c) for c in TRAIT_LISTS]).alias("names")), total)
    alike = Window.partitionBy("traits").orderBy("film").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = cut_lineage(traits.withColumn("c", F.min("film").over(alike)).withColumn("place", F.count("*").over(alike)))
    sets = members.where("place = 1").select("c", "traits")
    twins = members.where("place = 2").select("c", F.col("c").alias("other"), F.col("traits").alias("shared"))
    found = similar_sets(sets, total, n).unionByName(weigh_shared(twins, total))
    best = cut_lineage(found.groupBy("c").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, n + 1)
                                              .alias("found")))

    named = cut_lineage(members.select("film", "c", "place").join(films.select("film", "movie_title", "release_year"), "film"))
    # One film more than wanted, as each may find itself.
    others = named.where(F.col("place") <= n + 1).select(F.col("c").alias("other"), F.struct(
        "film", "movie_title", "release_year").alias("b"))
    ranked = (best.select("c", F.inline("found")).join(others, "other").groupBy("c")
              .agg(F.slice(F.array_sort(F.collect_list(F.struct("behind", "b"))), 1, n + 1).alias("ranked")))
    wanted = F.slice(F.filter("ranked", lambda r: r["b"]["film"] != F.col("film")), 1, n)
    return (named.join(ranked, "c").select("movie_title", "release_year", F.posexplode(wanted).alias("place", "r"))
            .select("movie_title", "release_year", (F.col("place") + 1).alias("place"),
                    F.col("r.b.movie_title").alias("similar_title"), F.col("r.b.release_year").alias("similar_year"),
                    (-F.col("r.behind") / F.lit(UNIT)).alias("score")))
