"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Its documents are all taken as
many whole times as fit, and the rest is filled by a sample without
replacement: each document draws random odds u / (1 - u), divides them by its
inclusion odds, and the documents with the lowest ranks are taken until the
source's target is met.  Inclusion odds grow with a document's length, as many
short texts are fragments; where the target cuts the ranks sets their common
factor, and with it every document's chance.  Draws are hashes of the document's
id and text, so a rerun takes the same documents.

No source is ever sorted as a whole.  Ranks fall into fixed bins whose sizes
are added up first; only the bin that the target cuts through is ordered, and
that bin is binned again beforehand, so one task sorts about one document in
sixteen million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import word_count
from marquee.sources.storage import cut_lineage

BINS = 4096


def source_targets(sources: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size), one per source.

    Targets are proportional to the weights, which repeat over the sources in
    order of their names, and add up to ``share`` times all sizes.  None exceeds
    ``most`` times its source's size; what is cut off goes to the others by
    weight.  Works through one row per source, in order of the weight at which
    each source reaches its limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    k = (F.row_number().over(in_order) - 1) % len(weights)
    rows = (sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), k))
            .withColumn("_most", F.col("source_size") * F.lit(float(most)))
            .withColumn("_full_at", F.col("_most") / F.col("weight")))
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(whole) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("_level", level)
    # The first source that the level does not fill sets the level of all that follow.
    open_level = F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", "_level"))).over(whole)
    return (rows.withColumn("_open", open_level["_level"])
            .withColumn("target", F.least("_most", F.coalesce(F.col("_open") * F.col("weight"), F.col("_most"))))
            .select(*sources.columns, "target"))


def _uniform(seed: int, *row: Column) -> Column:
    """A draw strictly between 0 and 1 that depends on the row's values and the seed only."""
    return (F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _first_bin(bins: DataFrame, keys: list[str], bin_col: str) -> DataFrame:
    """Per key, the bin in which the running size passes ``extra``, and the size before it."""
    w = Window.partitionBy(*keys).orderBy(bin_col)
    return (bins.withColumn("_upto", F.sum("_bin_size").over(w))
            .withColumn("_before", F.col("_upto") - F.col("_bin_size"))
            .where((F.col("_before") < F.col("extra")) & (F.col("_upto") >= F.col("extra"))))


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.0, most: float = 2.0, seed: int = 0,
                length_bias: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Copies of every document in a mix of ``share`` times the corpus, per source weights.

    Returns (id, source, size, source_size, target, copies, taken, chance): sizes
    count words, ``taken`` is copies times size and ``chance`` the probability of
    the copy beyond the whole ones that all documents of the source get.  A
    document's odds of that copy are proportional to its size to the power of
    ``length_bias``; at 0 all documents of a source have equal chances.  A text
    without words is taken with its source's whole copies only; null is a source
    of its own, in last place.  Rows without an id or with a shared one are drawn apart by their
    texts; exact copies of a row share their draw.  An empty table gives an empty mix.
    """
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"),
                                    _uniform(seed, F.col(id_col), F.col(text_col)).alias("u")))
    size_weight = F.pow(F.col("size").cast("double"), F.lit(length_bias))
    targets = cut_lineage(source_targets(sized.groupBy("source").agg(
                                             F.sum("size").alias("source_size"), F.avg(size_weight).alias("mean_weight")),
                                         weights, share, most))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (targets.withColumn("certain", F.floor(ratio + 1e-12))
            .withColumn("p", F.greatest(F.lit(0.0), ratio - F.col("certain")))
            .withColumn("extra", F.col("target") - F.col("certain") * F.col("source_size")))
    u = F.col("u")
    sampled = (F.col("p") > 0) & (F.col("size") > 0)
    odds = F.when(sampled, F.col("p") / (1 - F.col("p")) * size_weight / F.col("mean_weight"))
    rank = (u / (1 - u)) / F.col("odds")
    # rank / (1 + rank) lies between 0 and 1 in the same order as the rank.
    place = rank / (1 + rank)
    ranked = (sized.alias("d").join(plan.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("d.id", "d.source", "d.size", "d.u", "s.source_size", "s.target", "s.certain", "s.p", "s.extra", "s.mean_weight")
              .withColumn("odds", odds).withColumn("place", place)
              .withColumn("bin", F.least(F.floor(F.col("place") * BINS), F.lit(BINS - 1)))
              .withColumn("fine", F.least(F.floor((F.col("place") * BINS - F.col("bin")) * BINS), F.lit(BINS - 1))))
    sampled = ranked.where("odds IS NOT NULL")
    coarse = _first_bin(sampled.groupBy("source", "extra", "bin").agg(F.sum("size").alias("_bin_size")),
                        ["source"], "bin").select("source", "bin", "_before")
    in_bin = (sampled.alias("d").join(coarse.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))
                                      & (F.col("d.bin") == F.col("c.bin")))
              .select("d.*", "c._before").withColumn("extra", F.col("extra") - F.col("_before")).drop("_before"))
    fine = _first_bin(in_bin.groupBy("source", "extra", "bin", "fine").agg(F.sum("size").alias("_bin_size")),
                      ["source"], "fine").select("source", "fine", F.col("_before").alias("_fine_before"))
    last = (in_bin.alias("d").join(fine.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source"))
                                   & (F.col("d.fine") == F.col("f.fine")))
            .select("d.source", "d.id", "d.place", "d.size", (F.col("extra") - F.col("_fine_before")).alias("extra")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place", "id")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A document is taken if at least half of it lies below the target.
    cut = (last.withColumn("_upto", upto).withColumn("_in", F.col("_upto") - F.col("size") / 2 <= F.col("extra"))
           .groupBy("source").agg(F.max(F.when(F.col("_in"), F.struct("place", "id"))).alias("_last_in"),
                                  F.min(F.struct("place", "id")).alias("_first")))
    here = F.struct("d.place", "d.id")
    taken = F.when(F.col("c._first").isNull(), F.lit(False)).otherwise(
        (here < F.col("c._first")) | F.coalesce(here <= F.col("c._last_in"), F.lit(False)))
    copies = (F.col("d.certain") + F.when(F.col("d.odds").isNotNull() & taken, 1).otherwise(0)).cast("long")
    end = F.coalesce(F.col("c._last_in.place"), F.col("c._first.place"))
    # The rank at the cut times a document's odds are its odds of a rank below it.
    at_cut = F.col("d.odds") * end
    chance = F.coalesce(at_cut / (at_cut + 1 - end), F.lit(0.0))
    return (ranked.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")), "left")
            .select(F.col("d.id").alias(id_col), F.col("d.source").alias(source_col), "d.size", "d.source_size",
                    "d.target", copies.alias("copies"), (copies * F.col("d.size")).alias("taken"), chance.alias("chance")))
