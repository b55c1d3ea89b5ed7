"""Groups of documents that share most of their shingles, found exactly.

The Jaccard distance of two sets of shingles is a metric, so distances to a few
pivots tell which sets can be close at all.  Unrelated texts are all equally
far from any pivot, though; they are kept apart first:

* Two sets of enough similarity share one of their rarest shingles.  How common
  a shingle is comes from a table of fixed size that counts all of them.
* Sets that meet there are compared by a sketch of 64 counts, which never shows
  two sets further apart than they are.  What hangs together is a region.
* So few counts make all long texts look alike.  Each region is therefore parted
  again by sketches that have more counts the longer the text is.

A region is joined recursively: pivots split it into Voronoi cells, a set is
copied into every further cell that the triangle inequality leaves open, and
cells that cannot be split any more are compared shingle by shingle.  Regions
beyond ``REGION`` sets, or as many shingles as that many sets of ``LONG`` have, are
dealt into parts, of which each two meet in a task.

Equal sets are one class from the start, and only what links classes is stored,
never all pairs of a group.  Texts outside all regions are never exchanged.  Both
sides of all joins grow with the corpus, so none is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import link_components
from marquee.sources.storage import cut_lineage

COUNT_BITS = 20
CELLS = 64
MOST_CELLS = 2048
REGION = 4096
LONG = 1024
LEAF = 48
PIVOTS = 8


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A to Z in lower case; the whole text if it is shorter."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = _mix(found * np.uint64(0x9E3779B97F4A7C15) + each[k:k + len(found)])
    return np.unique(found)


def _buckets(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _table(rows: DataFrame, fill: Callable[[np.ndarray, pa.RecordBatch], None], combine: np.ufunc) -> np.ndarray:
    """A table of ``2 ** COUNT_BITS`` numbers about all ``rows``.

    Every task fills a table of its own; sixteen at a time are combined until few are left.
    """
    codec = "zstd"

    def packed(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"numbers": pa.array([pa.compress(total.tobytes(), codec, asbytes=True)], pa.binary())})

    def unpack(table: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(table, 8 << COUNT_BITS, codec, asbytes=True), np.int64)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            fill(total, batch)
        yield from packed(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for table in batch.column(0):
                combine(total, unpack(table.as_py()), out=total)
        yield from packed(total)

    tables = cut_lineage(rows.mapInArrow(first, "numbers binary"))
    while (n := tables.count()) > 16:
        tables = cut_lineage(tables.repartition(-(-n // 16)).mapInArrow(merge, "numbers binary"))
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for r in tables.toLocalIterator():
        combine(total, unpack(r.numbers), out=total)
    return total


def shingle_counts(docs: DataFrame, size: int, text_col: str) -> np.ndarray:
    """How often the shingles of each bucket occur in all texts."""
    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for text in batch.column(0):
            np.add.at(total, _buckets(shingles(text.as_py(), size)), 1)
    return _table(docs.select(text_col), count, np.add)


def _bits(hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Place in a table and bit there of every hash."""
    at = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - 6 - COUNT_BITS)
    return (at >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (at & np.uint64(63))).view(np.int64)


def with_known_hash(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``t1`` is in ``known``, and few others; no text is exchanged for it."""
    def mark(total: np.ndarray, batch: pa.RecordBatch) -> None:
        np.bitwise_or.at(total, *_bits(batch.column(0)))

    marks = texts.sparkSession.sparkContext.broadcast(_table(known.select("t1"), mark, np.bitwise_or))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, bit = _bits(batch["t1"])
            yield batch.filter(pa.array(marks.value[place] & bit != 0))
    return texts.mapInArrow(keep, texts.schema)


def sketch(found: np.ndarray, cells: int) -> bytes:
    """How many shingles fall into each of ``cells`` cells, 255 at most."""
    counts = np.bincount((found % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def fine_cells(n: int) -> int:
    """Cells for a set of ``n`` shingles: a power of two, so few shingles to a cell that unrelated sets differ."""
    return min(max(CELLS, 1 << (n // 8).bit_length()), MOST_CELLS)


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as shingles take more memory than their text."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def signatures(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, n, digest of its set, both sketches and rarest shingles; t1 and t2 are hashes of the text."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size, text_col).astype(np.uint32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            out = []
            for text in batch.column(1):
                own = shingles(text.as_py(), size)
                order = np.lexsort((own, counts.value[_buckets(own)]))
                rare = own[order[:len(own) - -(-percent * len(own) // 100) + 1]] if len(own) else own
                out.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), sketch(own, CELLS),
                            sketch(own, fine_cells(len(own))), rare.view(np.int64)))
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(list(c), k) for c, k in zip(zip(*out), kinds)], *batch.columns[2:]],
                ["id", "n", "digest", "sketch", "fine", "rare", "t1", "t2"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, *_text_hashes(text_col)).mapInArrow(
        sign, f"id {kind}, n long, digest binary, sketch binary, fine binary, rare array<long>, t1 long, t2 long")


def _text_hashes(text_col: str) -> list:
    return [F.xxhash64(text_col).alias("t1"), F.xxhash64(F.lit(1), text_col).alias("t2")]


def _hang_together(near, n: int) -> list[tuple[int, int]]:
    """Links (member, first member) of what hangs together; ``near(i, others)`` tells which of the others are close."""
    links, left = [], np.arange(n)
    while len(left) > 1:
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            close = near(reached.pop(), left)
            found, left = left[close], left[~close]
            links += [(int(i), int(root)) for i in found]
            reached += found.tolist()
    return links


def _grouped(batches: Iterator[pa.RecordBatch], names: list[str], link) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that ``link`` finds within each run of rows that are equal in the first two columns."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        key = np.stack([rows[c].to_numpy() for c in names], 1)
        starts = np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1))
        yield from _linked(rows, starts[:-1], starts[1:], link)
        held = rows.slice(int(starts[-1]))  # the last run may go on in the next batch
    if held is not None:
        yield from _linked(held, [0], [held.num_rows], link)


def _linked(rows: pa.Table, starts, ends, link) -> Iterator[pa.RecordBatch]:
    found = [np.empty((0, 2), np.int64)]
    for a, b in zip(starts, ends):
        if b - a > 1:
            run = rows.slice(int(a), int(b - a))
            links = np.array(link(run), np.int64).reshape(-1, 2)
            found.append(run["node"].to_numpy()[links])
    both = np.concatenate(found)
    if len(both):
        yield pa.record_batch({"a": both[:, 0].copy(), "b": both[:, 1].copy()})


def _in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows sorted by ``key`` and ``block``; no block is much larger than ``most``.

    ``_n`` holds the size of a row's key, in members or what else counts.  The
    members of a larger key are dealt into parts, and each two parts meet in a block.
    """
    large, parts = F.col("_n") > most, F.ceil(2 * F.col("_n") / most)
    own = F.when(large, F.pmod(F.xxhash64("node"), parts)).otherwise(F.lit(0).cast("long"))
    others = F.when(large, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.lit(0).cast("long")))
    block = F.least("_own", "_other") * parts + F.greatest("_own", "_other")
    return (rows.withColumn("_own", own).withColumn("_other", F.explode(others))
            .withColumn("block", block).drop("_n", "_own", "_other")
            .repartition(key, "block").sortWithinPartitions(key, "block"))


def _folded(sketches: list[bytes], cells: int) -> np.ndarray:
    """The sketches with ``cells`` cells or more, folded to so many; zeros for others."""
    out = np.zeros((len(sketches), cells), np.int16)
    for i, s in enumerate(sketches):
        if len(s) >= cells:
            out[i] = np.minimum(np.frombuffer(s, np.uint8).reshape(-1, cells).sum(axis=0, dtype=np.int64), 255)
    return out


def sketch_links(run: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links within one run of sets, by their sketches; of two sketches the finer one is folded to the other's cells."""
    n, sketches = run["n"].to_numpy(), run["sketch"].to_pylist()
    width = np.array([len(s) for s in sketches])
    levels = set(width.tolist())
    if len(levels) == 1:
        cells = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(n), -1).astype(np.int16)
    else:
        folded = {w: _folded(sketches, w) for w in levels}

    def difference(i: int, others: np.ndarray) -> np.ndarray:
        if len(levels) == 1:
            return np.abs(cells[others] - cells[i]).sum(axis=1, dtype=np.int64)
        apart, common = np.zeros(len(others), np.int64), np.minimum(width[others], width[i])
        for w in np.unique(common):
            at = common == w
            apart[at] = np.abs(folded[w][others[at]] - folded[w][i]).sum(axis=1, dtype=np.int64)
        return apart

    def near(i: int, others: np.ndarray) -> np.ndarray:
        apart = difference(i, others)
        # Shared and all shingles are half of n + n' less or plus the difference, at best.
        total = n[others] + n[i]
        return 100 * (total - apart) >= percent * (total + apart)
    return _hang_together(near, len(n))


def _sets(run: pa.Table) -> list[np.ndarray]:
    """The sets of a run as views of one array."""
    content = run["content"].combine_chunks()
    return np.split(content.flatten().to_numpy(), np.cumsum(np.asarray(content.value_lengths()))[:-1])


class Region:
    """Sets of one region with an index from shingles to sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        flat = flat[order]
        new = np.concatenate(([True], flat[1:] != flat[:-1]))
        self.first = np.append(np.flatnonzero(new), len(flat))
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        of = np.empty(len(flat), np.int32)
        of[order] = np.cumsum(new, dtype=np.int32) - 1
        self.of = np.split(of, np.cumsum(self.sizes)[:-1])

    def shared(self, i: int) -> np.ndarray:
        """Shingles that set ``i`` shares with every set."""
        a, n = self.first[self.of[i]], self.first[self.of[i] + 1] - self.first[self.of[i]]
        at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.holders[at], minlength=len(self.sizes))


def region_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a region whose similarity is ``percent`` or more, directly or through others."""
    region, links = Region(sets), []
    reach = 2 * (100 - percent) / 100 + 1e-9
    open_cells = [np.arange(len(sets))]

    def shares(i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = region.shared(i)[others]
        return both, region.sizes[others] + region.sizes[i] - both

    def near(i: int, others: np.ndarray) -> np.ndarray:
        both, either = shares(i, others)
        return 100 * both >= percent * either

    while open_cells:
        cell = open_cells.pop()
        parts = [cell]
        if len(cell) > LEAF:
            pivots = cell[np.linspace(0, len(cell) - 1, PIVOTS).astype(int)]
            far = np.stack([1 - both / either for both, either in (shares(p, cell) for p in pivots)])
            home = far.min(axis=0)
            inside = far == home
            inside &= np.cumsum(inside, axis=0) == 1
            # A close pair meets in the home cell of either, if the other one is copied there.
            parts = [cell[far[k] - home <= reach] for k in range(PIVOTS) if inside[k].any()]
        if max(map(len, parts)) <= 0.7 * len(cell):
            open_cells += parts
        else:
            links += [(int(cell[a]), int(cell[b])) for a, b in _hang_together(lambda i, o: near(cell[i], cell[o]), len(cell))]
    return links


def _hanging(members: DataFrame, key: str, percent: int) -> DataFrame:
    """Rows (component, node) of the ``members`` that hang together with others of their ``key`` by sketches."""
    links = _in_blocks(members, key, REGION).mapInArrow(
        lambda b: _grouped(b, [key, "block"], lambda run: sketch_links(run, percent)), "a long, b long").distinct()
    found = link_components(cut_lineage(links)).select("component", "node")
    return cut_lineage(found.unionByName(found.select("component", F.col("component").alias("node")).distinct()))


def close_regions(classes: DataFrame, percent: int) -> DataFrame:
    """Regions of sets that may be similar: component, node, t1, t2 and the region's size ``_n``.

    A region counts as many sets as it has, or as its shingles would fill with ``LONG`` each.
    """
    keyed = classes.select("node", F.explode("rare").alias("key"))
    # Members are counted, and the counts stored, before sketches or sets join in: those are exchanged once.
    shared = cut_lineage(keyed.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1"))
    sketched = keyed.join(shared.hint("merge"), "key").join(classes.select("node", "n", "sketch").hint("merge"), "node")
    rough = _hanging(sketched, "key", percent)
    members = cut_lineage(rough.groupBy("component").agg(F.count("*").alias("_n")))
    regions = _hanging(rough.join(members.hint("merge"), "component").join(
        classes.select("node", "n", F.col("fine").alias("sketch")).hint("merge"), "node"), "component", percent)
    regions = cut_lineage(regions.join(classes.select("node", "n", "t1", "t2").hint("merge"), "node"))
    sizes = cut_lineage(regions.groupBy("component").agg(
        F.greatest(F.count("*"), F.ceil(F.sum("n") / LONG)).alias("_n")))
    return cut_lineage(regions.drop("n").join(sizes.hint("merge"), "component"))


def group_by_shared_shingles(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id.

    Two documents are linked if the shingles of ``size`` words that they share
    are ``percent`` of all their shingles or more.  ``component_id`` is the
    smallest id that links reach, the document's own included; a null id counts
    only where there is no other.  Texts without a word have no shingle and
    stay by themselves.  Repeated rows are copies of each other.
    """
    signed = cut_lineage(signatures(docs, size, percent, id_col, text_col))
    classes = cut_lineage(signed.where("n > 0").groupBy("digest").agg(
        F.min(F.struct("t1", "t2", "n", "sketch", "fine", "rare")).alias("c")).select("digest", "c.*")
        .withColumn("node", F.monotonically_increasing_id()))
    regions = close_regions(classes, percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            found = [shingles(t.as_py(), size).view(np.int64) for t in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], ["region", "node", "_n", "content"])

    # One text stands for each class, however many copies it has.
    texts = with_known_hash(docs.select(F.col(text_col).alias("text"), *_text_hashes(text_col)), regions)
    members = (texts.dropDuplicates(["t1", "t2"]).join(regions.hint("merge"), ["t1", "t2"])
               .select(F.col("component").alias("region"), "node", "_n", "text")
               .mapInArrow(sets, "region long, node long, _n long, content array<long>"))
    links = _in_blocks(members, "region", REGION).mapInArrow(
        lambda b: _grouped(b, ["region", "block"], lambda run: region_links(_sets(run), percent)), "a long, b long").distinct()
    found = link_components(cut_lineage(links))
    labels = cut_lineage(classes.join(found.hint("merge"), "node", "left").select("digest", F.coalesce("component", "node").alias("root")))
    rooted = signed.select("id", "n", "digest").join(labels.hint("merge"), "digest", "left")
    smallest = cut_lineage(rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("least")))
    return rooted.join(smallest.hint("merge"), "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))
