"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Comparing all pairs is out of the question, so every distinct fingerprint is
described by its Hamming distances to 32 fixed reference fingerprints.  The
distances are kept per band of neighbouring bits:

* A pair that differs in at most ``max_bits`` bits leaves some bands untouched.
  There both fingerprints have the same distances to all references, so the
  distances of each choice of untouched bands are a join key that no such pair
  can miss.
* Within a key, a pair is discarded if its distances to any one reference differ
  by more than ``max_bits``, as the triangle inequality then rules it out.
* What survives is verified bit by bit.

A key's fingerprints are compared in blocks of bounded size, and each block
reports how its members hang together, not all pairs of them.

All joins have two sides that grow with the corpus.  They are merge joins, as
broadcast tables of that size would be built in the memory of Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import link_components
from marquee.sources.storage import cut_lineage

BLOCK = 4096
SEED = 42

#: Walsh functions as bit patterns: any band of up to 32 bits is told apart by its distances to them.
REFERENCES = np.array([sum(((i & j).bit_count() & 1) << j for j in range(64)) for i in range(32)], np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of all shingle hashes, as a signed 64-bit number; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i:i + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, fingerprint), one per row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch({"id": batch.column(0), "fingerprint": pa.array(found, pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"id {kind}, fingerprint long")


def band_distances(prints: np.ndarray, bands: int) -> np.ndarray:
    """Distances to every reference, counted per band: fingerprints x bands x references."""
    edges = np.linspace(0, 64, bands + 1).round().astype(int)
    masks = np.array([(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])], np.uint64)
    return np.bitwise_count((prints[:, None, None] ^ REFERENCES) & masks[:, None])


def join_keys(prints: np.ndarray, bands: int, untouched: int) -> np.ndarray:
    """One key per choice of ``untouched`` bands, made of their distances: fingerprints x choices."""
    odd = np.random.default_rng(1).integers(0, 1 << 63, (bands, len(REFERENCES)), np.uint64) * np.uint64(2) + np.uint64(1)
    codes = (band_distances(prints, bands) * odd).sum(axis=2, dtype=np.uint64)
    codes ^= codes >> np.uint64(31)
    codes *= np.uint64(0x9E3779B97F4A7C15)
    return np.stack([codes[:, list(c)].sum(axis=1, dtype=np.uint64) + np.uint64(k * 0xD6E8FEB86659FD93 % (1 << 64))
                     for k, c in enumerate(combinations(range(bands), untouched))], axis=1)


def near(a: np.ndarray, b: np.ndarray, pivots_a: np.ndarray, pivots_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (a[i], b[i]) differ in at most ``max_bits`` bits; pivots hold their distances to the references."""
    ok = np.abs(pivots_a - pivots_b).max(axis=1) <= max_bits
    ok[ok] = np.bitwise_count((a ^ b)[ok]) <= max_bits
    return ok


def link_block(prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (member, first member) that join what hangs together in one block of distinct fingerprints."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            at = reached.pop()
            close = near(prints[at], prints[left], pivots[at], pivots[left], max_bits)
            found, left = left[close], left[~close]
            links += [(int(i), int(root)) for i in found]
            reached += found.tolist()
    return links


def _link_groups(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints whose neighbouring rows are of one group, as rows of two."""
    pivots = band_distances(prints, 1)[:, 0].astype(np.int8)
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(first, append=len(groups))
    member = np.repeat(sizes, sizes) <= 8
    out = []
    for k in range(1, 8):  # small groups are all compared at once, by the distance of their rows
        same = np.flatnonzero(member[k:] & (groups[k:] == groups[:-k]))
        close = same[near(prints[same], prints[same + k], pivots[same], pivots[same + k], max_bits)]
        out.append(np.stack([prints[close], prints[close + k]], 1))
    for a, n in zip(first[sizes > 8], sizes[sizes > 8]):
        links = np.array(link_block(prints[a:a + n], pivots[a:a + n], max_bits), np.int64).reshape(-1, 2) + a
        out.append(prints[links])
    return np.concatenate(out)


def fingerprint_links(prints: DataFrame, max_bits: int, bands: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints.  Two that differ in few bits are
    linked directly or through others; no two further apart are linked directly.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                fps = batch.column(0).to_numpy()[i:i + 4096]
                found = join_keys(fps.view(np.uint64), bands, bands - max_bits)
                yield pa.record_batch({"key": found.view(np.int64).ravel(), "fingerprint": np.repeat(fps, found.shape[1])})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)], 1)])
            if not len(rows):
                continue
            # The last group may go on in the next batch.
            ended = (rows[:, :2] != rows[-1, :2]).any(axis=1)
            n = int(ended.sum())
            held = rows[n:]
            yield from report(rows[:n])
        yield from report(held)

    def report(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) > 1:
            changes = np.concatenate(([False], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            found = _link_groups(rows[:, 2].copy().view(np.uint64), np.cumsum(changes), max_bits).view(np.int64)
            yield pa.record_batch({"a": found[:, 0].copy(), "b": found[:, 1].copy()})

    keyed = prints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long")
    shared = cut_lineage(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    # A key of many fingerprints is dealt into parts, and each two parts meet in a block of their own.
    parts = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    blocks = (keyed.join(shared.hint("merge"), "key").withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("key", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("block"),
                      "fingerprint"))
    return (blocks.repartition("key", "block").sortWithinPartitions("key", "block")
            .mapInArrow(links, "a long, b long").distinct())


def group_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, bands: int | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included.  Texts are compared in
    lower case (A to Z only).  Null, empty and blank texts have fingerprint zero
    and are linked like any other; a null id is never a component's id unless
    the component has no other.  More ``bands`` make more keys of which each is
    shared by fewer unrelated fingerprints; the default suits up to about a
    billion distinct ones.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    links = fingerprint_links(prints.select("fingerprint").distinct(), max_bits, bands or max_bits + 3)
    labels = cut_lineage(link_components(links))
    rooted = (prints.join(labels.hint("merge"), F.col("fingerprint") == F.col("node"), "left")
              .select("id", "fingerprint", F.coalesce("component", "fingerprint").alias("root")))
    smallest = cut_lineage(rooted.groupBy("root").agg(F.min("id").alias("component_id")))
    return rooted.join(smallest.hint("merge"), "root").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
