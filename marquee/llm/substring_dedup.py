"""Removal of long passages that occurred before, by relative Lempel-Ziv parsing.

The corpus is its own reference.  Every text is cut into blocks whose edges
depend on the words only: each window of ``WINDOW`` words belongs to the
smallest hash of ``ANCHOR`` neighbouring words inside it, and the windows that
share such an anchor form a block.  Equal passages are cut alike wherever they
stand, and every window lies inside exactly one block.

* The first document that holds a block becomes the block's reference.
* A later document is parsed greedily: runs of blocks with a reference in an
  earlier document are factors copied from there, and all their windows are
  repeats.
* A factor ends in a block that has no earlier copy as a whole, but may share
  windows with a reference block of the same anchor.  Only these boundary
  blocks are compared window by window.

So far fewer rows than words leave the scan, and a passage that a large part of
the corpus shares is combined before the shuffle.  Repeats within one document
are found where the document is parsed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import cut_lineage

WINDOW = 20
ANCHOR = 5
PLACE = np.uint64((1 << 31) - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each two neighbours; their order matters."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0x94D049BB133111EB)


@dataclass
class Blocks:
    """Windows of one text, and the blocks they fall into: block ``k`` holds windows first[k] to last[k]."""

    windows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def parse(words: list[bytes]) -> Blocks | None:
    """Cut a text into blocks; None if it is shorter than a window."""
    if len(words) < WINDOW:
        return None
    h1 = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    h2 = _mix(h1[:-1], h1[1:])
    h4 = _mix(h2[:-2], h2[2:])
    h8 = _mix(h4[:-4], h4[4:])
    windows = _mix(_mix(h8[:-8], h8[8:])[:-4], h4[16:])
    grams = _mix(h4[:-1], h1[4:])
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8):  # the least of 16 neighbours, the leftmost of equal ones
        least = np.minimum(least[:-step], least[step:])
    place = (least & PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    last = np.concatenate((first[1:] - 1, [len(place) - 1]))
    anchors = grams[place[first]]
    # A block is shorter than two windows, so its first and last window and its length fix its words.
    hashes = _mix(_mix(windows[first], windows[last]), anchors + (last - first).astype(np.uint64))
    return Blocks(windows, first, last, anchors, hashes)


def repeated_words(n: int, blocks: Blocks | None, copied: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Marks the words of a text that repeats cover.

    ``copied`` holds the blocks and ``seen`` the windows known from earlier documents.
    """
    if blocks is None:
        return np.zeros(n, bool)
    repeat = np.ones(len(blocks.windows), bool)
    repeat[np.unique(blocks.windows, return_index=True)[1]] = False
    if len(copied):
        repeat |= np.repeat(np.isin(blocks.hashes, copied), blocks.last - blocks.first + 1)
    if len(seen):
        repeat |= np.isin(blocks.windows, seen)
    edges = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(repeat)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return np.cumsum(edges[:-1]) > 0


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64), pa.int64())


def _per_document(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, block, anchor): the distinct blocks of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                if b := parse((text.as_py() or "").encode().split()):
                    _, at = np.unique(b.hashes, return_index=True)
                    rows.append(np.full(len(at), i))
                    found.append(np.stack([b.hashes[at], b.anchors[at]]))
            if found:
                both = np.concatenate(found, axis=1)
                yield pa.record_batch({"id": batch.column(0).take(pa.array(np.concatenate(rows))),
                                       "block": _longs(both[0]), "anchor": _longs(both[1])})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"id {kind}, block long, anchor long")


def _packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, packed): texts compressed for the way to their lists of blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            packed = [len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in texts]
            yield pa.record_batch({"id": batch.column(0), "packed": pa.array(packed, pa.binary())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(pack, f"id {kind}, packed binary")


def _words(packed: bytes) -> list[bytes]:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True).split()


def _array(x) -> np.ndarray:
    return np.array(x.as_py() or [], np.int64).view(np.uint64)


def _later(rows: DataFrame, key: str, first: DataFrame) -> DataFrame:
    """Per document, the keys that a document of smaller id holds too."""
    return (rows.join(first, key).where("first_id < id or (first_id is null and id is not null)")
            .groupBy("id").agg(F.collect_set(key).alias(key)))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed, kept_text and kept_sha256.

    A word is removed if any 20 consecutive words around it also start earlier,
    in a document of smaller id or earlier in the same one.  What is kept is
    joined by single spaces.  Null, empty and short texts lose nothing.  Rows
    that share an id are not compared with each other.
    """
    blocks = _per_document(docs, id_col, text_col)
    first = cut_lineage(blocks.groupBy("block").agg(
        F.min("id").alias("first_id"), F.min("anchor").alias("anchor"), F.count("*").alias("n")))
    copied = _later(blocks.select("id", "block"), "block", first.where("n > 1").select("block", "first_id"))
    # Different blocks around one anchor may still share windows.
    forked = cut_lineage(first.groupBy("anchor").agg(F.count("*").alias("forks")).where("forks > 1").select("anchor"))
    edges = (first.join(forked, "anchor").groupBy(F.col("first_id").alias("id"))
             .agg(F.collect_set("block").alias("edges")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, (packed, edge) in enumerate(zip(batch.column(1), batch.column(2))):
                b = parse(_words(packed.as_py()))
                if b:
                    at_edge = np.repeat(np.isin(b.hashes, _array(edge)), b.last - b.first + 1)
                    found.append(np.unique(b.windows[at_edge]))
                    rows.append(np.full(len(found[-1]), i))
            if found:
                yield pa.record_batch({"id": batch.column(0).take(pa.array(np.concatenate(rows))),
                                       "seen": _longs(np.concatenate(found))})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, block, seen in zip(*batch.columns[1:]):
                words = _words(packed.as_py())
                gone = repeated_words(len(words), parse(words), _array(block), _array(seen))
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                out.append((len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            if out:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*out))], names)

    kind = docs.schema[id_col].dataType.simpleString()
    texts = _packed(docs, id_col, text_col)
    at_edges = cut_lineage(texts.join(edges, "id").select("id", "packed", "edges").mapInArrow(windows, f"id {kind}, seen long"))
    shared = cut_lineage(at_edges.groupBy("seen").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                         .where("n > 1").select("seen", "first_id"))
    seen = _later(at_edges, "seen", shared)
    names = [id_col, "n_words", "n_removed", "kept_text", "kept_sha256"]
    return (texts.join(copied, "id", "left").join(seen, "id", "left").select("id", "packed", "block", "seen")
            .mapInArrow(keep, f"`{id_col}` {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string"))
