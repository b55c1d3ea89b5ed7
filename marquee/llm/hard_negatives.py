"""Hard negatives for contrastive training, mined by the threshold algorithm.

A good negative looks almost like a positive: its score with the anchor lies in
a window below the positive's score.  For every anchor and positive the best
rows of other labels inside that window are wanted.

Rows are dealt into blocks of bounded size, and every block keeps one list per
dimension, sorted by that component.  An anchor reads the lists from the end
that its own sign favours.  Each row met is scored in full; what no list has
shown yet can score at most as much as the components just read, and reading
stops once that threshold lies below the last place of every window.  The
blocks' best rows are then ranked against each other.

Scores are inner products of whole numbers, so they are exact and ties are real
ones.  Blocks of rows meet blocks of anchors in tasks of bounded memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import cut_lineage

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
ANY_SCORE = (-(1 << 62), 1 << 62)


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows (id, label, cells) with whole numbers as components; incomplete rows are left out."""
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    cells = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~broken
    return (vectors.where(usable).groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), cells.alias("cells"))).alias("row"))
            .select("id", "row.label", "row.cells"))


def _vectors(rows: pa.Table) -> pa.ListArray:
    return rows["cells"].combine_chunks()


def _matrix(values: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of one length, shorter ones filled up with zeros."""
    lengths = np.asarray(values.value_lengths())
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy()
    return out


class SortedLists:
    """Rows of one block in order of their ids, with a list per dimension that is sorted by its component."""

    def __init__(self, ids: np.ndarray, cells: np.ndarray):
        self.ids, self.cells = ids, cells
        self.lists = np.argsort(cells, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (least, most), the ids and scores of the ``k`` best allowed rows in it, ties by id."""
        n = len(self.ids)
        high, low = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        seen, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        depth, step, found = 0, max(16, n // 32), []
        while depth < n:
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.lists[n - end:n - depth, high]] = True
            met[self.lists[depth:end, low]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.cells[new] @ anchor
            seen[new] = True
            threshold = int(self.cells[self.lists[n - end, high], high] @ anchor[high]
                            + self.cells[self.lists[end - 1, low], low] @ anchor[low])
            rows = np.flatnonzero(seen & allowed)
            rows = rows[np.argsort(-scores[rows], kind="stable")]
            falling = -scores[rows]
            found, settled = [], True
            for least, most in windows:
                first, last = np.searchsorted(falling, -most, "left"), np.searchsorted(falling, -least, "right")
                own = rows[first:min(last, first + k)]
                found.append((self.ids[own], scores[own]))
                settled &= threshold < least or (len(own) == k and threshold < scores[own[-1]])
            if settled or seen.all():
                break
            depth, step = end, step * 4
        return found


def _best_rows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, least: int = 0, most: int = 0) -> DataFrame:
    """Rows (anchor, positive, positive_score, id, score): each block's ``k`` best rows per anchor and window.

    With ``same_label`` there is one open window per anchor and no positive yet.
    """
    n_blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    n_parts = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def deal(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Both sides come from one table; new names keep their columns apart.
        return df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and part.num_rows:
            block = block.sort_by("id")
            width = max(1, *(np.asarray(_vectors(t).value_lengths()).max() for t in (block, part)))
            ids, labels, cells = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(_vectors(block), width)
            lists = {} if same_label else {None: SortedLists(ids, cells)}
            positives = part["positives"].to_pylist() if not same_label else [[{"id": None, "score": None}]] * part.num_rows
            for anchor, label, vector, own in zip(part["id"].to_pylist(), part["label"].to_pylist(),
                                                  _matrix(_vectors(part), width), positives):
                if same_label:
                    if label not in lists:
                        lists[label] = SortedLists(ids[labels == label], cells[labels == label])
                    found = lists[label].best(vector, lists[label].ids != anchor, [ANY_SCORE], k)
                else:
                    windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in own]
                    found = lists[None].best(vector, labels != label, windows, k)
                for p, (near, scores) in zip(own, found):
                    out += [(anchor, p["id"], p["score"], i, s) for i, s in zip(near.tolist(), scores.tolist())]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table({name: pa.array(c, pa.int64()) for name, c in
                         zip(["anchor", "positive", "positive_score", "id", "score"], columns)})

    blocks = deal(rows, "block", n_blocks, "part", n_parts).groupBy("block", "part")
    parts = deal(anchors, "part", n_parts, "block", n_blocks).groupBy("block", "part")
    return blocks.cogroup(parts).applyInArrow(
        search, "anchor long, positive long, positive_score long, id long, score long")


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows that meet ``is_anchor``; an anchor's positives are the
    best other rows of its label.  Negatives have another label and score
    ``least`` to ``most`` percent of the positive; a positive with a negative
    score has none.  Components are multiplied by ``scale`` and rounded down.
    Rows without an id, a label or a vector, and those with a component that is
    null or not finite take no part.  Of rows that share an id one is kept, the
    smallest by label and vector.  Shorter vectors count as filled up with
    zeros.  Scores have to fit 64 bits.
    """
    chosen = vectors.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct()
    rows = cut_lineage(whole_vectors(vectors, scale, id_col, vector_col, label_col))
    anchors = cut_lineage(rows.join(chosen, "id", "left_semi"))
    near = _ranked(_best_rows(rows, anchors, positives, same_label=True), ["anchor"], positives)
    own = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    paired = cut_lineage(anchors.join(own, "id"))
    found = _ranked(_best_rows(rows, paired, negatives, False, least, most), ["anchor", "positive"], negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
