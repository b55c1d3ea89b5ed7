"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over a window of UTF-8 bytes,
keeps each filter's strongest response and turns these into a softmax over
languages.  The first layer sees one byte value per place, so a filter's
response is a sum of entries of a table; both training and prediction are
look-ups and additions in numpy, in batches of windows of fixed length.

Training uses a bounded, reproducible sample of labelled texts.  Prediction
covers every byte of every text: a document's windows are weighed by their
letters and averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 16
LENGTH = 128
UNKNOWN = "und"
BATCH = 64


@dataclass
class ByteNetwork:
    """``table[byte]`` holds, side by side, the weights of each width's places for all filters."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response per filter, and its place per width, for rows of bytes."""
        seen = self.table[windows]
        best, places, at = [], [], 0
        for w in WIDTHS:
            total = seen[:, :LENGTH - w + 1, at:at + FILTERS]
            for k in range(1, w):
                total = total + seen[:, k:LENGTH - w + 1 + k, at + k * FILTERS:at + (k + 1) * FILTERS]
            places.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
            at += w * FILTERS
        return np.maximum(np.concatenate(best, 1) + self.bias, 0), places

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, the weights of each two neighbouring places for all pairs of bytes, then of a last odd place."""
        tables, at = [], 0
        for w in WIDTHS:
            parts = [self.table[:, at + k * FILTERS:at + (k + 1) * FILTERS] for k in range(w)]
            tables.append([(parts[k][:, None] + parts[k + 1][None]).reshape(-1, FILTERS) for k in range(0, w - 1, 2)]
                          + [np.ascontiguousarray(parts[-1])] * (w % 2))
            at += w * FILTERS
        return tables

    def strongest(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The same responses without their places, with half the look-ups."""
        # Places come first, so that the maximum runs over whole rows of memory.
        x = np.ascontiguousarray(windows.T)
        pairs = x[:-1].astype(np.intp) * 256 + x[1:]
        best = []
        for w, parts in zip(WIDTHS, tables):
            n = LENGTH - w + 1
            total = parts[0].take(pairs[:n], 0)
            for j, part in enumerate(parts[1:], 1):
                total += part.take((x if len(part) == 256 else pairs)[2 * j:2 * j + n], 0)
            best.append(total.max(axis=0))
        return np.maximum(np.concatenate(best, 1) + self.bias, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out + self.out_bias
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """All bytes of a text as rows of fixed length; the last row is padded with zeros."""
    rows = -(-len(text) // LENGTH)
    return np.frombuffer(text.ljust(rows * LENGTH, b"\0"), np.uint8).reshape(rows, LENGTH)


def letters_in(windows: np.ndarray) -> np.ndarray:
    """Bytes of each row that can belong to a letter: ASCII letters and all non-ASCII bytes."""
    return ((windows >= 128) | ((windows | 32) - 97 < 26)).sum(axis=1)


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.05, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled texts by mini-batch gradient steps with AdaGrad."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    parts = [windows_of(t.encode()) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([names.index(v) for v in languages], [len(p) for p in parts])
    lettered = letters_in(x) > LENGTH // 4
    x, y = (x[lettered], y[lettered]) if lettered.any() else (x, y)
    n_features = len(WIDTHS) * FILTERS
    net = ByteNetwork(names, rng.normal(0, 0.1, (256, sum(WIDTHS) * FILTERS)).astype(np.float32),
                      np.zeros(n_features, np.float32), rng.normal(0, 0.1, (n_features, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    past = [np.full_like(p, 1e-6) for p in (net.table, net.bias, net.out, net.out_bias)]
    share = np.bincount(y, minlength=len(names)) / max(1, len(y))
    weight = 1 / np.maximum(share * len(names), 1e-9)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 64):
            rows = order[i:i + 64]
            seen, places = net.features(x[rows])
            error = net.probabilities(seen)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[y[rows], None] / len(rows)
            back = (error @ net.out.T) * (seen > 0)
            table, at = np.zeros_like(net.table), 0
            # Only the place of a filter's strongest response takes part in the result.
            for j, w in enumerate(WIDTHS):
                part = back[:, j * FILTERS:(j + 1) * FILTERS]
                for k in range(w):
                    hit = np.take_along_axis(x[rows], places[j] + k, 1)
                    np.add.at(table, (hit, at + k * FILTERS + np.arange(FILTERS)), part)
                at += w * FILTERS
            steps = (table, back.sum(0), seen.T @ error, error.sum(0))
            for p, g, h in zip((net.table, net.bias, net.out, net.out_bias), steps, past):
                h += g * g
                p -= rate * g / np.sqrt(h)
    return net


def training_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int,
                    excerpt: int = 1024) -> DataFrame:
    """At most ``per_language`` labelled excerpts of each language, the same on every run.

    Documents fall into as many bins per language by a hash of their id, and the
    lowest hash of each bin stays.  Excerpts begin anywhere in a text.
    """
    h = F.xxhash64(F.col(id_col))
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        h.alias("h"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = (rows.groupBy("lang", F.pmod("h", F.lit(per_language)).alias("bin")).agg(F.min("h").alias("h"))
              .select("lang", "h"))
    start = F.pmod(F.col("h"), F.greatest(F.length("text") - excerpt, F.lit(1))) + 1
    return (rows.join(F.broadcast(chosen), ["lang", "h"])
            .select("h", "lang", F.substring("text", start.cast("int"), F.lit(excerpt)).alias("text")))


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 500) -> ByteNetwork | None:
    """A network for the languages that label ``docs``; None if no row is labelled.

    The driver trains on at most ``per_language`` excerpts of 1,024 characters
    per language.
    """
    rows = sorted(training_sample(docs, id_col, text_col, lang_col, per_language).toLocalIterator(),
                  key=lambda r: (r.h, r.lang, r.text))
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def predict_language(docs: DataFrame, model: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) added or replaced.

    A text that is null or holds no letter gets ``und`` and 0, as do all texts
    without a model.  The score is the mean probability of the predicted
    language; of equal languages the first by name wins.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    at = names.index(text_col)
    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    letter = re.compile(r"[^\W\d_]")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables() if model else []
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(at)]
            known = [model is not None and any(m[0].isalpha() for m in letter.finditer(t)) for t in texts]
            found = (_predict_texts(model, tables, [t.encode() if k else b"" for t, k in zip(texts, known)])
                     if any(known) else None)
            langs = [model.languages[found[i].argmax()] if k else UNKNOWN for i, k in enumerate(known)]
            scores = [min(1.0, float(found[i].max())) if k else 0.0 for i, k in enumerate(known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*names, "lang_pred", "score"])
    return docs.select(*names).mapInArrow(predict, schema)


def _predict_texts(model: ByteNetwork, tables: list, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities per text over its windows, weighed by their letters."""
    parts = [windows_of(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    total, weight = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    x = np.concatenate(parts)
    for i in range(0, len(x), BATCH):
        rows, own = x[i:i + BATCH], owner[i:i + BATCH]
        w = np.maximum(letters_in(rows), 1e-3)
        np.add.at(total, own, model.probabilities(model.strongest(rows, tables)) * w[:, None])
        np.add.at(weight, own, w)
    return total / np.maximum(weight, 1e-9)[:, None]


def held_out(id_col: Column) -> Column:
    """A fixed quarter of the documents, by id, that training leaves out."""
    return F.crc32(id_col.cast("string")) % 4 == 2
