"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one would give other tokens at their edges than the
model sees.  So each document is encoded once, the tokens' places follow from
the byte lengths of the vocabulary's entries, and a token counts for the
section that holds its first byte.  The sections' counts therefore add up to
the document's count exactly.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's encoding splits text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Blank runs from this length on are cut out before splitting, as the pattern would run out of stack in them.
LONG_BLANKS = 100_000
BLANK_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANKS)


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(vocabulary: str) -> bytes:
    """A rank file's content; the file is read where the job is started."""
    with open(vocabulary, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    """The encoding, one that takes a text as a single piece, and the byte length of each token; built once per worker."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    lengths[list(merges.values())] = [len(t) for t in merges]
    split, whole = (tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
                    for pattern in (SPLIT_PATTERN, r"(?s:.+)"))
    return split, whole, lengths


def encode(text: str, split, whole) -> np.ndarray:
    """The tokens of a text of any kind.

    The pattern makes one piece of a blank run, but for the last blank before a
    word, so a long run can be encoded by itself without changing any token.
    """
    tokens, at = [], 0
    for run in BLANK_RUN.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += [split.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                   whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
        at = end
    return np.concatenate([*tokens, split.encode_to_numpy(text[at:], disallowed_special=())])


def line_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text begin; a line keeps its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], ends[ends < len(text)]))


def section_counts(token_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens whose first byte lies in each section; sections start at ``starts``, the first at 0."""
    token_starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    owner = np.searchsorted(starts, token_starts, side="right") - 1
    return np.bincount(owner, minlength=len(starts))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 sections=line_starts) -> DataFrame:
    """One row per section: id, section (from 0), n_bytes, n_tokens, and the document's doc_tokens.

    ``vocabulary`` is a file of byte-pair ranks, by default the 50k vocabulary
    in the folder that TOKENIZER_DIR names.  ``sections`` maps a text's bytes to
    the ascending byte offsets at which its sections begin; by default these
    are its lines.  A null or empty text has one section without tokens.
    Repeated rows are counted one by one; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary or default_vocabulary()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, whole, lengths = _encoder(ranks.value)
        for batch in batches:
            rows, sizes, counts = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                raw = text.encode()
                starts = sections(raw)
                ends = np.cumsum(lengths[encode(text, split, whole)])
                rows.append(len(starts))
                sizes.append(np.diff(starts, append=len(raw)))
                counts.append(section_counts(ends, starts))
            n = np.array(rows, np.int64)
            if not len(n):
                continue
            tokens = np.concatenate(counts)
            first = np.cumsum(n) - n
            yield pa.record_batch({
                id_col: batch.column(0).take(pa.array(np.repeat(np.arange(len(n)), n))),
                "section": pa.array(np.arange(n.sum()) - np.repeat(first, n), pa.int64()),
                "n_bytes": pa.array(np.concatenate(sizes), pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "doc_tokens": pa.array(np.repeat(np.add.reduceat(tokens, first), n), pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        count, f"`{id_col}` {kind}, section long, n_bytes long, n_tokens long, doc_tokens long")
