"""Keys that tell the rows of a corpus apart even where ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Id and 128 bits of hash of the text, in order of the id with null first; equal for exact copies only."""
    text = F.col(text_col)
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"))
