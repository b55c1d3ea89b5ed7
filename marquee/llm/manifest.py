"""A manifest that vouches for every row of a dataset with a single hash.

Rows are the leaves of a Merkle tree.  Within a group (a language, say) the
leaves stand in order of their ids, every eight neighbours are hashed into a
parent, and so on until one node is left; the groups' nodes are joined into the
root in the same way.  Each row gets its path: the hashes of its neighbours at
every level.  With the path, a single row can be checked against the root
without reading any other.

Rows are cut into blocks of 4,096 neighbours, so a group of any size is spread
over many tasks.  A block is one window, which climbs four levels at once: a
node is kept on the row of its first leaf, and lag and lead at fixed offsets,
masked by its slot among its siblings and by their number, fetch the siblings.
The blocks' own nodes are the rows of the next climb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import cut_lineage

ARITY = 8
#: Levels that one window climbs, and the nodes it holds: siblings never part.
LEVELS = 4
BLOCK = ARITY ** LEVELS
ROW_BITS = 33


def record_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row's values; each with its length in bytes in front, null as ``-``."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash gives with the hashes on its path."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """One hash of all hashes on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) of each row in its ``group`` and the group's ``members``.

    Rows are sorted over many tasks; a group's position starts where its rows in
    earlier tasks end.
    """
    by = ["group", *order]
    ranged = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("place", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("part", F.shiftright("place", ROW_BITS))
    parts = ranged.groupBy("part", "group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "group", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"),
                          F.sum("n").over(whole).alias("members"))
    return (ranged.join(starts, ["part", "group"])
            .withColumn("position", F.col("place") - F.col("start")).drop("part", "place", "start"))


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add each node's ``block``, its ``path`` inside the block and, on the block's first row, the block's ``node``."""
    near = "partition by group, block order by position"
    out = nodes.withColumn("block", F.expr(f"position div {BLOCK}")).withColumn("node", F.col("hash"))
    for level in range(LEVELS):
        step = ARITY ** level
        slot, members = f"position div {step} % {ARITY}", f"ceil(members / {step})"
        run = f"least({ARITY}, {members} - position div {step} + {slot})"
        left = [f"if({slot} >= {k}, lag(node, {k * step}) over ({near}), null)" for k in range(ARITY - 1, 0, -1)]
        right = [f"if({slot} + {k} < {run}, lead(node, {k * step}) over ({near}), null)" for k in range(1, ARITY)]
        # Only the first row of a node has siblings; the rows after it take them over.
        found = out.selectExpr("*", f"""if({members} > 1 and position % {step} = 0, struct(
            concat_ws('', {", ".join(left)}) as left, concat_ws('', {", ".join(right)}) as right), null) as _own""")
        taken = f"last(_own, true) over ({near} rows between {step - 1} preceding and current row)" if level else "_own"
        out = found.selectExpr(*[c for c in out.columns if c != "node"], f"{taken} as s{level}", f"""case
            when position % {step * ARITY} != 0 then null
            when {members} > 1 then sha2(concat(node, _own.right), 256) else node end as node""")
    siblings = [f"s{level}" for level in range(LEVELS)]
    return out.withColumn("path", F.array_compact(F.array(*siblings))).drop(*siblings)


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the nodes of their blocks and so on, up to one node per group."""
    climbs, most = [leaves], leaves.agg(F.max("members")).first()[0] or 0
    while most > 1:
        first = _climbed(climbs[-1]).where(F.col("position") % BLOCK == 0)
        climbs.append(cut_lineage(first.select("group", F.col("block").alias("position"), F.col("node").alias("hash"),
                                               F.ceil(F.col("members") / BLOCK).alias("members"))))
        most = -(-most // BLOCK)
    return climbs


def _with_paths(climbs: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``top`` and ``path``; ``above`` holds (group, top, rest), the path of each group's last node."""
    found = climbs[-1].join(above, "group").withColumnRenamed("rest", "path")
    for nodes in reversed(climbs[:-1]):
        parents = found.select("group", F.col("position").alias("block"), "top", F.col("path").alias("rest"))
        found = (_climbed(nodes).join(parents, ["group", "block"])
                 .withColumn("path", F.concat("path", "rest")).drop("rest", "block", "node"))
    return found


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_col: str = "doc_id", group_col: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: id, the ``keep`` columns, leaf, subroot, root and path.

    ``leaf`` is the hash of the row's ``columns``, ``subroot`` that of its
    group, ``root`` that of the dataset.  ``path`` lists the siblings' hashes to
    the left and to the right, from the leaf to the root.  Null is a group of
    its own and comes first, as does a null id.  Rows that share an id stand in
    order of their hashes, so neither their order in storage nor the number of
    tasks matters.  An empty table has an empty manifest.
    """
    leaves = cut_lineage(docs.select(
        F.struct(id_col, *keep).alias("row"), F.struct(F.col(group_col).alias("name")).alias("group"),
        F.col(id_col).alias("id"), record_hash([F.col(c) for c in columns]).alias("hash"),
        F.monotonically_increasing_id().alias("tie")))
    climbs = _grow(cut_lineage(_numbered(leaves, ["id", "hash", "tie"]).drop("id", "tie")))
    tops = climbs[-1].select(F.lit(0).alias("group"), F.col("group").alias("name"), "hash")
    top_climbs = _grow(cut_lineage(_numbered(tops, ["name"])))
    root = top_climbs[-1].first()
    end = top_climbs[-1].select("group", F.lit(None).cast("string").alias("top"),
                                F.array().cast("array<struct<left:string,right:string>>").alias("rest"))
    above = cut_lineage(_with_paths(top_climbs, end).select(
        F.col("name").alias("group"), F.col("hash").alias("top"), F.col("path").alias("rest")))
    return _with_paths(climbs, above).select(
        "row.*", F.col("hash").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root["hash"] if root else None).cast("string").alias("root"), "path")
