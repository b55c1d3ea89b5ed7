"""Manifest, hard negatives and shingle groups against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import jaccard_join
from marquee.llm.hard_negatives import mine_hard_negatives
from marquee.llm.jaccard_join import group_by_shared_shingles, region_links
from marquee.llm.manifest import build_manifest, folded_root
from marquee.llm.simhash import fingerprint_links

DOCS = "doc_id long, source string, lang string, n_chars long, text string, path string, hash string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tops(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_every_path_leads_to_the_root(spark):
    rows = [(i, "s", [None, "a", "a", "é"][i % 4], i, f"text {i} ü", "clash", "clash") for i in range(150)]
    rows += [rows[0], (None, None, "b", None, None, None, None)]
    found = build_manifest(spark.createDataFrame(rows, DOCS).repartition(5), keep=("hash",))
    leaf = {r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4]))) for r in rows}
    groups = {}
    for r in sorted(rows, key=lambda r: (r[2] is not None, r[2] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(r[2], []).append(leaf[r])
    subroots = {k: tops(g) for k, g in groups.items()}
    root = tops([*subroots.values()])
    got = found.withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted(r.leaf for r in got) == sorted(leaf[r] for r in rows)
    assert {r.subroot for r in got} == set(subroots.values()) and {(r.root, r.folded) for r in got} == {(root, root)}
    assert build_manifest(spark.createDataFrame([], DOCS)).collect() == []


def test_hard_negatives_lie_in_their_windows(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, rng.gauss(0, 1)]) for _ in range(5)], i % 3, "clash") for i in range(300)]
    odd = [(400, None, 1, ""), (401, [1.0] * 5, None, ""), (402, [1.0, None, 1.0, 1.0, 1.0], 1, ""),
           (403, [math.nan] * 5, 1, ""), (404, [math.inf] * 5, 1, ""), (None, [1.0] * 5, 1, ""), rows[3], (20, [0.0] * 5, 2, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score string")
    kept = {i: min((y, [math.floor(256 * x) for x in v]) for j, v, y, _ in [*rows, odd[-1]] if j == i) for i in range(300)}
    want = []
    for a in range(0, 300, 10):
        score = {i: sum(x * y for x, y in zip(v, kept[a][1])) for i, (_, v) in kept.items()}
        order = sorted(kept, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and kept[i][0] == kept[a][0]][:5]:
            near = [i for i in order if kept[i][0] != kept[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[:10], 1)]
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def linked(sets: dict[int, frozenset]) -> dict[int, int]:
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return group


def near_copies(rng: random.Random, n: int) -> dict[int, str]:
    texts, base = {}, [f"w{rng.randrange(500)}" for _ in range(60)]
    for i in range(n):
        words = [*(base if i % 3 else base[:20]), *(f"v{rng.randrange(900)}" for _ in range(0 if i % 3 else 30))]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(900)}"
        texts[i] = " ".join(words)
    return texts


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION", 40)  # so that groups are dealt into parts
    texts = {**near_copies(random.Random(3), 150), 200: None, 201: " \n", 202: "Two Words", 203: "two words", 204: "x " * 5000}
    sets = {i: frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else frozenset()
            for i, t in texts.items()}
    rows = [(i, t, 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, texts[7], 1)], "doc_id long, text string, n long")
    got = group_by_shared_shingles(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), g) for i, g in linked(sets).items()}
    assert group_by_shared_shingles(docs.limit(0)).collect() == []


def test_cells_of_a_region_lose_no_link():
    rng = np.random.default_rng(2)
    centres = [rng.integers(0, 1 << 40, 30) for _ in range(20)]
    sets = [np.unique(np.concatenate([rng.choice(c, 26, False), rng.integers(0, 1 << 40, 2)])) for c in centres for _ in range(12)]
    group = list(range(len(sets)))
    for a, b in region_links(sets, 80):
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert dict(enumerate(group)) == linked({i: frozenset(s.tolist()) for i, s in enumerate(sets)})


def test_long_texts_share_a_region_only_if_close_and_count_by_their_length(spark):
    rng = random.Random(4)
    made = [[f"w{rng.randrange(10**6)}" for _ in range(5000)] for _ in range(12)]  # made-up words
    texts = [" ".join(w[:2500] + ["one", "rare", "shared", "run", "here"] + w[2500:]) for w in made]
    texts.append(texts[0] + " and a new end")
    signed = jaccard_join.signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 80, "doc_id", "text")
    found = jaccard_join.close_regions(signed.withColumn("node", F.col("id")), 80).collect()
    assert {(r.component, r.node, r["_n"]) for r in found} == {(0, 0, 10), (0, 12, 10)}


def test_near_fingerprints_are_linked_without_broadcast_tables(spark):
    links = fingerprint_links(spark.createDataFrame([(1 << i,) for i in range(40)], "fingerprint long"), 4, 7)
    assert links.count() > 0 and links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_texts_without_a_partner_are_not_exchanged(spark):
    texts = spark.range(3000).select(F.concat(F.lit("text "), "id").alias("text"), F.xxhash64("id").alias("t1"), "id")
    found = jaccard_join.with_known_hash(texts, texts.where("id % 100 = 0"))
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 3000, 100)) and len(ids) < 40
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
