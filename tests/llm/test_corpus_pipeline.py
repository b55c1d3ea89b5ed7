"""The stages from raw documents to a training mix, on small made-up texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def table(spark, rows: list[tuple[int | None, str]], lang: str | None = "xx"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture()
def benchmark_dir(spark, scratch) -> tuple[str, str]:
    """A folder with a benchmark table of one item, and the item."""
    item = prose(random.Random(1), 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, item


def test_documents_without_an_id_or_with_a_shared_one_stay(spark, benchmark_dir):
    folder, item = benchmark_dir
    rng = random.Random(4)
    texts = [prose(rng, 80) for _ in range(6)]
    docs = table(spark, [*zip([None, None, None, 5, 5, 6], texts), (None, texts[0]), (7, texts[1])])
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text) for r in unique.collect()) == sorted(zip([0, 7, 0, 5, 5, 6], texts))
    leaky = docs.unionByName(table(spark, [(None, f"{texts[2]} {item}"), (5, f"{item} {texts[3]}")]))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, leaky, folder)
    assert sorted(r.text for r in clean.collect()) == sorted([*texts, texts[0], texts[1]])


def test_the_mix_holds_the_texts_that_it_takes(spark, scratch):
    rng = random.Random(5)
    rows = [(k if k % 9 else None, prose(rng, 20), "xx", [None, "a", "b", "c"][k % 4], k) for k in range(400)]
    docs = spark.createDataFrame([*rows, rows[1]], SCHEMA)
    mix = corpus_pipeline.mix_to_weights(spark, docs, scratch).collect()
    assert {tuple(r)[:5] for r in mix} < set(rows) and len(mix) <= len(rows) + 1
    assert all(r.copies > 0 and r.size == 20 and r.taken == 20 * r.copies for r in mix)
    assert abs(sum(r.taken for r in mix) - 1.5 * 20 * 401) <= 4 * 20


def test_wholly_unlabelled_documents_stay(spark, scratch):
    docs = table(spark, [(1, "some words"), (2, None), (3, "12 !?"), (4, "слово")], lang=None)
    kept = corpus_pipeline.identify_language(spark, docs, scratch).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (4, None)]
