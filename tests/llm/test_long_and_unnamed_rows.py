"""Very long texts and rows without ids, compared with plain versions."""

from __future__ import annotations

import random
import re

import pytest

from marquee.llm import token_counts
from marquee.llm.secret_scan import BASE_RULES, find_secrets
from marquee.llm.source_mix import mix_sources


def test_long_lists_of_hashes_are_placed_in_order(spark):
    # The hex runs are made up for the test.
    rng = random.Random(1)
    for n in (255, 256, 257, 512, 6000):
        text = "".join(rng.choice("é ,\n") * rng.randrange(1, 4) + "%x" % rng.getrandbits(8 * rng.randrange(14, 20)) for _ in range(n))
        row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), BASE_RULES[2:]).first()
        assert [(s["start"], s["end"]) for s in row.spans] == [
            m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_rows_without_ids_are_drawn_apart(spark):
    rows = [(None if i % 2 else 7, f"{i} " + "w " * (i % 50), "ab"[i % 3 == 0]) for i in range(4000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3, 1], share=1.2).collect()
    assert len(mix) == len(rows)
    for source in "ab":
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60


@pytest.mark.parametrize("long", [3, 5])
def test_long_blank_runs_change_no_token(monkeypatch, spark, long):
    split, whole, _ = token_counts._encoder(token_counts.load_ranks(token_counts.default_vocabulary()))
    monkeypatch.setattr(token_counts, "BLANK_RUN", re.compile(token_counts.BLANK_RUN.pattern.replace("100000", str(long))))
    rng = random.Random(long)
    for _ in range(500):
        text = "".join(rng.choice(["  ", " ", "\n", "\t", "　", "\x1c", "a", "7", "!", "é"]) for _ in range(rng.randrange(60)))
        assert list(token_counts.encode(text, split, whole)) == split.encode(text)


def test_a_million_blanks_are_counted(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "a")], "doc_id long, text string")
    assert token_counts.count_tokens(docs).first().n_bytes == 1_000_001
