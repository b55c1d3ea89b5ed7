"""Dense keys are exactly 1..N in binary name order, however the names are split."""

from __future__ import annotations

import random

from marquee.operators.keys import assign_dense_keys


def test_dense_keys_match_global_order(spark):
    rnd = random.Random(3)
    alphabet = "abcXYZÉé Bz"
    names = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    for per_range in (10**9, 500, 37):
        keyed = assign_dense_keys(df, "name", "id", rows_per_range=per_range)
        got = sorted((r.id, r.name) for r in keyed.collect())
        assert [g[0] for g in got] == list(range(1, len(names) + 1))
        assert [g[1] for g in got] == sorted(names, key=lambda s: s.encode("utf-8"))


def test_binary_order(spark):
    df = spark.createDataFrame([("b",), ("É",), ("Z",), ("B",)], "name string")
    got = [r.name for r in sorted(assign_dense_keys(df, "name", "id").collect(), key=lambda r: r.id)]
    assert got == ["B", "Z", "b", "É"]
