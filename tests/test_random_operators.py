"""Custom operators agree with their plain definitions on random skewed inputs."""

from __future__ import annotations

import random

from tierline.operators.joins import salted_join


def skewed_keys(rng: random.Random, n: int) -> list:
    """Keys where one value holds about a third of the rows, with NULLs mixed in."""
    return [7 if rng.random() < 0.33 else (None if rng.random() < 0.05 else rng.randint(0, 40))
            for _ in range(n)]


def test_salted_join_matches_plain_join(spark):
    rng = random.Random(21)
    large = spark.createDataFrame([(k, i) for i, k in enumerate(skewed_keys(rng, 3000))], "lk int, v int")
    small = spark.createDataFrame([(rng.choice([7, 7, None] + list(range(0, 50))), j) for j in range(80)],
                                  "sk int, w int")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, large.join(small, large.lk == small.sk, how).collect()), key=repr)
        for parts in (1, 8, 128):
            salted = salted_join(large, small, "lk", "sk", how, parts=parts)
            assert sorted(map(tuple, salted.collect()), key=repr) == plain
