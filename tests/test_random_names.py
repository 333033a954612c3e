"""Key checks and value conversions agree with plain-Python statements of the rules on random strings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

ALPHABET = "ab_/._-0123456789 TtXxiTunesé☃"


def random_strings(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 24))) for _ in range(n)]


def checks(key: str) -> tuple[bool, bool, bool]:
    base = key.split("/")[-1]
    return (base.split(".")[-1].lower() == "txt", "iTunes" in base,
            re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", base) is not None)


def python_parse(text: str):
    import datetime as dt
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
    if not re.fullmatch(shape, text):
        return None
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S",
                "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%f"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def test_timestamps_on_random_strings(spark):
    from tierline.functions.timestamps import parse_timestamp
    rng = random.Random(5)

    def two(hi: int) -> str:
        return f"{rng.randint(0, hi):02d}"

    values = []
    for _ in range(2000):
        text = f"{rng.choice(['0000', '0001', '1999', '2024', '2023', '9999'])}-{two(13)}-{two(32)}"
        if rng.random() < 0.6:
            text += rng.choice([" ", "T", "x"]) + f"{two(25)}:{two(61)}:{two(61)}"
            if rng.random() < 0.3:
                text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 6)))
        values.append(text)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", parse_timestamp(F.col("v")).alias("t")).collect():
        assert r.t == python_parse(r.v), r.v


def python_bigint(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -2 ** 63 <= value < 2 ** 63 else None
    if isinstance(value, float):
        return int(value) if value.is_integer() and abs(value) < 2 ** 63 else None
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        number = int(value)
        return number if -2 ** 63 <= number < 2 ** 63 else None
    return None


def test_member_conversions_on_random_values(spark):
    import json
    from tierline.functions import json_values as J
    rng = random.Random(3)
    pool = [lambda: rng.randint(-10 ** 6, 10 ** 6), lambda: rng.randint(2 ** 62, 2 ** 64),
            lambda: float(rng.randint(-99, 99)), lambda: rng.randint(-999, 999) / 8,
            lambda: rng.choice(["", " 7", "+7", "-0", "007", "1e3", "x1", "12.0", str(rng.randint(0, 10 ** 9))]),
            lambda: rng.choice([True, False, None]), lambda: {"n": 1}, lambda: [1]]
    values = [rng.choice(pool)() for _ in range(1500)]
    df = spark.createDataFrame([(json.dumps({"f": v}), i) for i, v in enumerate(values)], "p string, i int")
    member = J.field(J.parse(F.col("p")), "f")
    out = {r.i: (r.b, r.t) for r in df.select("i", J.to_bigint(member).alias("b"),
                                                  J.to_text(member).alias("t")).collect()}
    for i, v in enumerate(values):
        assert out[i][0] == python_bigint(v), v
        if isinstance(v, str):
            assert out[i][1] == v
        elif isinstance(v, bool) or (isinstance(v, int) and abs(v) < 2 ** 63) or v is None:
            assert out[i][1] == (None if v is None else json.dumps(v)), v
