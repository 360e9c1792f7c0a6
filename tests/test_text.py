"""Text helpers against Python's own whitespace rules, on generated strings."""

import random

from pyspark.sql import functions as F

from ordersmith.functions.logs import ORDER_MARKER, extract_order_no
from ordersmith.functions.text import strip

WHITESPACE = [chr(c) for c in range(0x3001) if chr(c).isspace()]
OTHER = list("ab-XY_01#:é茶") + ["​", "﻿"]


def random_text(rng, n):
    return "".join(rng.choice(WHITESPACE if rng.random() < 0.4 else OTHER) for _ in range(n))


def python_token(line):
    if ORDER_MARKER not in line:
        return None
    words = line.split(ORDER_MARKER)[1].split()
    return words[0] if words else None


def test_strip_matches_python(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(0, 12)) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.s) for r in df.select("t", strip("t").alias("s")).collect()]
    assert all(s == t.strip() for t, s in got)


def test_order_token_matches_python(spark):
    rng = random.Random(2)
    lines = []
    for _ in range(400):
        parts = [random_text(rng, rng.randint(0, 6)) for _ in range(rng.randint(1, 3))]
        lines.append(ORDER_MARKER.join(parts) if rng.random() < 0.8 else parts[0])
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = [(r.line, r.po) for r in df.select("line", extract_order_no(F.col("line")).alias("po")).collect()]
    assert all(po == python_token(ln) for ln, po in got)
