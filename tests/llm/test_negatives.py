"""Hard negatives against a comparison of all pairs, and the curve that orders the blocks."""

import math
from random import Random

import numpy as np
from pyspark.sql import functions as F

from plenary.llm import hilbert, negatives

SCHEMA = "id long, label int, vector array<float>, page int"


def brute_force(rows, anchors, scale=256, positives=5, best=5, margin=80):
    good = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (i, label, v) in enumerate(good):
        if not anchors(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for k, (j, other, w) in enumerate(good) if k != at)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            close = [s for s in scored if s[2] != label and -margin * p <= -100 * s[0] <= -100 * p][:best]
            found += [(i, pid, rank, n[1], -p, -n[0]) for rank, n in enumerate(close, 1)]
    return sorted(found)


def test_equals_comparison_of_all_pairs(spark):
    source = Random(3)
    centres = [[source.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, source.randrange(3), [c + source.gauss(0, 0.3) for c in source.choice(centres)], 0) for i in range(300)]
    rows += [(300 + i, i % 3, [0.5] * 6, 0) for i in range(40)]  # equal vectors
    rows += [(900, None, [1.0] * 6, 0), (910, 1, None, 0), (920, 1, [None, 1.0], 0), (930, 1, [math.nan] * 6, 0), (940, 2, [math.inf] * 6, 0), (950, 1, [2.0], 0), (960, 0, [], 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in docs.collect()]  # single precision
    got = negatives.hard_negatives(docs.repartition(3), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_blocks_out_of_reach_are_not_read(spark):
    """An anchor in one cluster never needs the blocks of the opposite one."""
    rows = [(i, i % 2, [side + side * i / 5000, side], 0) for side in (1.0, -1.0) for i in range(1024)]
    whole = negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(1), 256, F.lit(False))
    blocks = negatives.write_blocks(negatives.along_curve(whole), 5)
    window = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(1).cast("long").alias("low"), F.lit(1 << 40).alias("high")))
    anchor = spark.createDataFrame([(0, 1, [256, 256])], "row long, label int, vector array<int>").withColumn("windows", window)
    read = negatives.blocks_to_read(negatives.batched(anchor), blocks).join(blocks, ["part", "number"])
    assert 0 < read.count() < blocks.count()
    assert all((np.frombuffer(r.high, "<i4") > 0).any() for r in read.collect())


def test_no_rows_and_no_anchors(spark):
    docs = spark.createDataFrame([(1, 1, [1.0], 0), (2, 2, [1.0], 0)], SCHEMA)
    assert negatives.hard_negatives(docs.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(docs, F.lit(False)).count() == 0


def test_the_curve_visits_every_cell_once_in_steps_of_one():
    for axes, bits in ((2, 3), (3, 2), (5, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        order = np.lexsort(hilbert.places(cells, bits).T[::-1])
        steps = np.abs(np.diff(cells[order], axis=0)).sum(axis=1)
        assert (steps == 1).all()
