"""Hard negatives: rows of another label that score almost as high as a positive.

A score is the inner product of two vectors of whole numbers. All vectors are
sorted along a Hilbert curve and written in blocks of neighbours, each with
its least and greatest value per dimension. These bound every score that an
anchor can reach in the block, so an anchor reads only blocks whose bounds
meet one of its windows of scores: first those that may hold a closer
positive than its own block does, then, per positive, those that may hold a
negative within the margin.

Rows without a label or vector, or with a component that is null or not
finite, take no part. Components are scaled, rounded down and kept within
``LIMIT``, so that scores are exact. Shorter vectors count as padded with
zeros. Equal scores stand in the order of ids. An anchor without positives,
or a positive without negatives, gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.hilbert import places
from plenary.llm.storage import written

LIMIT = 1 << 26
#: Bits of each dimension that the curve looks at.
GRID_BITS = 4
#: Vectors in a block, and anchors that are compared with it at a time.
BLOCK = 1024
#: Blocks that are shuffled together once there are many.
PAGE = 64
FAR = 1 << 62

BLOCKS = "part int, number int, rows array<long>, ids array<long>, labels array<int>, floors array<long>, vectors binary, low binary, high binary"
FOUND = "anchor long, window long, row long, id long, score long"


def whole_vectors(rows: DataFrame, scale: int, anchor: Column) -> DataFrame:
    """Rows that take part, as ``id``, ``label``, ``is_anchor`` and ``vector`` of whole numbers of one length."""
    good = rows.where(F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    scaled = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    ready = good.select("id", "label", F.coalesce(anchor, F.lit(False)).alias("is_anchor"), scaled.alias("vector"))
    width = ready.agg(F.max(F.size("vector"))).first()[0] or 0
    return ready.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))))


def along_curve(rows: DataFrame) -> DataFrame:
    """The rows in the order of the Hilbert curve, written, with their number as ``row``."""
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    least, span = least or 0, max(1, (most or 0) - (least or 0) + 1)

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy()).astype(np.int64)
        cells = (points - least) * (1 << GRID_BITS) // span
        return pd.Series([p.tobytes() for p in places(cells, GRID_BITS)] if points.shape[1] else [b""] * len(points))

    placed = written(rows.withColumn("place", place("vector")), "negatives")
    order = ["place", "id"]
    return written(placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place").withColumn("row", F.monotonically_increasing_id()), "negatives")


def write_blocks(rows: DataFrame, positives: int) -> DataFrame:
    """Blocks of neighbours with their bounds. ``floors`` holds, for each anchor,
    the score of its last positive if it had none but those of its own block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                part = part.take(pa.array(np.lexsort([part.column("row"), part.column("id")])))
                vectors, labels, rows = _matrix(part.column("vector")), part.column("labels").to_numpy(), part.column("row").to_numpy()
                anchors = np.flatnonzero(part.column("is_anchor").to_numpy(zero_copy_only=False))
                score = _product(vectors[anchors], vectors)
                score[(labels[anchors, None] != labels) | (rows[anchors, None] == rows)] = -FAR
                floors = np.full(len(rows), FAR)
                floors[anchors] = np.sort(score, axis=1)[:, -positives] if len(rows) >= positives else -FAR
                first = int(rows.min())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([first >> 33], pa.int32()), "number": pa.array([(first & (1 << 33) - 1) // BLOCK], pa.int32()),
                    "rows": pa.array([rows]), "ids": pa.array([part.column("id").to_numpy()]), "labels": pa.array([labels]),
                    "floors": pa.array([floors]), "vectors": pa.array([vectors.astype("<i4").tobytes()]),
                    "low": pa.array([vectors.min(axis=0).astype("<i4").tobytes()]), "high": pa.array([vectors.max(axis=0).astype("<i4").tobytes()]),
                })

    ready = rows.select("row", F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("labels"), "is_anchor", "vector")
    blocks = written(ready.mapInArrow(pack, BLOCKS), "negatives")
    # Few blocks are pages of their own, to spread the work; many share one, so that anchors are copied less.
    size = max(1, min(PAGE, blocks.count() // PAGE))
    page = Window.orderBy("part", "of")
    pages = blocks.select("part", F.expr(f"number div {size}").alias("of")).distinct().withColumn("page", F.row_number().over(page) - 1)
    return written(blocks.withColumn("of", F.expr(f"number div {size}")).join(pages, ["part", "of"]).drop("of"), "negatives")


def batched(anchors: DataFrame) -> DataFrame:
    """Rows of ``row``, ``label``, ``vector`` and ``windows``, ``BLOCK`` of them at a time in an array named ``anchors``."""
    numbered = written(anchors.withColumn("_n", F.monotonically_increasing_id()), "negatives")
    together = F.collect_list(F.struct("row", "label", "vector", "windows"))
    return written(numbered.groupBy(F.expr(f"_n div {BLOCK}").alias("batch")).agg(together.alias("anchors")), "negatives")


def blocks_to_read(batches: DataFrame, blocks: DataFrame) -> DataFrame:
    """``batch``, ``part`` and ``number`` of the blocks whose bounds meet a window of some anchor of the batch."""
    bounds = blocks.groupBy("page").agg(F.collect_list(F.struct("part", "number", "low", "high")).alias("bounds"))
    last = blocks.agg(F.max("page")).first()[0]
    offered = batches.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(last)) if last is not None else F.array().cast("array<int>")))

    def choose(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for i in range(batch.num_rows):
                _, _, vectors, at, _, low, high = _unpack(batch.column("anchors")[i].values)
                zones = batch.column("bounds")[i].values
                least, most = (np.array([np.frombuffer(z.as_py(), "<i4") for z in zones.field(side)], dtype=np.int64) for side in ("low", "high"))
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                top, bottom = _product(up, most) + _product(down, least), _product(up, least) + _product(down, most)
                wanted = ((top[at] >= low[:, None]) & (bottom[at] <= high[:, None])).any(axis=0)
                keep = pa.array(np.flatnonzero(wanted))
                yield pa.RecordBatch.from_pydict({
                    "batch": pa.array(np.repeat(batch.column("batch")[i].as_py(), len(keep)), pa.int64()),
                    "part": zones.field("part").take(keep), "number": zones.field("number").take(keep),
                })

    return written(offered.join(bounds, "page").select("batch", "anchors", "bounds").mapInArrow(choose, "batch long, part int, number int"), "negatives")


def search(anchors: DataFrame, blocks: DataFrame, same_label: bool, best: int) -> DataFrame:
    """The ``best`` rows of each window of each anchor, with ``rank``.

    ``anchors`` has ``row``, ``label``, ``vector`` and ``windows``, an array of
    ``key``, ``low`` and ``high``.
    """
    def score(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for i in range(batch.num_rows):
                rows, labels, vectors, at, keys, low, high = _unpack(batch.column("anchors")[i].values)
                others, ids, their = (batch.column(name)[i].values.to_numpy() for name in ("rows", "ids", "labels"))
                block = np.frombuffer(batch.column("vectors")[i].as_py(), "<i4").reshape(len(ids), -1).astype(np.int64)
                fits = ((labels[:, None] == their) == same_label) & (rows[:, None] != others)
                window, place, found = _best(_product(vectors, block), fits, at, low, high, best)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(rows[at[window]]), "window": pa.array(keys[window]), "row": pa.array(others[place]),
                    "id": pa.array(ids[place]), "score": pa.array(found),
                })

    batches = batched(anchors)
    chosen = blocks_to_read(batches, blocks).join(blocks.select("part", "number", "page"), ["part", "number"])
    wanted = chosen.groupBy("batch", "page").agg(F.collect_list(F.struct("part", "number")).alias("wanted"))
    pairs = wanted.join(batches, "batch").join(blocks, "page").where(F.array_contains("wanted", F.struct("part", "number")))
    found = pairs.select("anchors", "rows", "ids", "labels", "vectors").mapInArrow(score, FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best), "negatives")


def _best(scores, fits, at, low, high, best) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, column and score of the best fitting columns of each window; earlier columns win ties."""
    score = scores[at]
    score = np.where(fits[at] & (score >= low[:, None]) & (score <= high[:, None]), score, -FAR)
    least = np.partition(score, -best, axis=1)[:, -best] if score.shape[1] > best else np.full(len(score), -FAR)
    window, place = np.nonzero((score >= least[:, None]) & (score > -FAR))
    found = score[window, place]
    order = np.lexsort([place, -found, window])
    window, place, found = window[order], place[order], found[order]
    rank = np.arange(len(window)) - np.searchsorted(window, window)
    return window[rank < best], place[rank < best], found[rank < best]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: in floating point as long as that can hold them."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), dtype=np.int64)
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _unpack(anchors: pa.StructArray):
    """Row, label and vector of each anchor; anchor, key, low and high of each window."""
    windows = anchors.field("windows")
    at = np.repeat(np.arange(len(anchors)), np.diff(windows.offsets.to_numpy()))
    return (
        anchors.field("row").to_numpy(), anchors.field("label").to_numpy(), _matrix(anchors.field("vector")),
        at, *(windows.flatten().field(name).to_numpy() for name in ("key", "low", "high")),
    )


def hard_negatives(
    rows: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, margin: int = 80
) -> DataFrame:
    """Negatives of each positive of each anchor, best first.

    ``rows`` has ``id``, ``label`` and ``vector``; ``anchor`` picks the rows to
    search for. Positives are an anchor's best rows of the same label. A
    negative scores at most as high as the positive, and at least ``margin``
    per cent of it. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    ordered = along_curve(whole_vectors(rows, scale, anchor))
    blocks = write_blocks(ordered, positives)
    floors = blocks.select(F.explode(F.arrays_zip("rows", "floors")).alias("x")).select(F.col("x.rows").alias("row"), F.col("x.floors").alias("floor"))
    window = [F.lit(0).cast("long").alias("key"), F.col("floor").alias("low"), F.lit(FAR).alias("high")]
    anchors = ordered.where("is_anchor").join(floors, "row").select("row", "id", "label", "vector", F.array(F.struct(*window)).alias("windows"))
    close = search(anchors, blocks, True, positives)
    lowest = F.expr(f"(score * {margin} + if(score > 0, 99, 0)) div 100")  # rounded up
    spans = close.groupBy("anchor").agg(F.collect_list(F.struct(F.col("row").alias("key"), lowest.alias("low"), F.col("score").alias("high"))).alias("windows"))
    again = anchors.drop("windows").join(spans.withColumnRenamed("anchor", "row"), "row")
    hard = search(again, blocks, False, negatives)
    return (
        hard.join(close.select("anchor", F.col("row").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "window"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
