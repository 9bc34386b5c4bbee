"""Texts as files of token ids, compressed by rules, that can be read at any token.

The files are Parquet. A row is a block of whole documents in the order of
their ids, at most about ``BLOCK_TOKENS`` tokens unless one document has more:

- ``part`` and ``number``: the block's place in the order of all blocks,
- ``doc_ids``, ``sizes``: the documents and their tokens, the end token included,
- ``symbols``, ``ends``: the compressed ids, and where each document's symbols end,
- ``left``, ``right``, ``lengths``: the rules, and the tokens that each expands to;
  rule ``i`` is symbol ``base + i``.

Numbers in binary columns are little-endian and unsigned, with 32 bits. Every
document ends with the end token, so a null or empty text has one token.
Documents that share an id stand next to each other in the order of their texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.grammar import Block, compress, expand
from plenary.llm.storage import broadcast_if_small, written
from plenary.llm.token_ids import Encoder

BLOCK_TOKENS = 1 << 19
#: Texts that are encoded at a time.
TEXTS = 256
BINARY = ("symbols", "left", "right", "lengths")
LAYOUT = (
    "part int, number int, doc_ids array<{id}>, sizes array<long>, ends array<long>, base long, "
    "symbols binary, left binary, right binary, lengths binary"
)


def write_tokens(docs: DataFrame, settings: str, path: str, end: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` of all documents and write the files to ``path``.

    ``settings`` is the content of a tokenizer's JSON file.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core; more threads in each would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, number = Encoder(settings), TaskContext.get().partitionId(), 0
        base = max(end + 1, *encoder.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        held_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(ids) for ids in held], dtype=np.int64)
            b = compress(np.concatenate(held), np.cumsum(sizes), base)
            row = {"part": [part], "number": [number], "doc_ids": pa.array([held_ids], pa.list_(id_type)), "sizes": [sizes], "ends": [b.ends], "base": [base]}
            numbers = {"symbols": b.symbols, "left": b.left, "right": b.right, "lengths": b.lengths()}
            row |= {name: [x.astype("<u4").tobytes()] for name, x in numbers.items()}
            return pa.RecordBatch.from_pydict({name: x if isinstance(x, pa.Array) else pa.array(x, KINDS.get(name)) for name, x in row.items()})

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for some in (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS)):
                for key, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    if held and size + len(ids) >= BLOCK_TOKENS:
                        yield block()
                        held_ids, held, size, number = [], [], 0, number + 1
                    held_ids.append(key)
                    held.append(np.append(ids, np.uint32(end)))
                    size += len(ids) + 1
        if held:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, LAYOUT.format(id=docs.schema["doc_id"].dataType.simpleString())).write.parquet(path)


KINDS = {"part": pa.int32(), "number": pa.int32(), "sizes": pa.list_(pa.int64()), "ends": pa.list_(pa.int64())}


def read_block(row: dict) -> tuple[Block, np.ndarray]:
    """The block of one row of the files, and its rules' lengths; ``grammar.tokens`` reads any stretch of it."""
    numbers = {name: np.frombuffer(row[name], dtype="<u4") for name in BINARY}
    block = Block(row["base"], numbers["left"], numbers["right"], numbers["symbols"], np.array(row["ends"], dtype=np.int64))
    return block, numbers["lengths"].astype(np.int64)


def read_tokens(files: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids``, its ids with 32 bits each."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sized = written(files.select("part", "number", size.alias("size")), "tokens")
    # One row for each task that wrote, so a single task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, "part").select(
        "part", "number", (F.col("before") + F.col("inside")).alias("start")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = row["sizes"].values.to_numpy()
                block, _ = read_block({name: x.as_py() for name, x in row.items() if name not in ("doc_ids", "sizes")})
                ids, ends = expand(block.symbols, block.left, block.right, block.base).astype("<u4"), np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "start": pa.array(row["start"].as_py() + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids": pa.array([part.tobytes() for part in np.split(ids, ends[:-1])], pa.binary()),
                })

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One narrow row for each block; joined by broadcast, so that the blocks themselves stay where they are read.
    starts = broadcast_if_small(written(starts, "tokens"))
    return files.join(starts, ["part", "number"]).mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids binary")
