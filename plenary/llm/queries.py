"""The operators applied to the tables of a folder, each with a digest of its result.

Every function takes the session and the folder and returns a lazy result
over all rows of its table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenary.llm import chat, decontaminate, language, licenses, main_text, manifest, mixing, negatives, quality, sharding, simhash, token_files, warc
from plenary.llm.storage import written
from plenary.llm.text import word_count
from plenary.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    m = F.col("m")
    measured = _table(spark, folder, "documents").select("doc_id", quality.measures(F.col("text")).alias("m"))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        quality.base_failed(m).alias("base_failed"), quality.passes(m).alias("kept"), "m.n_lines", "m.n_stop_words",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of near-equal bytes."""
    text = F.col("text")
    sized = written(_table(spark, folder, "documents").select(
        "doc_id", sharding.byte_size(text).alias("size"), sharding.order_key(F.col("doc_id"), text).alias("key"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    ), "sharding")
    return sharding.shard(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of sources takes of every document."""
    text = F.col("text")
    sized = written(_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(text).alias("size"), mixing.place(F.col("doc_id"), text).alias("place"),
    ), "mixing")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def chat_texts(rows: DataFrame) -> DataFrame:
    """Digest of every conversation's training text, read back from that text."""
    turn_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_back(chat.formatted(chat.gathered(rows))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of the benchmark, and
    how many items have a passage there whose words stand near their places."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out)
    model = language.train(docs.where(~F.col("held_out")).select("doc_id", "lang", "text"))
    return docs.select("doc_id", "held_out", language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.size("found.spans").alias("n_spans"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return _table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page and read the archives back: one row per record.

    Size and digest of pages stored whole are taken from the payload that was read.
    """
    archives = warc.archive_folder(spark)
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(index, archives).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents declare."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Write every document's token ids and read the files back: place, number and
    checksum of its ids. The tokenizer lies in the folder that TOKENIZER_DIR names."""
    path = run_folder(spark, "tokens")
    settings = Path(os.environ["TOKENIZER_DIR"], tokenizer).read_text("utf-8")
    token_files.write_tokens(_table(spark, folder, "documents"), settings, path)
    return token_files.read_tokens(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def checked_documents(docs: DataFrame) -> DataFrame:
    """Manifest of documents, and whether each row as found later still belongs to it.

    ``found`` is a struct with the document's columns as they are now; the
    other columns are those that the manifest was made of.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.select(
        "doc_id", "lang", manifest.leaf(*map(F.col, fields)).alias("leaf"), manifest.leaf(*(F.col("found")[f] for f in fields)).alias("now")
    )
    hexed = manifest.text_of
    return manifest.build(leaves, "lang", "doc_id").withColumn("folded_root", manifest.folded(F.col("now"), F.col("proof"))).select(
        "doc_id", hexed(F.col("leaf")).alias("leaf"), hexed(F.col("subroot")).alias("subroot"), hexed(F.col("root")).alias("root"),
        hexed(manifest.proof_digest(F.col("proof"))).alias("proof_sha256"), hexed(F.col("folded_root")).alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for one vector in a hundred of ``vec_id``, ``label`` and ``embedding``."""
    rows = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return negatives.hard_negatives(rows, anchor=F.col("id") % 100 == 0)
