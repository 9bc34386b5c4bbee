"""Token ids, their compression and their files against direct encoding."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plenary.llm import grammar, token_files, token_ids

#: Made up for the test: white space, contractions, other scripts and a string that names a special token.
TEXTS = [
    "", None, " a", "a  b", "a\n b \n\nc", "\0x y", "x  y", "tab\t z <|endoftext|> q", "it 's  don't x½1 a½ ½1 x1", "é  ü 漢字 12 3",
    "dŽ漢 ɐb bɐ ok", "\n\nx y", "a.\n b", "     x", "a ", "word " * 3000, "y" * 5000, "naïve's café'll",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")


def direct(tokenizer: str, texts: list) -> list[list[int]]:
    t = Tokenizer.from_str(tokenizer)
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_ids_equal_direct_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(token_ids, "STRETCH", 50)
    monkeypatch.setattr(token_ids, "KEPT", 40)
    assert [ids.tolist() for ids in token_ids.Encoder(tokenizer).encode(TEXTS)] == direct(tokenizer, TEXTS)


def test_tokenizer_gets_few_pieces_at_a_time(tokenizer, monkeypatch):
    monkeypatch.setattr(token_ids, "PIECES", 3)
    encoder, sizes = token_ids.Encoder(tokenizer), []
    if not encoder.cuts:
        pytest.skip("this tokenizer gets whole texts")
    plain = encoder.tokenizer

    class Counted:
        def encode_batch_fast(self, pieces, **options):
            sizes.append(len(pieces))
            return plain.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Counted()
    assert [ids.tolist() for ids in encoder.encode(TEXTS)] == direct(tokenizer, TEXTS)
    assert max(sizes) == 3


def test_kept_pieces_take_little_memory(tokenizer):
    encoder = token_ids.Encoder(tokenizer)
    if not encoder.cuts:
        pytest.skip("this tokenizer gets whole texts")
    letters = bytes.maketrans(b"0123456789", b"abcdefghij")
    # Made up for the test: 50,000 different words.
    text = "".join(f" {i}" for i in range(50_000)).encode().translate(letters).decode()
    tracemalloc.start()
    ids = encoder.encode([text])[0]
    size = len(ids)
    del ids
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert size == len(direct(tokenizer, [text])[0])
    assert kept < 80 * 50_000


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sté漢1½²_ \n\t .,-"), max_size=30), max_size=4))
def test_cuts_never_change_ids(texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = test_cuts_never_change_ids.__dict__.setdefault("settings", Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8"))
    encoder = test_cuts_never_change_ids.__dict__.setdefault("encoder", token_ids.Encoder(tokenizer))
    plain = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == plain


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=60), min_size=1, max_size=6), st.integers(0, 70), st.integers(0, 70))
def test_compressed_ids_come_back_whole_and_in_part(documents, start, stop):
    ids = np.array([i for d in documents for i in d], dtype=np.uint32)
    block = grammar.compress(ids, np.cumsum([len(d) for d in documents]), base=5, least=2)
    assert grammar.expand(block.symbols, block.left, block.right, 5).tolist() == ids.tolist()
    for number, document in enumerate(documents):
        assert grammar.tokens(block, block.lengths(), number).tolist() == document
        assert grammar.tokens(block, block.lengths(), number, start, stop).tolist() == document[start:stop]


def test_repeats_become_rules():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    block = grammar.compress(ids, np.array([len(ids)]), base=50)
    assert len(block.symbols) < len(ids) / 20 and block.lengths().max() >= 32


def test_files_hold_every_document_in_order(spark, tmp_path, tokenizer, monkeypatch):
    texts = [*TEXTS, "again"]
    docs = spark.createDataFrame([(7 * i % 19 if i < 18 else 7, t, i) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    token_files.write_tokens(docs.repartition(3), tokenizer, str(tmp_path / "tokens"), end=3)
    files = spark.read.parquet(str(tmp_path / "tokens"))
    got = sorted((r.start, r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(files).collect())
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id, r.text is not None, (r.text or "").encode()))
    at, expected = 0, []
    for row, ids in zip(rows, direct(tokenizer, [r.text for r in rows])):
        expected.append((at, row.doc_id, len(ids) + 1, [*ids, 3]))
        at += len(ids) + 1
    assert got == expected
    some = max(files.collect(), key=lambda r: len(r.doc_ids)).asDict()
    block, lengths = token_files.read_block(some)
    last = len(some["doc_ids"]) - 1
    assert grammar.tokens(block, lengths, last)[-1] == 3 and len(grammar.tokens(block, lengths, last)) == some["sizes"][last]


def test_no_documents_give_no_rows(spark, tmp_path, tokenizer):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer, str(tmp_path / "none"))
    assert token_files.read_tokens(spark.read.schema(token_files.LAYOUT.format(id="bigint")).parquet(str(tmp_path / "none"))).count() == 0
