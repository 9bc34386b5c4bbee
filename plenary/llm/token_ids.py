"""Token ids of whole texts, by a tokenizer of the ``tokenizers`` library.

Texts repeat most of their words, so a text is cut where the tokenizer's own
rules never let a token go on, and every distinct piece is encoded once. What is
kept of a piece stands in arrays, which take far less memory than strings. Any
other tokenizer gets whole texts. The ids are the same either way. Strings of special tokens inside a text are ordinary
text. A null text is an empty one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

#: Between a character that is no white space and a blank.
CUT = re.compile(r"(?<=\S)(?= )")
#: A blank and ASCII letters.
WORD = re.compile(rb" [A-Za-z]+")
#: Characters of a text that are cut into pieces at a time.
STRETCH = 1 << 19
#: Pieces whose ids are kept; when there are more, all are forgotten.
KEPT = 500_000
#: Cells of the table that finds a kept piece (a power of two, above ``KEPT`` and ``STRETCH``).
CELLS = 1 << 20
#: Pieces that the tokenizer gets at a time: what it returns takes far more memory than the ids.
PIECES = 4096
#: A piece of up to 23 bytes is kept under three numbers: its bytes, and its length in the last byte.
LONGEST = 23
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Any odd factors will do; they spread the pieces over the cells.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def splits_at_words(spec: dict) -> bool:
    """Whether a tokenizer's settings never let a token go past the places where ``piece_starts`` cuts."""
    split = spec.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        and not spec.get("normalizer") and not spec.get("truncation") and not spec.get("padding")
        and all(t.get("special") for t in spec.get("added_tokens", []))
        # All bytes are tokens, so that none is left out.
        and sum(len(token) == 1 for token in spec["model"]["vocab"]) >= 256
    )


class Encoder:
    """Encodes texts; keeps the ids of pieces it has seen."""

    def __init__(self, settings: str):
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(settings)
        self.cuts = splits_at_words(spec)
        if self.cuts:
            vocab = spec["model"]["vocab"]
            # A byte of the text is one character of a token's name.
            self.sizes = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
            self.sizes[list(vocab.values())] = [len(token) for token in vocab]
        self._forget()

    def _forget(self) -> None:
        # Piece 0 is none: the empty cells point to it.
        self.cells = np.zeros(CELLS, dtype=np.int32)
        self.keys = np.zeros((3, 1), dtype=np.uint64)
        self.ids = np.zeros(0, dtype=np.uint32)
        self.first = np.zeros(2, dtype=np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.cuts:
            return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        found: list[list[np.ndarray]] = [[] for _ in texts]
        held, size = [], 0
        for number, text in enumerate(texts):
            for stretch in stretches(text or ""):
                held.append((number, stretch))
                size += len(stretch)
                if size >= STRETCH:
                    self._encode_held(held, found)
                    held, size = [], 0
        self._encode_held(held, found)
        return [parts[0] if len(parts) == 1 else np.concatenate(parts or [self.ids[:0]]) for parts in found]

    def _encode_held(self, held: list[tuple[int, str]], found: list[list[np.ndarray]]) -> None:
        parts = [stretch.encode() for _, stretch in held]
        ends = np.cumsum([len(part) for part in parts])
        if not parts or not ends[-1]:
            return
        data = b"".join(parts)
        starts = piece_starts(np.frombuffer(data, dtype=np.uint8), ends)
        at = self._places(data, starts, np.diff(starts, append=len(data)))
        length = np.diff(self.first)[at]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], length)]
        for (number, _), part in zip(held, np.split(ids, total[np.searchsorted(starts, ends[:-1])])):
            found[number].append(part)

    def _places(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number under which each piece's ids are kept; the tokenizer gets the pieces that are new."""
        eights = np.ndarray(len(data) + 17, dtype="<u8", buffer=data + bytes(24), strides=(1,))
        keys = np.stack([eights[starts + 8 * n] & FIRST_BYTES[np.clip(sizes - 8 * n, 0, 8)] for n in range(3)])
        short = sizes <= LONGEST
        keys[2, short] |= sizes[short].astype(np.uint64) << np.uint64(56)
        cells = ((keys * FACTORS[:, None]).sum(axis=0) >> np.uint64(65 - CELLS.bit_length())).astype(np.int64)
        places = np.where(short, self.cells[cells], 0)
        # Another piece may have taken the cell: then it stands in one of the next.
        at = np.flatnonzero(places)
        while len(at := at[(self.keys[:, places[at]] != keys[:, at]).any(axis=0)]):
            cells[at] = (cells[at] + 1) % CELLS
            places[at] = self.cells[cells[at]]
            at = at[places[at] > 0]
        missing = np.flatnonzero(places == 0)
        if not len(missing):
            return places
        pieces = [data[i:j] for i, j in zip(starts[missing].tolist(), (starts + sizes)[missing].tolist())]
        new = dict(zip(pieces, missing.tolist()))
        words = [piece for piece in new if WORD.fullmatch(piece)]
        new = {piece: new[piece] for piece in words} | new
        kept = self.keys.shape[1]
        if kept > 1 and kept + len(new) > KEPT:
            self._forget()
            return self._places(data, starts, sizes)
        self._add(list(new), len(words))
        one = np.fromiter(new.values(), np.int64, len(new))
        self.keys = np.concatenate([self.keys, keys[:, one]], axis=1)
        numbers = np.arange(kept, kept + len(new), dtype=np.int32)
        places[missing] = np.fromiter(map(dict(zip(new, numbers.tolist())).__getitem__, pieces), np.int32, len(pieces))
        numbers, wanted = numbers[short[one]], cells[one[short[one]]]
        while len(numbers):
            free = self.cells[wanted] == 0
            self.cells[wanted[free]] = numbers[free]
            left = self.cells[wanted] != numbers
            numbers, wanted = numbers[left], (wanted[left] + 1) % CELLS
        return places

    def _add(self, new: list[bytes], words: int) -> None:
        """Keep the ids of new pieces, of which the first ``words`` are a blank and letters."""
        coded, lengths = [self.ids], [self.first[:0]]
        for i in range(0, words, PIECES):
            some = new[i : min(i + PIECES, words)]
            # A token never goes past a blank, so words are encoded as one text and told apart by their bytes.
            ids = np.array(self._encoded([b"".join(some)])[0], dtype=np.uint32)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word) for word in some])) + 1
            coded.append(ids)
            lengths.append(np.diff(ends, prepend=0))
        for i in range(words, len(new), PIECES):
            found = self._encoded(new[i : i + PIECES])
            coded += [np.array(ids, dtype=np.uint32) for ids in found]
            lengths.append(np.array([len(ids) for ids in found]))
        self.ids = np.concatenate(coded)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(lengths))])

    def _encoded(self, pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)]


def piece_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts that end at ``ends``.

    A piece ends before a blank that follows a visible character, after a run of
    Latin letters, and after a single line break between visible characters.
    """
    alone = (text | 32) - 97 < 26
    letter = alone.copy()
    # Two bytes from \u00c0 to \u023f, without the signs for times and divided by.
    letter[1:] |= (text[:-1] - 0xC3 < 6) & ~((text[:-1] == 0xC3) & ((text[1:] == 0x97) | (text[1:] == 0xB7)))
    plain = text - 33 < 94
    seen = plain | letter
    starts = np.zeros(len(text) + 1, dtype=bool)
    starts[1:-1] = (seen[:-1] & (text[1:] == 32)) | (letter[:-1] & (text[1:] < 128) & ~alone[1:])
    starts[2:-1] |= seen[:-2] & (text[1:-1] == 10) & plain[2:]
    starts[0] = True
    starts[ends] = True
    return np.flatnonzero(starts[:-1])


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``STRETCH`` characters, each but the first beginning with a blank where it may be cut."""
    start = 0
    while len(text) - start > STRETCH and (cut := CUT.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]
