"""Token ids of whole text columns under a public byte-level BPE vocabulary.

Equal pieces of text have equal ids, so a slice of texts is cut into the
vocabulary's pieces (a word with the space before it, a number, signs, white
space) all at once, and each distinct piece is encoded a single time.
"""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from curdflow.llm import words

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END = "<|endoftext|>"
#: Distinct pieces whose ids a worker keeps for later slices.
KEPT_PIECES = 800_000

_LETTER, _NUMBER, _SPACE, _SIGN, _OTHER = range(5)
_CLASS = np.full(256, _SIGN, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA), *range(0x80, 0xC0)]] = _LETTER
_CLASS[48:58] = _NUMBER
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[0xC0:0xC3], _CLASS[0xCA:] = _OTHER, _OTHER


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where PIECES starts a new match in texts of ASCII characters and Latin letters only."""
    kind = _CLASS[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    fresh = row_start[:-1].copy()
    fresh[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    joined = np.zeros(len(data), bool)
    joined[1:] = data[:-1] == 32
    starts = fresh & (space | row_start[:-1] | ~joined)
    last_space = np.flatnonzero(space[:-1] & ~space[1:] & ~row_start[1:-1])
    starts[last_space] = True
    quote = np.flatnonzero(starts[:-1] & (data[:-1] == 39) & (kind[1:] == _LETTER) & ~row_start[1:-1])
    if len(quote):
        padded = np.concatenate((data, [0, 0, 0]))
        one, two = padded[quote + 1], padded[quote + 2]
        two = np.where(np.concatenate((row_start, [True, True]))[quote + 2], 0, two)
        short = np.isin(one, [ord(letter) for letter in "stmd"])
        long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
        size = np.where(short, 2, np.where(long, 3, 0))
        quote, size = quote[size > 0], size[size > 0]
        starts[quote + 1] = False
        after = quote + size
        after = after[after < len(data)]
        starts[after[kind[after] == _LETTER]] = True
    return np.flatnonzero(starts)


class Vocabulary:
    """Encodes text columns with the vocabulary in a .json or .tiktoken file; ids are below 2**16."""

    def __init__(self, path: str):
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.size = len(ranks) + 1
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END: len(ranks)})
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the row bounds in them; null is empty."""
        data, offsets = words.text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint16), np.zeros(len(offsets), np.int64)
        lead = np.flatnonzero(data[:-1] == 0xC3)
        odd = np.concatenate((np.flatnonzero(_CLASS[data] == _OTHER), lead[np.isin(data[lead + 1], [0x97, 0xB7])], np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))))
        rare = np.unique(np.searchsorted(offsets, odd, side="right") - 1)
        starts = piece_starts(data, offsets)
        ends = np.concatenate((starts[1:], [len(data)]))
        names = words.hashes(data, starts, ends, words.EXACT_CODES[0])
        which, distinct = pd.factorize(names)
        example = np.zeros(len(distinct), np.int64)
        example[which[::-1]] = np.arange(len(which))[::-1]
        ids = self._distinct(data, starts[example], ends[example], distinct)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 2
        table = np.frombuffer(b"".join(ids), np.uint16)
        heads = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        counts = lengths[which]
        total = np.concatenate(([0], np.cumsum(counts)))
        out = table[np.repeat(heads[which] - total[:-1], counts) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        return self._with_rare(out, bounds, texts, rare) if len(rare) else (out, bounds)

    def _distinct(self, data, starts, ends, names) -> list[bytes]:
        known, encode, text = self.known, self.encoding.encode_ordinary, data.tobytes()
        if len(known) > KEPT_PIECES:
            known.clear()
        found = []
        for name, start, end in zip(names.tolist(), starts.tolist(), ends.tolist()):
            ids = known.get(name)
            if ids is None:
                ids = known[name] = array("H", encode(text[start:end].decode("utf-8", "replace"))).tobytes()
            found.append(ids)
        return found

    def _with_rare(self, ids, bounds, texts, rare):
        """Replace the ids of rows with further characters or marks of special tokens by those of the whole text."""
        parts = [ids[first:end] for first, end in zip(bounds[:-1], bounds[1:])]
        for row in rare.tolist():
            parts[row] = np.array(self.encoding.encode(texts[row].as_py(), allowed_special="all"), np.uint16)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(part) for part in parts])))


_open: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each worker."""
    if path not in _open:
        _open[path] = Vocabulary(path)
    return _open[path]


def default_vocabulary() -> str:
    """The file byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
