"""Token ids of whole texts by a byte-level BPE tokenizer.

Such a tokenizer never merges across a single space or newline between two
words, so a text's ids are those of its pieces in a row: space-led words and
newlines.  Each distinct piece is encoded once and remembered, which gives the
same ids as encoding whole texts in a fraction of the time.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quantpanel.llm.text import Block

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_PIECES = 300_000  # in each of two generations that a Python worker remembers
TEXT_BYTES = 4 << 20  # of text per block, so that pieces repeat within it
WORDS = 2_000  # encoded in one call, as the tokenizer takes some kilobytes for each
WORD = re.compile(rb" ?[!-~\xc3-\xe0\x80-\xbf]+")  # surely without inner white space


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_starts(block: Block) -> np.ndarray:
    """Byte positions where a text can be cut without changing its ids.

    That is every text's start, every single space between two words, and
    both sides of every single newline between two words.  A neighbour that may
    belong to a wide white-space character rules a cut out.
    """
    data = np.pad(block.data, (3, 1), constant_values=32)
    here, after = data[3:-1], data[4:]
    before, second, third = data[2:-2], data[1:-3], data[:-4]
    wide = lambda b: (b == 0xC2) | ((b >= 0xE1) & (b <= 0xE3))
    solid = lambda b: (b > 32) & (b != 127)
    lone = solid(before) & solid(after) & ~wide(after)
    lone &= (before < 128) | ~(wide(second) | wide(third))
    newline = lone & (here == 10)
    cut = newline | lone & (here == 32)
    cut[1:] |= newline[:-1]
    cut[block.bounds[1:-1][block.bounds[1:-1] < len(cut)]] = True
    cut[:1] = True
    return np.flatnonzero(cut)


def kept_in_worker(key: str, make: Callable[[], object]) -> object:
    """This Python worker's value for ``key``, made once.

    Spark reuses workers, so later tasks profit from the pieces that earlier ones
    have encoded.  Task functions arrive with fresh module globals each time; the
    values are therefore kept in a module of their own.
    """
    home = sys.modules.setdefault("quantpanel_encoders", types.ModuleType("quantpanel_encoders"))
    if key not in vars(home):
        setattr(home, key, make())
    return getattr(home, key)


def worker_encoder(path: str, special_as_text: bool = False) -> TokenEncoder:
    """This Python worker's encoder for a tokenizer."""
    return kept_in_worker(f"{path} {special_as_text}", lambda: TokenEncoder(path, special_as_text))


class PieceEncoder:
    """Encodes blocks of texts piece by piece and remembers each distinct piece."""

    def __init__(self, max_pieces: int = MAX_PIECES):
        self.max_pieces = max_pieces
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, pieces: list[bytes]) -> None:
        """Put the ids (unsigned 32-bit) of new pieces in ``known``."""
        raise NotImplementedError

    def encode(self, block: Block, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) of the block's texts, each text closed by
        ``end_id`` if one is given, and the number of ids of each text."""
        starts = self.starts(block)
        offsets = np.append(starts, len(block.data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(block.data))]).dictionary_encode()
        flat, first, size = self._ids(pieces.dictionary.to_pylist())
        which = pieces.indices.to_numpy()
        sizes = size[which]
        n = np.bincount(block.owner(starts), weights=sizes, minlength=len(block)).astype(np.int64)
        ends = np.cumsum(sizes)
        ids = flat[np.arange(sizes.sum()) + np.repeat(first[which] - ends + sizes, sizes)]
        if end_id is None:
            return ids, n
        closed = np.full(len(ids) + len(n), end_id, dtype=np.uint32)
        body = np.ones(len(closed), dtype=bool)
        body[np.cumsum(n + 1) - 1] = False
        closed[body] = ids
        return closed, n + 1

    def starts(self, block: Block) -> np.ndarray:
        """Where the block's texts are cut into pieces."""
        return piece_starts(block)

    def _ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the pieces in a row, and where each piece's ids lie."""
        if len(self.known) > self.max_pieces:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for piece in map(pieces.__getitem__, missing):
            if piece in self.older:
                self.known[piece] = self.older[piece]
            else:
                new.append(piece)
        self.learn(new)
        for i in missing:
            found[i] = self.known[pieces[i]]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        return np.frombuffer(b"".join(found), dtype=np.uint32), np.cumsum(size) - size, size


class TokenEncoder(PieceEncoder):
    """Encodes by a tokenizer file, as the tokenizer's own call would.

    The name of a special token inside a text gives that token's id, unless
    ``special_as_text`` is set; then a text can never hold a control token.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        added = () if special_as_text else self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile(b"|".join(re.escape(str(token.content).encode()) for token in added) or b"(?!)")

    def starts(self, block: Block) -> np.ndarray:
        """A text that holds a special token's name is one piece."""
        starts = piece_starts(block)
        if self.special.search(block.data):
            whole = np.array([self.special.search(block.data[a:b]) is not None for a, b in zip(block.bounds, block.bounds[1:])])
            starts = starts[~whole[block.owner(starts)] | np.isin(starts, block.bounds)]
        return starts

    def learn(self, pieces: list[bytes]) -> None:
        words = []
        for piece in pieces:
            if WORD.fullmatch(piece):
                words.append(piece)
            else:
                self._learn_one(piece)
        for at in range(0, len(words), WORDS):
            part = words[at: at + WORDS]
            text = b"\n".join([*part, b"."])
            if self.special.search(text):
                for piece in part:
                    self._learn_one(piece)
            else:
                self._learn_words(part, text.decode())

    def _learn_one(self, piece: bytes) -> None:
        ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        self.known[piece] = np.array(ids, dtype=np.uint32).tobytes()

    def _learn_words(self, words: list[bytes], text: str) -> None:
        """Encode many words at once, as the lines of one text.  They hold no
        white space but a leading space, so each newline is an id by itself."""
        (newline,) = self.tokenizer.encode("\n").ids
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype=np.uint32)
        ends = np.flatnonzero(ids == newline)
        if len(ends) != len(words):
            raise ValueError("the tokenizer merges newlines with words")
        raw, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word], begin = raw[begin:end], end + 4
