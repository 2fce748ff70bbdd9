"""Exact sub-word encoding that meets each distinct word only once.

Texts are cut where a tokenizer always cuts as well: before the white space in
front of a word, and between letters, digits and marks. A text's ids are those of
its pieces in order. Workers keep the ids of pieces they have seen, and encode new
words many at a time.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

# Pieces a worker remembers: bounds its memory. The half not used lately is forgotten first.
MEMO_CHUNKS = 600_000
# Bytes of text to encode at once: the more, the fewer pieces are looked up again.
TEXT_BYTES = 6 << 20
# New words in one text for the tokenizer, and such texts at once.
_JOINED = 500
_HELD = 32

# Kinds of bytes. Others never part from their neighbours, but for a space or line feed before a word.
_OTHER, _LETTER, _DIGIT, _MARK, _SPACE, _LINE, _UNSURE = range(7)
# Two-byte letters from À to ÿ begin with this byte, as do two signs, × and ÷.
_LATIN, _TIMES, _DIVIDED = 0xC3, 0x97, 0xB7
_KINDS = np.full(256, _OTHER, np.uint8)
# White space other than the space and the line feed, and first bytes of characters that may be such.
_KINDS[[*range(9, 14), *range(28, 32), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_KINDS[33:127] = _MARK
_KINDS[48:58] = _DIGIT
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[[32, 10]] = _SPACE, _LINE
# An apostrophe begins endings such as 's.
_KINDS[39] = _OTHER
# Pieces of one kind of character; any number of them can be encoded as one text.
_PLAIN = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def _cuts_between(single_digits: bool) -> np.ndarray:
    """For a byte's kind times 8 plus the next byte's: whether a piece always ends between them."""
    cuts = np.zeros((8, 8), bool)
    plain = [_LETTER, _DIGIT, _MARK]
    cuts[np.ix_(plain, [*plain, _SPACE, _LINE])] = True
    cuts[plain, plain] = False
    cuts[_DIGIT, _DIGIT] = single_digits
    cuts[_LINE, plain] = True
    return cuts.ravel()


class TokenEncoder:
    """Encode texts with a ``tokenizers`` file, as packed unsigned integers of ``dtype``.

    A special token's string in a text gives that token's id, as the library does.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # A vocabulary either marks the tokens that end a word and drops white space, or has a token for a line feed.
        tokens = self._tokenizer.get_vocab()
        self._marks_ends = any(t.endswith("</w>") for t in tokens)
        self._edge = np.zeros(max(tokens.values()) + 1, bool)
        self._edge[[i for t, i in tokens.items() if (t.endswith("</w>") if self._marks_ends else t == "Ċ")]] = True
        self._cuts = _cuts_between(single_digits=self._marks_ends)
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The library's results take far more memory than the ids, so few are held at once.
        return [np.array(e.ids, self.dtype).tobytes() for i in range(0, len(texts), _HELD)
                for e in self._tokenizer.encode_batch_fast(texts[i:i + _HELD], add_special_tokens=False)]

    def _encode_plain(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of one kind of character each, many in one text on lines of their own."""
        groups = [pieces[i:i + _JOINED] for i in range(0, len(pieces), _JOINED)]
        out, width = [], self.dtype.itemsize
        for group, packed in zip(groups, self._encode([b"\n".join(g).decode() for g in groups])):
            at = np.flatnonzero(self._edge[np.frombuffer(packed, self.dtype)])
            starts, ends = (np.append(0, at[:-1] + 1), at + 1) if self._marks_ends else (
                np.append(0, at + 1), np.append(at, len(packed) // width))
            if len(ends) == len(group):
                out += [packed[a:b] for a, b in zip((starts * width).tolist(), (ends * width).tolist())]
            else:
                out += self._encode([x.decode() for x in group])
        return out

    def _learn(self, pieces: list[bytes]) -> None:
        plain = [x for x in pieces if _PLAIN.fullmatch(x)]
        self._known.update(zip(plain, self._encode_plain(plain)))
        others = [x for x in pieces if x not in self._known]
        self._known.update(zip(others, self._encode([x.decode() for x in others])))

    def _piece_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every piece, and the end of the data."""
        kinds = _KINDS[data]
        latin = np.flatnonzero(data == _LATIN)
        latin = latin[(data[latin + 1] != _TIMES) & (data[latin + 1] != _DIVIDED)]
        kinds[latin] = kinds[latin + 1] = _LETTER
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = self._cuts[kinds[:-1] * 8 + kinds[1:]]
        # The last space of several belongs to the word behind it, if the text goes on with one.
        spaces = np.flatnonzero((kinds == _SPACE) | (kinds == _LINE))
        last = np.zeros(len(data), bool)
        last[offsets[1:] - 1] = True
        spaces = spaces[~last[spaces]]
        cut[spaces[kinds[spaces + 1] < _SPACE]] = True
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; no special token is added."""
        if len(self._known) > MEMO_CHUNKS // 2:
            self._known, self._earlier = {}, self._known
        whole = [i for i, text in enumerate(texts) if any(s in text for s in self._special)]
        cut = list(texts)
        for i in whole:
            cut[i] = ""
        _, offsets, data = pa.array(cut, pa.large_string()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
        out = [b""] * len(texts)
        if offsets[-1]:
            bounds = self._piece_bounds(np.frombuffer(data, np.uint8)[:offsets[-1]], offsets)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])
            pieces = pieces.dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            missing = [x for x in distinct if x not in self._known]
            self._known.update([(x, self._earlier[x]) for x in missing if x in self._earlier])
            self._learn([x for x in missing if x not in self._earlier])
            ids = pa.array([self._known[x] for x in distinct], pa.large_binary())
            _, ends, packed = ids.take(pieces.indices).buffers()
            ends = np.frombuffer(ends, np.int64)[np.searchsorted(bounds, offsets)].tolist()
            packed = memoryview(packed) if packed else b""
            out = [bytes(packed[a:b]) for a, b in zip(ends, ends[1:])]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids
        return out


_LOADED: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The worker process's encoder for a tokenizer file; it outlives single tasks."""
    if path not in _LOADED:
        _LOADED[path] = TokenEncoder(path)
    return _LOADED[path]
