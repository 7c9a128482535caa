"""Cut texts into the pre-tokens that a byte-level vocabulary encodes one by one.

The vocabulary's split pattern never joins certain neighbours: a letter and the
punctuation after it, a word and the space after it, and so on. Texts are cut at
exactly those places, found with array operations over their bytes. Each pre-token
alone then has as many tokens as inside its text. Where bytes don't tell, as in
scripts beyond the Latin one, no cut is made and a pre-token is longer.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

UNKNOWN, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, WHITE = range(7)
PRINTED = (LETTER, DIGIT, MARK, APOSTROPHE)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, UNKNOWN, np.uint8)
    classes[33:127] = MARK
    classes[ord("0") : ord("9") + 1] = DIGIT
    classes[ord("A") : ord("Z") + 1] = LETTER
    classes[ord("a") : ord("z") + 1] = LETTER
    classes[ord("'")] = APOSTROPHE
    classes[ord(" ")] = SPACE
    classes[9:14] = WHITE
    # First bytes of the accented Latin letters, U+00C0 to U+017F.
    classes[0xC3:0xC6] = LETTER
    return classes


def _pairs(*pairs: tuple[int, int]) -> np.ndarray:
    """A table over two classes in one number, the first times eight."""
    table = np.zeros(64, bool)
    table[[8 * before + after for before, after in pairs]] = True
    return table


CLASSES = _byte_classes()
#: No cut lies between these: "'s" and the like hold an apostrophe and letters.
JOINED = {(c, c) for c in PRINTED} | {(MARK, APOSTROPHE), (APOSTROPHE, MARK), (APOSTROPHE, LETTER)}
#: Whether a cut lies between a byte of one class and a byte of another.
CUTS = _pairs(*[(b, a) for b in PRINTED for a in (*PRINTED, SPACE, WHITE) if (b, a) not in JOINED])
#: A line break or tab and a printed character after it.
AFTER_WHITE = _pairs(*[(WHITE, c) for c in PRINTED])


class PreTokenizer:
    """Pre-tokens of a byte-level vocabulary and their numbers of tokens."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already.
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError(f"{tokenizer_file} doesn't split texts by the byte-level pattern")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(tokenizer_file: str) -> PreTokenizer:
        """One instance per worker process and file."""
        return PreTokenizer(tokenizer_file)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pre-tokens of the texts in order, and how many each text has."""
        offsets, data = string_buffers(texts.cast(pa.large_string()).fill_null(""))
        if not len(data):
            return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
        starts = offsets[:-1][np.diff(offsets) > 0]
        cut = self._cuts(data, starts)
        cut[starts] = True
        bounds = np.append(np.flatnonzero(cut), len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return pieces, np.diff(np.searchsorted(bounds, offsets))

    def _cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether a pre-token surely starts at each byte, whatever texts stand before and after."""
        classes = CLASSES[data]
        lead = np.flatnonzero(data - np.uint8(0xC3) < 3)
        lead = lead[lead + 1 < len(data)]
        classes[lead + 1] = LETTER
        # The multiplication and division signs lie among the accented letters.
        signs = lead[(data[lead] == 0xC3) & np.isin(data[lead + 1], [0x97, 0xB7])]
        classes[signs] = classes[signs + 1] = UNKNOWN
        pairs = classes[:-1] * np.uint8(8) + classes[1:]
        cut = np.zeros(len(data), bool)
        cut[1:] = CUTS[pairs]
        # A single line break between printed characters stands alone. In longer gaps the last one may.
        lone = cut[1:-1] & AFTER_WHITE[pairs[1:]]
        lone[starts[(starts > 0) & (starts < len(data) - 1)] - 1] = False
        cut[2:] |= lone
        text = None
        for token in self.added:
            # A text that spells an added token gets its id, so it stays in one piece.
            text = data.tobytes() if text is None else text
            at = text.find(token)
            while at >= 0:
                inside = slice(at + 1, at + len(token))
                if np.searchsorted(starts, inside.start) == np.searchsorted(starts, inside.stop):
                    cut[inside] = False
                at = text.find(token, at + len(token))
        return cut

    def count(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return np.fromiter((len(e) for e in encoded), np.int64, len(pieces))


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from 0 and the bytes they refer to, of an array of large strings."""
    if not len(strings):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data
