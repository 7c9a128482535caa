"""Tokenise many texts at once by encoding each distinct pre-token of a batch once.

The ids of a text's pre-tokens in a row are the ids of the text (see
:mod:`tidewatch.llm.pre_tokens`). A batch holds most pre-tokens many times; the
tokenizer sees each once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidewatch.llm.pre_tokens import PreTokenizer, string_buffers

#: Bytes after which a space surely starts a new pre-token: all but white space and parts
#: of characters beyond ASCII, since some of those are white space too.
CUT_AFTER = ~np.isin(np.arange(256), [*range(9, 14), *range(28, 33), *range(128, 256)])
SPACE = 32
#: Bytes of pre-tokens that are handed to the tokenizer as one text.
JOINED_BYTES = 1 << 18


class PieceTokenizer:
    def __init__(self, tokenizer_file: str):
        self.splitter = PreTokenizer(tokenizer_file)
        self.tokenizer = self.splitter.tokenizer
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = self.tokenizer.get_added_tokens_decoder()
        self.n_bytes = np.zeros(max(*vocabulary.values(), *added) + 1, np.int64)
        # Each character of a byte-level token stands for one byte.
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # Added tokens are written as they are; a text that spells one gets its id.
        for token_id, token in added.items():
            self.n_bytes[token_id] = len(token.content.encode())

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(tokenizer_file: str) -> PieceTokenizer:
        """One instance per worker process and file."""
        return PieceTokenizer(tokenizer_file)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per text and all ids in order, each text closed by ``end_id``."""
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        pieces, per_text = self.splitter.split(texts)
        pieces = pieces.dictionary_encode()
        n_ids, ids = self._encode_pieces(pieces.dictionary)
        code = pieces.indices.to_numpy()
        n_here = n_ids[code]
        ends = np.cumsum(n_here)
        first = (np.cumsum(n_ids) - n_ids)[code]
        flat = ids[np.repeat(first - ends + n_here, n_here) + np.arange(n_here.sum())]
        text_ends = np.r_[0, ends][np.r_[0, np.cumsum(per_text)]]
        return np.diff(text_ends) + 1, np.insert(flat, text_ends[1:], end_id)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids per piece, and all ids in the order of the pieces."""
        offsets, data = string_buffers(pieces)
        starts, ends = offsets[:-1], offsets[1:]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        # Pieces between two safe cuts can follow one another in one text.
        whole = (data[starts] == SPACE) & CUT_AFTER[data[ends - 1]]
        joined, own = string_buffers(pieces.filter(pa.array(whole)))
        texts = []
        at = 0
        while at < len(joined) - 1:
            upto = max(at + 1, int(np.searchsorted(joined, joined[at] + JOINED_BYTES, "right")) - 1)
            texts.append(own[joined[at] : joined[upto]].tobytes().decode())
            at = upto
        flat = np.concatenate([*self._encode_texts(texts), np.zeros(0, np.uint32)])
        reached = np.r_[0, np.cumsum(self.n_bytes[flat])]
        n_ids = np.zeros(len(starts), np.int64)
        n_ids[whole] = np.diff(np.searchsorted(reached, joined))
        rest = self._encode_texts(pieces.filter(pa.array(~whole)).to_pylist())
        n_ids[~whole] = [len(r) for r in rest]
        out = np.empty(n_ids.sum(), np.uint32)
        of_whole = np.repeat(whole, n_ids)
        out[of_whole], out[~of_whole] = flat, np.concatenate([*rest, np.zeros(0, np.uint32)])
        return n_ids, out

    def _encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
