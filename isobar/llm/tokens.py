"""Token ids of whole texts, encoding each distinct word of a batch once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from isobar.llm import words

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LINE_END = 32, 10
#: First bytes of the UTF-8 characters beyond ASCII among which white space is found.
_TWO_BYTE_LEAD, _THREE_BYTE_LEADS = 0xC2, (0xE1, 0xE2, 0xE3)


class WordTokenizer:
    """Byte-level BPE with a vocabulary file in JSON.

    The split pattern always breaks before a single space and around a single line
    end. Texts are cut there, and only there, so that equal words need encoding
    once and the ids are those of the uncut text. Strings that the vocabulary adds as
    tokens of their own, such as ``<|endoftext|>``, become their one id wherever they stand.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        entries = content["model"]["vocab"]
        self._added = {token["content"].encode(): token["id"] for token in content.get("added_tokens", [])}
        # Of strings that start alike, the longest counts.
        self._find_added = re.compile(b"|".join(re.escape(t) for t in sorted(self._added, key=len, reverse=True)) or b"(?!)")
        # Printable bytes are written as themselves, the others in order from code point 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(printable))
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in entries.items() if i not in self._added.values()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self._token_bytes[i] = len(token)

    @staticmethod
    def _may_end_space(raw: np.ndarray) -> np.ndarray:
        """For every byte, whether a white-space character may end there."""
        found = words.WHITE_SPACE[raw] | ((raw >= 0x1C) & (raw <= 0x1F))
        found[1:] |= raw[:-1] == _TWO_BYTE_LEAD
        for lead in _THREE_BYTE_LEADS:
            found[2:] |= raw[:-2] == lead
        return found

    def _cuts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start."""
        before = self._may_end_space(raw)
        after = words.WHITE_SPACE[raw] | ((raw >= 0x1C) & (raw <= 0x1F)) | np.isin(raw, (_TWO_BYTE_LEAD, *_THREE_BYTE_LEADS))
        single = (raw == SPACE) | (raw == LINE_END)
        single[1:] &= ~before[:-1]
        single[:-1] &= ~after[1:]
        start = single.copy()
        start[1:] |= single[:-1] & (raw[:-1] == LINE_END)
        start[bounds[:-1][bounds[:-1] < len(raw)]] = True
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            for found in self._find_added.finditer(raw, a, b):
                start[found.start() : found.end()] = False
                start[found.start()] = True
                if found.end() < len(raw):
                    start[found.end()] = True
        return np.flatnonzero(start)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a large_string array without nulls."""
        raw, bounds = words.text_bytes(texts)
        if not len(raw):
            yield from (np.zeros(0, dtype=np.uint32) for _ in range(len(texts)))
            return
        starts = self._cuts(raw, bounds)
        offsets = np.append(starts, len(raw))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
        coded = pieces.dictionary_encode()
        codes = coded.indices.to_numpy()
        flat, first, count = self._encode_words(coded.dictionary)
        edges = np.searchsorted(starts, bounds)
        for a, b in zip(edges, edges[1:]):
            own = codes[a:b]
            n = count[own]
            ends = np.cumsum(n)
            yield flat[np.repeat(first[own] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]

    def _encode_words(self, distinct: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct words, one after the other, with each word's place and number of ids."""
        raw, bounds = words.text_bytes(distinct)
        # Words that start with a space and end in none are encoded in one string.
        plain = (raw[bounds[:-1]] == SPACE) & ~self._may_end_space(raw)[bounds[1:] - 1]
        joined = distinct.filter(pa.array(plain))
        joined, ends = words.text_bytes(joined)
        ids = self._encoding.encode_to_numpy(joined.tobytes().decode(), disallowed_special=())
        place = np.searchsorted(np.cumsum(self._token_bytes[ids]), ends[1:]) + 1 if len(ids) else np.zeros(0, np.int64)
        count = np.zeros(len(distinct), dtype=np.int64)
        count[plain] = np.diff(place, prepend=0)
        others = distinct.filter(pa.array(~plain)).to_pylist()
        rest = [np.array([self._added[w]] if w in self._added else self._encoding.encode_ordinary(w.decode()), dtype=np.uint32) for w in others]
        count[~plain] = [len(r) for r in rest]
        first = np.zeros(len(distinct), dtype=np.int64)
        first[plain] = place - count[plain]
        first[~plain] = len(ids) + np.cumsum(count[~plain]) - count[~plain]
        return np.concatenate([ids.astype(np.uint32), *rest]), first, count
