r"""Split texts into pre-tokens: the words and punctuation whose boundaries tokens never cross.

Byte-level tokenizers split with this pattern, which is applied here to megabytes at a time::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from rostrum.llm.arrays import BLOCK_BYTES, flatten, unflatten

_LETTER, _NUMBER, _SIGN, _BLANK, _UNSEEN = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# A space after a visible ASCII character always starts a pre-token, regardless of context.
_SAFE_SPLIT_BOUNDARY = re.compile(rb"[!-~](?= )")


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for one block of a batch of texts."""

    distinct: pa.Array  # unique pre-tokens
    sequence: np.ndarray  # all pre-tokens in order, as indices into ``distinct``
    text_offsets: (
        np.ndarray
    )  # start offset of each text in ``sequence``, plus the final end offset

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct pre-token, over the pre-tokens of each text."""
        prefix_sums = np.concatenate([[0], np.cumsum(values[self.sequence])])
        return np.diff(prefix_sums[self.text_offsets])


class PreTokenizer:
    """Pre-tokenizer for valid UTF-8 texts that keeps each special token as a single pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._byte_kinds = self._kinds_of(np.arange(256)).tobytes()

    def split(
        self, texts: pa.Array, block_bytes: int = BLOCK_BYTES
    ) -> Iterator[PreTokens]:
        """Yield the pre-tokens of ``texts`` in blocks, limiting memory even for one long text."""
        data, offsets = flatten(texts)
        start = 0
        while start < len(data):
            # Merge a short remainder into the preceding block.
            is_last = len(data) - start <= 1.25 * block_bytes
            min_end = len(data) if is_last else start + block_bytes
            text_end = offsets[np.searchsorted(offsets, min_end)]
            match = _SAFE_SPLIT_BOUNDARY.search(data, min_end, text_end)
            end = match.end() if match else text_end
            bounds = np.clip(offsets, start, end) - start
            splits = self._cuts(data[start:end], bounds)
            encoded = unflatten(data[start:end], splits).dictionary_encode()
            yield PreTokens(
                encoded.dictionary,
                encoded.indices.to_numpy(),
                splits.searchsorted(bounds),
            )
            start = end

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        special_spans = [
            match.span()
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
            for match in self._special.finditer(raw, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[np.array(special_spans, int)] = True

        kinds = self._kind_of_each_byte(raw)
        is_split = is_boundary.copy()
        is_split[1:-1] |= kinds[1:] != kinds[:-1]
        # Split off the last whitespace character before a word: a space becomes the word's prefix,
        # and any other whitespace becomes its own pre-token.
        last_whitespace = np.flatnonzero(
            is_split[1:] & ~is_boundary[1:] & (kinds == _BLANK)
        )
        is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_split[last_whitespace] = True

        contraction_spans = np.array(
            [match.span() for match in _CONTRACTION.finditer(raw)], int
        )
        start, end = contraction_spans.reshape(-1, 2).T
        is_standalone = (
            is_split[start] & ~is_boundary[start + 1] & ~is_boundary[end - 1]
        )
        is_split[start[is_standalone] + 1] = False
        is_split[end[is_standalone]] = True

        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)

    def _kind_of_each_byte(self, raw: bytes) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        kinds = np.frombuffer(raw.translate(self._byte_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return kinds

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, caching the results.

        Classifies with the ``tokenizers`` library because its Unicode tables differ from Python's.
        """
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                kind
                for kind, text in examples.items()
                if len(split(text + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        return self._kinds[code_points]
