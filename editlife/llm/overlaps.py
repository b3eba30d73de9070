"""Tokenize a very large text in overlapping chunks, producing exactly the same ids as a single pass.

Tokenizing takes on the order of a hundred bytes of memory per character, and tokens near either end of a chunk can be
wrong. However, text is first split into pre-tokens that are encoded independently, and pre-tokenization carries no
state across a boundary and looks ahead at most one pre-token. So once two chunks agree on a boundary away from their
ends, the left chunk is correct up to that boundary and the right chunk is correct from there on.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Tokenizer

# Minimum distance in characters between a chunk edge and a usable boundary. The margin must also cover the longest
# special token, since a chunk edge could split one.
_MIN_MARGIN = 8


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk stride (``chunk_chars``) and initial overlap between adjacent chunks (``overlap_chars``)."""

    chunk_chars: int = 16_384
    overlap_chars: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars <= self.chunk_chars:
            raise ValueError("overlap_chars must be positive and at most chunk_chars")


@dataclass(frozen=True)
class ChunkTokens:
    """The token ids a chunk contributes, and the number of times its overlap with the next chunk was doubled."""

    ids: list[int]
    widenings: int


class _Chunk:
    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start = start
        self.end = min(end, len(text))
        self.ids = encoding.ids
        self._spans = encoding.offsets
        self._pre_tokens = encoding.word_ids

    def boundaries(self, start: int, end: int) -> dict[int, int]:
        """Map the full-text offset of each pre-token boundary in ``[start, end)`` to its token index in this chunk."""
        spans, pre_tokens = self._spans, self._pre_tokens
        token_indices = range(
            max(bisect_left(spans, (start - self.start,)), 1),
            bisect_left(spans, (end - self.start,)),
        )
        return {
            self.start + spans[i][0]: i
            for i in token_indices
            if pre_tokens[i] != pre_tokens[i - 1] and spans[i - 1][1] <= spans[i][0]
        }


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, config: ChunkingConfig
) -> Iterator[ChunkTokens]:
    """Yield token ids chunk by chunk. If no common boundary is found, the overlap grows to the end of the text."""
    margin = max(
        [
            _MIN_MARGIN,
            *(
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    left = _Chunk(tokenizer, text, 0, config.chunk_chars)
    start_idx = 0
    widenings = 0
    while left.end < len(text):
        overlap = config.overlap_chars << widenings
        right = _Chunk(
            tokenizer, text, left.end - overlap, left.end + config.chunk_chars
        )
        boundary = _find_stable_boundary(left, right, margin)
        if boundary:
            yield ChunkTokens(left.ids[start_idx : boundary[0]], widenings)
            left, start_idx, widenings = right, boundary[1], 0
        else:
            left = _Chunk(tokenizer, text, left.start, left.end + overlap)
            widenings = widenings + 1
    yield ChunkTokens(left.ids[start_idx:], widenings)


def _find_stable_boundary(
    left: _Chunk, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return each chunk's token index for a common boundary whose adjacent pre-tokens match in full, or None."""
    left_index, right_index = (
        chunk.boundaries(right.start + margin, left.end - margin)
        for chunk in (left, right)
    )
    common_offsets = sorted(left_index.keys() & right_index.keys())
    for before, offset, after in zip(
        common_offsets, common_offsets[1:], common_offsets[2:]
    ):
        if (
            left.ids[left_index[before] : left_index[after]]
            == right.ids[right_index[before] : right_index[after]]
        ):
            return left_index[offset], right_index[offset]
    return None
