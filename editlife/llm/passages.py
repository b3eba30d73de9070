"""Split texts into passages and extract a fixed-length, language-agnostic feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from editlife.llm.batches import (
    flatten_bytes,
    slice_bounds,
    positions_within_groups,
    run_starts,
    fibonacci_hash,
)

PASSAGE_WORDS = 64

# ASCII character classes. Two implicit classes follow: all other ASCII characters, and non-ASCII bytes.
_CHAR_CLASSES = [
    " \t",
    "\n\v\f\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
]
_N_KINDS = len(_CHAR_CLASSES) + 2
_N_BLANK_KINDS = 2
_EXPLICIT_BYTE_CLASSES = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHAR_CLASSES)
    for char in chars
}
_BYTE_TO_CLASS = np.array(
    [
        _EXPLICIT_BYTE_CLASSES.get(byte, len(_CHAR_CLASSES) + (byte > 127))
        for byte in range(256)
    ],
    np.uint8,
)

_WORD_LENGTHS, _WORD_BUCKETS = 16, 64

N_FEATURES = _N_KINDS**2 + _WORD_LENGTHS + _WORD_BUCKETS + 3

# Feature extraction uses dozens of bytes per input byte, so even a single text is processed in blocks of this size.
_BLOCK_BYTES = 1024 * 1024


def passage_features(
    texts: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words is one passage.
    The features are the square roots of: the relative frequencies of character class bigrams, word lengths and word
    hash buckets; the duplicate ratios of words and word bigrams; and the passage length relative to the maximum.
    """
    data, offsets = flatten_bytes(texts)
    # Delimit the texts with a newline before each one and after the last.
    data = np.insert(data, offsets, ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    pre_word_offsets = _word_boundaries(_BYTE_TO_CLASS[data] >= _N_BLANK_KINDS)[::2]

    first_words, n_passages = _split_passages(
        np.searchsorted(pre_word_offsets, offsets)
    )
    first_bytes = np.append(pre_word_offsets, 0)[first_words]
    first_bytes[np.cumsum(n_passages) - n_passages] = offsets[:-1]
    n_words = np.diff(first_words, append=len(pre_word_offsets))
    n_bytes = np.diff(first_bytes, append=offsets[-1])

    features = np.empty((len(n_words), N_FEATURES), np.float32)
    for first_passage, length in slice_bounds(n_bytes, block_bytes):
        block = slice(first_passage, first_passage + length)
        start = first_bytes[first_passage]
        features[block] = _compute_features(
            data[start : start + n_bytes[block].sum() + 1],
            n_bytes[block],
            n_words[block],
        )
    return features, n_passages


def _compute_features(
    data: np.ndarray, n_bytes: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Compute features for consecutive passages. A whitespace byte must start each passage and follow the last."""
    char_classes = _BYTE_TO_CLASS.take(data)
    is_word = char_classes >= _N_BLANK_KINDS
    boundaries = _word_boundaries(is_word)
    hashes = _word_hashes(np.where(is_word, data, 0), boundaries)
    word_lengths = boundaries[1::2] - boundaries[::2]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[(np.cumsum(n_words) - n_words)[n_words > 0]] = 0
    ratios = np.column_stack(
        [
            _relative_frequencies(
                char_classes[:-1] * _N_KINDS + char_classes[1:], _N_KINDS**2, n_bytes
            ),
            _relative_frequencies(
                np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, n_words
            ),
            _relative_frequencies(
                (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, n_words
            ),
            _duplicate_ratio(hashes, n_words),
            _duplicate_ratio(fibonacci_hash(prev_hashes) + hashes, n_words),
            n_words / PASSAGE_WORDS,
        ]
    )
    return np.sqrt(ratios, dtype=np.float32)


def _word_boundaries(is_word: np.ndarray) -> np.ndarray:
    """Return two interleaved offsets per word: the byte before the word and its last byte."""
    return np.flatnonzero(is_word[1:] != is_word[:-1])


def _split_passages(word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each passage's first word, and the passage count of each text."""
    n_words = np.diff(word_offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_idx = np.repeat(np.arange(len(n_words)), n_passages)
    return (
        word_offsets[text_idx]
        + positions_within_groups(n_passages)
        * n_words[text_idx]
        // n_passages[text_idx],
        n_passages,
    )


def _word_hashes(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash each word from its byte bigrams."""
    hash_by_bigram = fibonacci_hash(
        fibonacci_hash(np.arange(2**16, dtype=np.uint64))
    ).astype(np.uint32)
    bigram_hashes = hash_by_bigram.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint32), np.cumsum(bigram_hashes, dtype=np.uint32)]
    )
    return fibonacci_hash(
        (prefix_sums[boundaries[1::2]] - prefix_sums[boundaries[::2]]).astype(np.uint64)
    )


def _relative_frequencies(
    values: np.ndarray, n_values: int, sizes: np.ndarray
) -> np.ndarray:
    """Compute the relative frequency of each value within consecutive groups of the given ``sizes``."""
    bin_ids = np.repeat(np.arange(len(sizes)) * n_values, sizes) + values
    return (
        np.bincount(bin_ids, minlength=len(sizes) * n_values).reshape(-1, n_values)
        / np.maximum(sizes, 1)[:, None]
    )


def _duplicate_ratio(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    keys = np.sort(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | (hashes >> 32).astype(np.int64)
    )
    n_distinct = np.bincount(keys[run_starts(keys)] >> 32, minlength=len(sizes))
    return (sizes - n_distinct) / np.maximum(sizes, 1)
