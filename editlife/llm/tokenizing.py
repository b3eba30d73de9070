"""Batch text tokenization inside Spark tasks, using the ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from editlife.llm.batches import to_binary_array, flatten_bytes
from editlife.llm.overlaps import ChunkingConfig, encode_in_chunks

# Maximum size of the text batch passed to one ``Encoder.encode`` call.
MAX_BATCH_BYTES = 4 * 1024 * 1024

_MAX_CACHE_BYTES = 32 * 1024 * 1024
_PIECES_PER_CALL = 64
_PLAIN_WORDS_PER_CALL = 256

# Split pattern that keeps contractions, letter runs, single digits and runs of other symbols, and drops whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Preprocessing steps that handle the text on each side of a word's trailing space independently.
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]

# Steps that also end a pre-token at that space.
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]

_MAX_WHITESPACE_CODE_POINT = 0x3000

# In this order, these steps pass a plain word to the model lowercased and stripped of leading whitespace.
_PLAIN_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]
_PLAIN_WORD = r"^[ \n]*[A-Za-z]{1,100}$"

# With _PLAIN_WORD_STEPS, a pre-token ends between a letter and one of these, and between either and a newline.
_CLOSING_PUNCTUATION = b'.,;:!?)"'


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON ``definition``, and whether it is known to encode each word independently."""

    definition: str
    is_word_by_word: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _is_word_by_word(json.loads(definition)))

    @classmethod
    def named(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read the tokenizer file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls.read(os.path.join(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes whole texts as token ids, without added special tokens, truncation or padding.

    The library spends most of its time splitting text and tracking offsets. Where the definition allows it, each
    distinct word is therefore encoded once, with its leading whitespace, and its ids are cached.
    Plain words (ASCII letters only) may skip preprocessing altogether: see ``_PlainWordEncoder``.
    """

    def __init__(
        self, file: TokenizerFile, chunking: ChunkingConfig = ChunkingConfig()
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(file.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._is_word_by_word = file.is_word_by_word
        self._chunking = chunking
        supports_plain_words = file.is_word_by_word and _supports_plain_words(
            json.loads(file.definition)
        )
        self._plain = (
            _PlainWordEncoder(self.tokenizer) if supports_plain_words else None
        )
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the final end offset."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._is_word_by_word:
            is_boundary[_spaces_after_words(data)] = True
        if self._plain:
            is_boundary[_punctuation_after_words(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        pa.default_memory_pool().release_unused()
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        # Evict the newer half of a full cache, since frequent words tend to be seen early.
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._known, self._ids = (
                array[: len(array) // 2] for array in (self._known, self._ids)
            )
        piece_indices = pc.index_in(self._known, unique_pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = other_misses = np.flatnonzero(cache_indices < 0)
        ids = [self._ids]
        if self._plain:
            is_plain = np.asarray(
                pc.match_substring_regex(unique_pieces.take(misses), _PLAIN_WORD)
            )
            plain_misses = misses[is_plain]
            other_misses = misses[~is_plain]
            misses = np.concatenate([plain_misses, other_misses])
            ids.append(self._plain.encode(unique_pieces.take(plain_misses)))
        ids.extend(
            self._encoded(
                unique_pieces.take(other_misses).cast(pa.string()).to_pylist()
            )
        )
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known, self._ids = pa.concat_arrays(
            [self._known, unique_pieces.take(misses)]
        ), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _encoded(self, pieces: list[str]) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            if max(map(len, batch)) <= self._chunking.chunk_chars:
                ids = [
                    encoding.ids
                    for encoding in self.tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                ]
            else:
                ids = [
                    [
                        n
                        for chunk in encode_in_chunks(
                            self.tokenizer, piece, self._chunking
                        )
                        for n in chunk.ids
                    ]
                    for piece in batch
                ]
            yield pa.array(ids, self._ids.type)


class _PlainWordEncoder:
    """Batch-encodes words with just the tokenizer's model, which must mark the last token of each word."""

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_last[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        text = np.insert(data, offsets[1:], ord(" ")).tobytes().decode().lower()
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[:-1:_PLAIN_WORDS_PER_CALL],
            len(text),
        ]
        id_list = []
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            id_list += self._bare.encode_batch_fast(
                [text[start:end]], add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._is_last[ids]) + 1), ids
        )


def broadcast_encoder(
    spark: SparkSession,
    file: TokenizerFile,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their Python worker's encoder.

    The encoder is stored in the worker's copy of a broadcast variable, so its cache is reused across the job's tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"file": (file.definition, file.is_word_by_word)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                TokenizerFile(*broadcast.value["file"]), chunking
            )
        return broadcast.value["encoder"]

    return get_encoder


def _preprocessing_steps(definition: dict) -> list[dict]:
    def flatten(stage: dict | None) -> list[dict]:
        if stage and stage["type"] == "Sequence":
            return [
                step
                for child in stage.get("normalizers", stage.get("pretokenizers"))
                for step in flatten(child)
            ]
        return [stage] if stage else []

    return flatten(definition["normalizer"]) + flatten(definition["pre_tokenizer"])


def _matches_any(step: dict, specs: list[dict]) -> bool:
    return any(
        all(step.get(name) == value for name, value in spec.items()) for spec in specs
    )


def _is_word_by_word(definition: dict) -> bool:
    pipeline = _preprocessing_steps(definition)
    return (
        all(_matches_any(step, _LOCAL_STEPS + _SPLITTING_STEPS) for step in pipeline)
        and any(_matches_any(step, _SPLITTING_STEPS) for step in pipeline)
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _supports_plain_words(definition: dict) -> bool:
    """Check that plain words reach the model unsplit, get an end-of-word suffix and cannot match an added token."""
    pipeline = _preprocessing_steps(definition)
    model = definition["model"]
    return (
        len(pipeline) == len(_PLAIN_WORD_STEPS)
        and all(
            _matches_any(step, [spec])
            for step, spec in zip(pipeline, _PLAIN_WORD_STEPS)
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            for token in definition["added_tokens"]
        )
        and model.get("end_of_word_suffix") == "</w>"
        and not model.get("continuing_subword_prefix")
        and not model.get("ignore_merges")
        and all(f"{letter}</w>" in model["vocab"] for letter in string.ascii_lowercase)
    )


def _punctuation_after_words(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of closing punctuation after an ASCII letter, and of newlines after either."""
    letters = list(string.ascii_letters.encode())
    punctuation = list(_CLOSING_PUNCTUATION)
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(letters, punctuation)] = is_boundary[
        letters + punctuation, ord("\n")
    ] = True
    next_bytes = data[1:]
    offsets = (
        np.flatnonzero((next_bytes <= max(punctuation)) & (next_bytes != ord(" "))) + 1
    )
    return offsets[is_boundary[data[offsets - 1], data[offsets]]]


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces in UTF-8 data, except where the preceding bytes could end a whitespace character."""
    offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *leading_bytes, last_byte = char.encode()
        is_whitespace_suffix[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ] = True
    return offsets[~is_whitespace_suffix[data[offsets - 2], data[offsets - 1]]]
