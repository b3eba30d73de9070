"""Binary format for token files. Depends only on numpy, so a training loop can read the files without Spark.

Token ids are replaced by their frequency ranks so that most fit in one byte. The ranks are encoded with Stream VByte
(Lemire, Kurz and Rupp, 2018): each takes one to four data bytes, and a separate control byte stores the lengths of
four values, two bits each, least significant bits first. All integers are little-endian. A file is a sequence of
blocks with this layout:

    8 bytes         magic number ``SVBTOK01``
    4 int64         global token offset, document count, count of documents with null ids (stored first),
                    and data length in bytes
    int64 per doc   document ids
    int64 per doc   token counts
    control bytes   one per four tokens, with the last group padded with rank 0
    data bytes

File names sort in document order. The sidecar file ``ids_by_rank.u32`` lists the token ids by descending frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

RANKS_FILE = "ids_by_rank.u32"
SUFFIX = ".tokens"

_MAGIC = b"SVBTOK01"
_CODE_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup table from control byte to a mask of the stored bytes in a group of four uint32 values (16 bytes).
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _CODE_SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values with Stream VByte, returning the control bytes and the data bytes."""
    groups = np.pad(numbers.astype("<u4", copy=False), (0, -len(numbers) % 4)).reshape(
        -1, 4
    )
    codes = (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.view(np.uint8).ravel().compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` Stream VByte values using a control byte lookup and one vectorized scatter."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view("<u4")[:count]


@dataclass(frozen=True)
class TokenBlock:
    """A block of consecutive documents, with their ``doc_ids``, ``lengths`` and concatenated token ``ranks``."""

    start: int
    n_unnamed: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        control, data = encode_numbers(self.ranks)
        header = [self.start, len(self.doc_ids), self.n_unnamed, len(data)]
        return b"".join(
            [
                _MAGIC,
                np.concatenate([header, self.doc_ids, self.lengths]).astype("<i8"),
                control,
                data,
            ]
        )


def read_blocks(file: BinaryIO) -> Iterator[TokenBlock]:
    """Yield the blocks of an open token file. Raise ``ValueError`` if it is truncated or has a bad magic number."""

    def read_array(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(file.read(np.dtype(dtype).itemsize * count), dtype, count)

    while magic := file.read(len(_MAGIC)):
        if magic != _MAGIC:
            raise ValueError("not a token file")
        start, n_docs, n_null_ids, n_bytes = read_array("<i8", 4).tolist()
        doc_ids = read_array("<i8", n_docs)
        lengths = read_array("<i8", n_docs)
        n_tokens = int(lengths.sum())
        control = read_array("u1", (n_tokens + 3) // 4)
        data = read_array("u1", n_bytes)
        yield TokenBlock(
            start, n_null_ids, doc_ids, lengths, decode_numbers(control, data, n_tokens)
        )
