"""NumPy helpers for processing Arrow batches of text on executors."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20
SLICE_BYTES = 2**20

SEPARATOR, LETTER, MARK = range(3)
# Lookup table from byte to character class. Every byte of a non-ASCII character counts as a letter.
WORD_AND_PUNCT_BYTE_CLASSES = np.array(
    [
        (
            LETTER
            if b > 127 or bytes([b]).isalnum()
            else SEPARATOR if bytes([b]).isspace() else MARK
        )
        for b in range(256)
    ],
    np.uint8,
)
WORD_BYTE_CLASSES = np.where(
    WORD_AND_PUNCT_BYTE_CLASSES == LETTER, LETTER, SEPARATOR
).astype(np.uint8)


class HashedTokens(NamedTuple):
    """The 64-bit hash and source text index of each token in a batch, in token order."""

    hashes: np.ndarray
    owners: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless it is already configured.

    Spark's default suits short rows. With full documents it would use tens of megabytes off-heap, several times over.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is below ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def slice_texts(texts: pa.Array) -> list[slice]:
    """Split texts into slices of about 1 MB so that working memory is independent of Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_tokens(texts: pa.Array, class_table: np.ndarray) -> HashedTokens:
    """Hash each token, defined as a run of bytes of the same non-separator class. ``texts`` must have no nulls."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    text_ends = np.cumsum(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_ends[-1])
    byte_classes = class_table.take(data)
    boundaries = np.flatnonzero(
        byte_classes != np.concatenate([[np.uint8(SEPARATOR)], byte_classes[:-1]])
    )
    is_token = byte_classes[boundaries[:-1]] != SEPARATOR
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]

    # Vectorized across tokens: hash eight bytes of each per iteration until the longest is consumed.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix_bits((ends - starts).astype(np.uint64))
    pending = np.arange(len(starts))
    offsets = starts
    while len(pending):
        remaining_bytes = ends[pending] - offsets
        excess_bits = (8 * (8 - remaining_bytes).clip(min=0)).astype(np.uint64)
        hashes[pending] = mix_bits(
            hashes[pending] + (uint64_view[offsets] << excess_bits)
        )
        pending = pending[remaining_bytes > 8]
        offsets = offsets[remaining_bytes > 8] + 8
    return HashedTokens(
        hashes,
        np.arange(len(texts)).repeat(
            np.diff(np.searchsorted(starts, text_ends), prepend=0)
        ),
    )
