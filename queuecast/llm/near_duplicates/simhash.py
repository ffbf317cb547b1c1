"""Document-level SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42
# Small enough that per-bit counts cannot overflow a uint16.
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words`
    is treated as a single shingle. Null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ),
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + shift : start + shift + SHINGLES_PER_BATCH]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])
