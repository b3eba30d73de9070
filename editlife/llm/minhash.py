"""Document fingerprints using one-permutation MinHash, implemented as column expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin follows its own random probe sequence and copies the first non-empty bin (optimal
densification; Shrivastava, 2017). Only a few low bits of each bin are stored, and ``likeness`` corrects for the
resulting collisions (Li and König, 2010). No shuffle is needed, and no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.llm.expressions import once, shingle_hashes

_WORD_BITS = 64

# Expressions cannot loop, so this many hashed probes are unrolled. The fallback scans all bins in hash order.
_DIRECT_PROBES = 24


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for ``bins * bits``-bit fingerprints over ASCII-lowercased shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                "bins must be a power of two and bits one of 1, 2, 4, 8 and 16, for 64 bits or more"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint as an array of 64-bit words.

        A text shorter than a shingle is treated as one shingle. Nulls and texts with no words get the same fingerprint.
        """
        hashes = shingle_hashes(F.coalesce(text, F.lit("")), self.shingle_words)
        return once(once(self._bin_minima(hashes), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def add_mismatched_bins(acc: Column, xor_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
            )
            mismatch_bits = reduce(lambda x, y: x.bitwiseOR(y), shifted)
            return acc + F.bit_count(
                mismatch_bits.bitwiseAND(_to_signed_int64(low_bit_mask))
            )

        xor_words = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        match_rate = (
            1 - F.aggregate(xor_words, F.lit(0), add_mismatched_bins) / self.bins
        )
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null if the bin is empty.

        Each bin's largest possible value is added as a sentinel, so a single sort finds all the minima.
        """
        shift = _WORD_BITS - (self.bins.bit_length() - 1)
        offset_mask = 2**shift - 1
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1).cast("long")
        )
        sentinels = F.transform(
            bin_ids, lambda bin_id: F.shiftleft(bin_id, shift).bitwiseOR(offset_mask)
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(offset_mask) == offset_mask

        def select_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda _, i: (i == 0) | is_sentinel(F.get(sorted_hashes, i - 1)),
            )

        non_sentinel_hashes = F.transform(hashes, lambda value: value.bitwiseAND(~1))
        first_per_bin = once(
            F.sort_array(F.concat(non_sentinel_hashes, sentinels)), select_first_per_bin
        )
        return F.transform(
            first_per_bin, lambda value: F.when(~is_sentinel(value), value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins, then rehash each value with its bin index so that copied values collide independently."""

        def densify(filled_bins: Column) -> Column:
            def hash_bin(bin_min: Column, bin_id: Column) -> Column:
                probes = (
                    F.hash(bin_id, F.lit(attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(_DIRECT_PROBES)
                )
                probe_keys = F.transform(
                    filled_bins,
                    lambda i: F.xxhash64(bin_id, i).bitwiseAND(-self.bins) + i,
                )
                fallback_bin = (
                    F.array_min(probe_keys).bitwiseAND(self.bins - 1).cast("int")
                )
                return F.xxhash64(
                    F.coalesce(
                        bin_min, *(F.get(minima, i) for i in (*probes, fallback_bin))
                    ),
                    bin_id,
                )

            return F.transform(minima, hash_bin)

        return once(
            F.array_compact(
                F.transform(minima, lambda bin_min, i: F.when(bin_min.isNotNull(), i))
            ),
            densify,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def pack_word(start: Column) -> Column:
            def append_bin(acc: Column, i: Column) -> Column:
                return F.shiftleft(acc, self.bits).bitwiseOR(
                    F.get(values, i).bitwiseAND(2**self.bits - 1)
                )

            return F.aggregate(
                F.sequence(start, start + (bins_per_word - 1)),
                F.lit(0).cast("long"),
                append_bin,
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)), pack_word
        )


def compute_fingerprints(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per row, including null and duplicate ids. Empty input returns no rows."""
    return docs.select("doc_id", config.fingerprint(F.col("text")).alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def _to_signed_int64(bits: int) -> int:
    return bits - 2**_WORD_BITS if bits >> (_WORD_BITS - 1) else bits
