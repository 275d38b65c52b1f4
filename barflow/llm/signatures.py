"""Shingling, b-bit MinHash signatures and bitwise helpers for multi-index hashing.

A signature is a list of chunks. Each chunk packs `CHUNK_SYMBOLS` symbols into one long, and each symbol is
`SYMBOL_BITS` bits of the minimum shingle hash under one permutation (Li and König, "b-bit minwise hashing"). The
probability that two sets differ in a symbol is one minus their Jaccard similarity.

A parity bitmap is built by flipping one bit per shingle (Sandes, Teodoro and Melo, "Bitmap filter"). Shared shingles
cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.llm.tasks import lengths_to_offsets, concat_ranges

SYMBOL_BITS = 15
CHUNK_SYMBOLS = 4

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature array<long>, parity array<long>"

_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_SHIFTS = [SYMBOL_BITS * position for position in range(CHUNK_SYMBOLS)]
_CHUNK_BITS = SYMBOL_BITS * CHUNK_SYMBOLS
_SHINGLES_PER_BATCH = 2048
_PARITY_BITS_PER_SHINGLE = 4
_MAX_PARITY_BITS = 1 << 16
_PARITY_WORDS_AT_ONCE = 1 << 19


def _tokenize(text: bytes) -> list[bytes]:
    """Lowercase the text and split it into words. The bytes methods handle only A-Z and ASCII whitespace."""
    return text.lower().split()


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `width`-word shingles. A shorter text yields one shingle, and a blank text yields none."""
    words = _tokenize(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_multipliers(count: int, salt: bytes) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(salt, seed) | 1 for seed in range(count)], np.uint64
    )


def _shingle_hashes(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return the text's `shingle_set` as sorted 64-bit hashes, using one multiplier per position in a shingle."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, _tokenize(text)), np.uint64)
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(np.correlate(word_hashes, multipliers[: len(word_hashes)]))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _minhash_signature(hashes: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    batches = (
        hashes[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    min_hashes = np.min(
        [np.multiply.outer(permutations, batch).min(axis=1) for batch in batches],
        axis=0,
    )
    # Minimum hashes tend to have leading zeros, so remix them before taking the top bits.
    symbols = (min_hashes * permutations) >> np.uint64(64 - SYMBOL_BITS)
    return (symbols.astype(np.int64).reshape(-1, CHUNK_SYMBOLS) << _SHIFTS).sum(axis=1)


def _parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build the parity bitmap for a set of shingle hashes.

    The length is a power of two, so XORing the two halves gives the next smaller bitmap for the same set.
    """
    n_bits = min(
        _MAX_PARITY_BITS,
        max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(hashes)).bit_length()),
    )
    flip_counts = np.bincount(
        (hashes >> np.uint64(32)).astype(np.int64) % n_bits, minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def hashed_shingles(text: Column | str, width: int) -> Column:
    """Return the text's distinct shingles as an array of 64-bit hashes."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        multipliers = _hash_multipliers(width, b"places")
        sets = [
            _shingle_hashes(text.as_py(), multipliers).view(np.int64)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return shingles(text)


def sign(
    batches: Iterator[pa.RecordBatch], width: int, chunks: int
) -> Iterator[pa.RecordBatch]:
    """Convert (doc_id, text) batches to `SIGNATURE_SCHEMA` batches.

    Identical shingle sets share a fingerprint. An empty set has a null signature.
    """
    multipliers = _hash_multipliers(width, b"places")
    permutations = _hash_multipliers(chunks * CHUNK_SYMBOLS, b"permutations")
    for batch in batches:
        sizes = []
        fingerprints = []
        signatures = []
        bitmaps = []
        for text in batch["text"].cast(pa.large_binary()):
            hashes = _shingle_hashes(text.as_py(), multipliers)
            sizes.append(len(hashes))
            fingerprints.append(xxhash.xxh3_128_digest(hashes))
            signatures.append(
                _minhash_signature(hashes, permutations) if len(hashes) else None
            )
            bitmaps.append(_parity_bitmap(hashes))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": pa.array(signatures, pa.list_(pa.int64())),
                "parity": pa.array(bitmaps, pa.list_(pa.int64())),
            }
        )


def probe_keys(chunk_index: Column, chunk: Column) -> Column:
    """Build one key per masked symbol, so two chunks share a key if and only if they differ in at most one symbol.

    The chunk index replaces the masked symbol, and the bits above the chunk encode that symbol's position.
    """
    return F.array(
        *(
            chunk.bitwiseAND(~(_SYMBOL_MASK << shift))
            + F.shiftleft(chunk_index.cast("long"), shift)
            + (position << _CHUNK_BITS)
            for position, shift in enumerate(_SHIFTS)
        )
    )


def chunk_number(keys: np.ndarray) -> np.ndarray:
    """Extract the chunk index from each probe key."""
    return (keys >> (keys >> _CHUNK_BITS) * SYMBOL_BITS) & _SYMBOL_MASK


def chunk_hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the symbols that differ in each pair of chunks."""
    lower_bits = sum((_SYMBOL_MASK >> 1) << shift for shift in _SHIFTS)
    top_bits = sum(1 << (shift + SYMBOL_BITS - 1) for shift in _SHIFTS)
    diff_bits = left ^ right
    # The addition carries into a symbol's top bit if any of its lower bits is set.
    return np.bitwise_count(
        (((diff_bits & lower_bits) + lower_bits) | diff_bits) & top_bits
    )


def min_symmetric_difference(
    bitmaps: pa.ListArray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of sets (i, j).

    One bitmap in a pair may be twice as long as the other.
    """
    words = bitmaps.values.to_numpy().view(np.uint64)
    offsets = bitmaps.offsets.to_numpy()
    lengths = np.diff(offsets)
    shorter, longer = np.where(lengths[i] <= lengths[j], [i, j], [j, i])
    min_lengths = lengths[shorter]
    if min_lengths.sum() > _PARITY_WORDS_AT_ONCE:
        halves = zip(np.array_split(i, 2), np.array_split(j, 2))
        return np.concatenate(
            [min_symmetric_difference(bitmaps, *half) for half in halves]
        )

    def gather_words(starts: np.ndarray) -> np.ndarray:
        return words[concat_ranges(starts, starts + min_lengths)]

    upper_half = gather_words(offsets[longer + 1] - min_lengths) * np.repeat(
        lengths[longer] > min_lengths, min_lengths
    )
    diff_counts = np.bitwise_count(
        gather_words(offsets[shorter]) ^ gather_words(offsets[longer]) ^ upper_half
    )
    return np.diff(lengths_to_offsets(diff_counts)[lengths_to_offsets(min_lengths)])
