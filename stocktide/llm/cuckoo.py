"""A fixed-size cuckoo filter: one shard of an approximate membership set that supports deletion."""

import random

import numpy as np

from stocktide.llm.batches import splitmix64

_BUCKETS, _BUCKET_SLOTS = 2**12, 4
_MAX_KICKS = 500

SLOTS = _BUCKETS * _BUCKET_SLOTS


class CuckooFilter:
    """Stores a 16-bit fingerprint (tag) per 64-bit hash in one of two buckets. False positive rate: up to about 1 in 8,000."""

    def __init__(self, stored: bytes | None = None):
        self._tags = np.frombuffer(bytearray(stored or 2 * SLOTS), "<u2").reshape(
            _BUCKETS, _BUCKET_SLOTS
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter. Pass the result to the constructor as ``stored`` to restore it."""
        return self._tags.tobytes()

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        tags, primary_buckets = _fingerprints_and_buckets(hashes)
        in_primary, in_alternate = (
            self._tags[bucket] == tags[:, None]
            for bucket in (primary_buckets, _alternate_bucket(primary_buckets, tags))
        )
        return (in_primary | in_alternate).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False on overflow, in which case the filter must be discarded."""
        return all(
            map(
                self._insert_one,
                *(array.tolist() for array in _fingerprints_and_buckets(hashes)),
            )
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes, each of which must have been inserted. Other entries with the same fingerprint are retained."""
        for tag, primary_bucket in zip(
            *(array.tolist() for array in _fingerprints_and_buckets(hashes))
        ):
            if not (
                self._replace(primary_bucket, tag, 0)
                or self._replace(_alternate_bucket(primary_bucket, tag), tag, 0)
            ):
                raise KeyError("The filter does not hold a hash that is to be deleted.")

    def _insert_one(self, tag: int, bucket: int) -> bool:
        if self._replace(bucket, 0, tag) or self._replace(
            _alternate_bucket(bucket, tag), 0, tag
        ):
            return True
        for slot in random.Random(tag).choices(range(_BUCKET_SLOTS), k=_MAX_KICKS):
            tag, self._tags[bucket, slot] = int(self._tags[bucket, slot]), tag
            bucket = _alternate_bucket(bucket, tag)
            if self._replace(bucket, 0, tag):
                return True
        return False

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        bucket_tags = self._tags[bucket].tolist()
        if old_tag in bucket_tags:
            self._tags[bucket, bucket_tags.index(old_tag)] = new_tag
        return old_tag in bucket_tags


def _fingerprints_and_buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's fingerprint and primary bucket. Fingerprints are nonzero because 0 marks an empty slot."""
    mixed = splitmix64(hashes.view(np.uint64))
    return np.maximum(mixed >> 48, 1).astype(np.int64), (mixed % _BUCKETS).astype(
        np.int64
    )


def _alternate_bucket[Index: (int, np.ndarray)](bucket: Index, tag: Index) -> Index:
    return bucket ^ (1 + tag * 40_503 % (_BUCKETS - 1))
