"""A cuckoo filter (Fan et al., 2014) over content digests that stores full entries to rule out false positives."""

from array import array
from collections.abc import Iterator

BUCKET_SLOTS = 4
MAX_KICKS = 500


class CuckooIndex:
    """A map from digests of at least 16 bytes to records.

    The filter stores a 16-bit fingerprint of each digest in one of two buckets. The digest and its record are stored
    at the same slot in a parallel list, which is only read when the fingerprint matches.
    """

    def __init__(self, buckets: int = 16):
        if buckets.bit_count() != 1:
            raise ValueError("the number of buckets is a power of two")
        self._allocate(buckets)

    def _allocate(self, buckets: int) -> None:
        self.buckets = buckets
        self._fingerprints = array("H", [0]) * (buckets * BUCKET_SLOTS)
        self._content: list[tuple[bytes, object] | None] = [None] * (
            buckets * BUCKET_SLOTS
        )

    def get(self, digest: bytes) -> object | None:
        """Return the record for a digest, or None if it is not in the index."""
        slot = self._find(digest)
        return None if slot is None else self._content[slot][1]

    def put(self, digest: bytes, record: object) -> None:
        """Insert a digest, or replace its record."""
        slot = self._find(digest)
        if slot is None:
            self._insert((digest, record))
        else:
            self._content[slot] = (digest, record)

    def delete(self, digest: bytes) -> None:
        """Delete a digest if present. Matches are verified, so a fingerprint collision never deletes another entry."""
        slot = self._find(digest)
        if slot is not None:
            self._fingerprints[slot], self._content[slot] = 0, None

    def entries(self) -> Iterator[tuple[int, bytes, object]]:
        """Yield (slot, digest, record) for every occupied slot."""
        return ((slot, *entry) for slot, entry in enumerate(self._content) if entry)

    def restore(self, slot: int, digest: bytes, record: object) -> None:
        """Restore an item from ``entries`` to its slot. The source index must have the same number of buckets."""
        self._fingerprints[slot], self._content[slot] = _fingerprint(digest), (
            digest,
            record,
        )

    def _find(self, digest: bytes) -> int | None:
        fingerprint = _fingerprint(digest)
        primary_bucket = self._home(digest)
        for bucket in (primary_bucket, self._alternate(primary_bucket, fingerprint)):
            for slot in _bucket_slots(bucket):
                if (
                    self._fingerprints[slot] == fingerprint
                    and self._content[slot][0] == digest
                ):
                    return slot
        return None

    def _insert(self, entry: tuple[bytes, object]) -> None:
        fingerprint = _fingerprint(entry[0])
        bucket = self._home(entry[0])
        for kick in range(MAX_KICKS):
            for slot in (
                *_bucket_slots(bucket),
                *_bucket_slots(self._alternate(bucket, fingerprint)),
            ):
                if not self._fingerprints[slot]:
                    self._fingerprints[slot], self._content[slot] = fingerprint, entry
                    return
            slot = _bucket_slots(bucket)[(fingerprint + kick) % BUCKET_SLOTS]
            fingerprint, self._fingerprints[slot] = (
                self._fingerprints[slot],
                fingerprint,
            )
            entry, self._content[slot] = self._content[slot], entry
            bucket = self._alternate(bucket, fingerprint)
        self._grow(entry)

    def _grow(self, evicted_entry: tuple[bytes, object]) -> None:
        """Double the bucket count and rehash from the digests, since fingerprints alone cannot address more buckets."""
        entries = [*filter(None, self._content), evicted_entry]
        self._allocate(2 * self.buckets)
        for entry in entries:
            self._insert(entry)

    def _home(self, digest: bytes) -> int:
        return int.from_bytes(digest[2:10]) % self.buckets

    def _alternate(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % self.buckets


def _fingerprint(digest: bytes) -> int:
    return int.from_bytes(digest[:2]) or 1


def _bucket_slots(bucket: int) -> range:
    return range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS)
