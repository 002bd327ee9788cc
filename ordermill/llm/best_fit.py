"""Best-fit bin packing with conflict constraints, run within a single task."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass


@dataclass(slots=True)
class _Bin:
    """``clusters`` is a bitmap of the bin's clusters; ``sources[k]`` is a bitmap of sources with over k items in it."""

    number: int
    room: int
    sources: list[int]
    clusters: int = 0

    def accepts(self, source_mask: int, cluster_mask: int) -> bool:
        return not (self.clusters & cluster_mask or self.sources[-1] & source_mask)

    def add(self, size: int, source_mask: int, cluster_mask: int) -> None:
        self.room -= size
        self.clusters |= cluster_mask
        self.sources[
            sum(bool(bitmap & source_mask) for bitmap in self.sources)
        ] |= source_mask


class _BinsByFreeCapacity:
    """Bins indexed by free capacity, using one stack per capacity and a bitmap of the non-empty stacks."""

    def __init__(self):
        self._stacks: dict[int, list[_Bin]] = defaultdict(list)
        self._in_use = 0

    def push(self, open_bin: _Bin) -> None:
        self._stacks[open_bin.room].append(open_bin)
        self._in_use |= 1 << open_bin.room

    def pop_successor(self, size: int) -> _Bin | None:
        """Pop a bin with the smallest free capacity of at least ``size``, or return None if there is none."""
        candidate_mask = self._in_use >> size
        if not candidate_mask:
            return None
        free_capacity = size + (candidate_mask & -candidate_mask).bit_length() - 1
        if len(self._stacks[free_capacity]) == 1:
            self._in_use ^= 1 << free_capacity
        return self._stacks[free_capacity].pop()


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Assign each item to the tightest eligible bin and return its bin number and offset.

    A bin holds at most one item per cluster and ``max_per_source`` per source; None is unconstrained. Items are packed
    largest first, but duplicates and items from frequent sources take priority so the rest can fill the bins they open.
    """
    conflict_masks = list(
        zip(_assign_bitmasks(sources, max_per_source), _assign_bitmasks(clusters, 1))
    )
    count_threshold = max_per_source * sum(sizes) / capacity / 4
    frequent_sources = {
        source
        for source, count in Counter(sources).items()
        if count > count_threshold and source is not None
    }
    is_low_conflict = [
        not cluster_mask and source not in frequent_sources
        for source, (_, cluster_mask) in zip(sources, conflict_masks)
    ]
    bins = _BinsByFreeCapacity()
    conflicting_bins = []
    num_bins = 0
    assignments = [(0, 0)] * len(sizes)
    previous_masks = None
    for item in sorted(
        range(len(sizes)),
        key=lambda item: (is_low_conflict[item], -sizes[item], conflict_masks[item]),
    ):
        # A bin that rejects an item rejects every item with the same masks, so skip it until the masks change.
        if conflict_masks[item] != previous_masks:
            while conflicting_bins:
                bins.push(conflicting_bins.pop())
            previous_masks = conflict_masks[item]
        while (
            target_bin := bins.pop_successor(sizes[item])
        ) and not target_bin.accepts(*conflict_masks[item]):
            conflicting_bins.append(target_bin)
        if not target_bin:
            target_bin = _Bin(num_bins, capacity, [0] * max_per_source)
            num_bins = num_bins + 1
        assignments[item] = target_bin.number, capacity - target_bin.room
        target_bin.add(sizes[item], *conflict_masks[item])
        bins.push(target_bin)
    return assignments


def _assign_bitmasks(values: Sequence[Hashable], quota: int) -> list[int]:
    """Return a single-bit mask for each value. None and values too rare to exceed the quota get 0, keeping bitmaps short."""
    frequent_values = [
        value
        for value, count in Counter(values).items()
        if count > quota and value is not None
    ]
    mask_by_value = {value: 1 << index for index, value in enumerate(frequent_values)}
    return [mask_by_value.get(value, 0) for value in values]
