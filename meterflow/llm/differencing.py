"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence

# A window's total size and the indices of its items.
Window = tuple[int, list[int]]
# A segment of an item: (item index, start offset, length).
Part = tuple[int, int, int]


def partition_by_differencing(
    sizes: Sequence[int], items: Sequence[int], num_windows: int
) -> list[Window]:
    """Partition items into at most ``num_windows`` windows of nearly equal total size.

    Each item starts in its own partition. The two most imbalanced partitions are merged, pairing
    the largest windows of one with the smallest of the other, until one remains. A partition is a
    heap of its non-empty windows, so merge cost scales with the smaller side's window count.
    """
    partitions = [
        (-sizes[item], item, sizes[item], [(sizes[item], [item])]) for item in items
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, first_max, first = heapq.heappop(partitions)
        _, _, second_max, second = heapq.heappop(partitions)
        smaller, larger = sorted((first, second), key=len)
        empty = [(0, [])] * min(len(smaller), num_windows - len(larger))
        lightest = empty + [
            heapq.heappop(larger) for _ in range(len(smaller) - len(empty))
        ]
        max_total = max(first_max, second_max)
        for light, heavy in zip(lightest, sorted(smaller, reverse=True)):
            heapq.heappush(larger, (light[0] + heavy[0], light[1] + heavy[1]))
            max_total = max(max_total, light[0] + heavy[0])
        min_total = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, partition_id, max_total, larger)
        )
    return partitions[0][3]


def pack_windows(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Bin-pack items no larger than ``capacity`` into windows of that capacity.

    Differencing starts at the lower bound on the window count. While any window overflows, those
    within 1% of full are finalized and the remaining items are repartitioned, with one more window
    if none was finalized. Once another window would push padding above ``max_padding`` of the total
    size, overflowing windows split off their excess as a new item instead. Items are never split
    if ``max_padding`` is infinite.
    """
    sizes, origins = list(sizes), [(item, 0) for item in range(len(sizes))]
    window_budget = sum(sizes) / capacity * (1 + max_padding)
    packed = [[item] for item, size in enumerate(sizes) if size == capacity]
    items = [item for item, size in enumerate(sizes) if size < capacity]
    nearly_full = range(capacity - capacity // 100, capacity + 1)
    num_windows = 0

    def split_overflow(total: int, members: list[int]) -> list[Window]:
        excess = total - capacity
        longest = max(members, key=sizes.__getitem__)
        if not 0 < excess < sizes[longest]:
            return [(total, members)]
        sizes[longest] -= excess
        origins.append((origins[longest][0], origins[longest][1] + sizes[longest]))
        sizes.append(excess)
        return [(capacity, members), (excess, [len(sizes) - 1])]

    while items:
        num_windows = max(
            num_windows, -(-sum(sizes[item] for item in items) // capacity)
        )
        windows = partition_by_differencing(sizes, items, num_windows)
        valid_totals = (
            nearly_full if max(windows)[0] > capacity else range(capacity + 1)
        )
        is_stalled = all(total not in valid_totals for total, _ in windows)
        if is_stalled and len(packed) + num_windows + 1 > window_budget:
            windows = [part for window in windows for part in split_overflow(*window)]
        finalized = [members for total, members in windows if total in valid_totals]
        items = [
            item
            for total, members in windows
            if total not in valid_totals
            for item in members
        ]
        num_windows = num_windows - len(finalized) if finalized else num_windows + 1
        packed += finalized
    return [[(*origins[item], sizes[item]) for item in members] for members in packed]
