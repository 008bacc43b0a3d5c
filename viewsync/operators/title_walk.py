"""Pairing the plays of one title, nearest times first, without listing their combinations.

The two nearest free plays of opposite logs always stand next to each other in time. So the free
plays of a title form a linked list by time, and a heap holds the distance of each two neighbours of
opposite logs. A pair leaves the list, and what stood around it become neighbours. That takes
m + n places and m + n steps through the heap, where the combinations are m * n.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

LOCAL, REMOTE = 0, 1


class _Slot:
    """The free plays of one log at one time, least id first, between its neighbours in time."""

    __slots__ = ("side", "time", "ids", "before", "after")

    def __init__(self, side: int, time: int, ids: list[int]):
        self.side, self.time, self.ids = side, time, ids  # least id last, so that it can be popped
        self.before = self.after = None


def _pair_exact(keys: list[dict], taken: tuple[set, set]) -> Iterator[tuple[int, int, int]]:
    """Pairs of equal times, by local and then by remote id."""
    at_time = defaultdict(list)
    for number, plays in enumerate(keys):
        for time, play in plays[REMOTE]:
            at_time[number, time].append(play)
    for ids in at_time.values():
        ids.sort(reverse=True)
    local = sorted((play, number, time) for number, plays in enumerate(keys) for time, play in plays[LOCAL])
    for play, listed in groupby(local, itemgetter(0)):
        least = None
        for _, number, time in listed:
            ids = at_time.get((number, time), ())
            while ids and ids[-1] in taken[REMOTE]:
                ids.pop()
            if ids and (least is None or ids[-1] < least):
                least = ids[-1]
        if least is not None and play not in taken[LOCAL]:
            yield play, least, 0


def _pair_nearest(keys: list[dict], taken: tuple[set, set]) -> Iterator[tuple[int, int, int]]:
    """Pairs of unequal times, by distance, local and remote id; no key has free plays of both logs at one time."""
    heap, count = [], 0

    def free(slot: _Slot) -> int | None:
        while slot.ids and slot.ids[-1] in taken[slot.side]:
            slot.ids.pop()
        return slot.ids[-1] if slot.ids else None

    def meet(a: _Slot | None, b: _Slot | None) -> None:
        nonlocal count
        while a is not None and b is not None and a.side != b.side:
            empty = a if free(a) is None else b if free(b) is None else None
            if empty is None:
                break
            a, b = empty.before, empty.after
            if a is not None:
                a.after = b
            if b is not None:
                b.before = a
        else:
            return
        local, remote = (a, b) if a.side == LOCAL else (b, a)
        count += 1
        heappush(heap, (b.time - a.time, local.ids[-1], remote.ids[-1], count, a, b))

    for plays in keys:
        if not (plays[LOCAL] and plays[REMOTE]):
            continue
        slots = defaultdict(list)
        for side in (LOCAL, REMOTE):
            for time, play in plays[side]:
                if play not in taken[side]:
                    slots[time, side].append(play)
        line = [_Slot(side, time, sorted(ids, reverse=True)) for (time, side), ids in sorted(slots.items())]
        for a, b in zip(line, line[1:]):
            a.after, b.before = b, a
        for a, b in zip(line, line[1:]):
            meet(a, b)
    while heap:
        _, play, other, _, a, b = heappop(heap)
        if a.after is not b or b.before is not a:
            continue
        local, remote = (a, b) if a.side == LOCAL else (b, a)
        if (free(local), free(remote)) == (play, other):
            yield play, other, remote.time - local.time
        meet(a, b)


def pair_title(plays: Iterable[tuple], exact_only: bool = False) -> Iterator[tuple[int, int, int]]:
    """The pairs ``(local_id, remote_id, remote - local time)`` of one title's plays, one-to-one.

    A play is ``(side, key, order, time, id)``. Local and remote plays of equal ``key`` can pair; a play is
    listed for every key that names it, and no two share more than one. Equal times come first, then the nearest ones, in both cases
    by the ``order`` of their key, and ties by local and remote id. No play pairs twice.
    """
    keys: dict = {}
    orders: dict = {}
    for side, key, order, time, play in plays:
        keys.setdefault(key, ([], []))[side].append((time, play))
        if side == REMOTE:
            orders[key] = order
    stages = defaultdict(list)
    for key, order in orders.items():
        if keys[key][LOCAL]:
            stages[order].append(keys[key])
    taken = (set(), set())
    steps = [_pair_exact] if exact_only else [_pair_exact, _pair_nearest]
    for step in steps:
        for _, found in sorted(stages.items(), key=itemgetter(0)):
            for local, remote, diff in step(found, taken):
                taken[LOCAL].add(local)
                taken[REMOTE].add(remote)
                yield local, remote, diff
