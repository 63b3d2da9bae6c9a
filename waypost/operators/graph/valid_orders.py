"""Count the topological orderings of a task's prerequisites: the executor-side part of the step sequence audit."""

import math
from collections.abc import Callable, Iterator, Sequence
from graphlib import CycleError, TopologicalSorter

from waypost.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LOG_DOUBLE_OVERFLOW = 710


def _topological_levels(edges: Sequence[Sequence[int]]) -> Iterator[tuple[int, ...]]:
    sorter = TopologicalSorter()
    for src, dst in edges:
        sorter.add(dst, src)
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (bit := mask & -mask)
        mask ^= bit


def _connected_components(tasks: int, neighbours: Callable[[int], int]) -> list[int]:
    components = []
    while tasks:
        component = frontier = tasks & -tasks
        while frontier:
            task = frontier & -frontier
            discovered = neighbours(task) & tasks & ~component
            component = component | discovered
            frontier = (frontier ^ task) | discovered
        components.append(component)
        tasks ^= component
    return components


class _PartialOrder:
    """A partial order with each task encoded as a single bit and each set of tasks as a bitmask."""

    def __init__(self, sorted_tasks: list[int], edges: Sequence[Sequence[int]]):
        task_bits = {task: 1 << index for index, task in enumerate(sorted_tasks)}
        self._before = dict.fromkeys(task_bits.values(), 0)
        self._after = dict.fromkeys(task_bits.values(), 0)
        bit_edges = sorted((task_bits[src], task_bits[dst]) for src, dst in edges)
        for src, dst in bit_edges:
            self._before[dst] |= self._before[src] | src
        for src, dst in reversed(bit_edges):
            self._after[src] |= self._after[dst] | dst

    def _split(self, tasks: int) -> tuple[int, Callable[..., int], list[int]]:
        """Decompose ``tasks`` into (factor, combine, subsets); its count is factor times the combined subset counts.

        Parallel components interleave freely, while series components cannot interleave. A set with neither
        decomposition is searched by branching on its first or last task, whichever has fewer candidates.
        """
        if (
            len(
                components := _connected_components(
                    tasks, lambda task: self._before[task] | self._after[task]
                )
            )
            > 1
        ):
            internal_permutations = math.prod(
                math.factorial(component.bit_count()) for component in components
            )
            return (
                math.factorial(tasks.bit_count()) // internal_permutations,
                math.prod,
                components,
            )
        if (
            len(
                components := _connected_components(
                    tasks, lambda task: ~(self._before[task] | self._after[task])
                )
            )
            > 1
        ):
            return 1, math.prod, components
        sources_and_sinks = (
            [task for task in _iter_set_bits(tasks) if not closure[task] & tasks]
            for closure in (self._before, self._after)
        )
        return 1, sum, [tasks ^ task for task in min(sources_and_sinks, key=len)]

    def count(self) -> int:
        all_tasks = sum(self._before)
        counts = dict.fromkeys([0, *self._before], 1)
        splits = {}
        stack = [all_tasks]
        while stack:
            if (tasks := stack.pop()) in splits:
                factor, combine, subsets = splits.pop(tasks)
                counts[tasks] = factor * combine(counts[subset] for subset in subsets)
            elif tasks not in counts:
                splits[tasks] = self._split(tasks)
                stack += [tasks, *splits[tasks][-1]]
        return counts[all_tasks]


def count_valid_orders(n_tasks: int, edges: Sequence[Sequence[int]]) -> float:
    """Count the orderings of ``n_tasks`` tasks that satisfy ``edges``, or return infinity if a double overflows.

    Tasks that appear in no edge are unconstrained.
    """
    try:
        levels = list(_topological_levels(edges))
    except CycleError:
        return 0.0
    sorted_tasks = [task for level in levels for task in level]
    # Level-by-level orderings give a lower bound, so large stops can skip the search when that already overflows.
    log_free_placements = math.lgamma(n_tasks + 1) - math.lgamma(len(sorted_tasks) + 1)
    if (
        log_free_placements + sum(math.lgamma(len(level) + 1) for level in levels)
        > _LOG_DOUBLE_OVERFLOW
    ):
        return math.inf
    try:
        return float(
            math.perm(n_tasks, n_tasks - len(sorted_tasks))
            * _PartialOrder(sorted_tasks, edges).count()
        )
    except OverflowError:
        return math.inf
