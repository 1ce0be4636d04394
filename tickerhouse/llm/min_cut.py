"""Minimum s-t cut for the small, sparse graph of a single page."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut, excluding those that could be on either side.

    ``terminal_capacities`` holds each node's capacity from the source (positive) or to the sink (negative), and
    ``edges`` are undirected. Flow is pushed along shortest augmenting paths. Nodes visited by a failed search can
    never reach the sink again, so they are assigned to the source side immediately, keeping long pages linear-time.
    """
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    supply = list(terminal_capacities)
    is_source_side = [False] * len(terminal_capacities)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if supply[node] < 0:
                    break
                for v, residual_capacity in residual[node].items():
                    if residual_capacity and v not in parents and not is_source_side[v]:
                        parents[v] = node
                        queue.append(v)
            else:
                for node in queue:
                    is_source_side[node] = True
                break
            path, end = [], node
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            supply[start], supply[end] = supply[start] - flow, supply[end] + flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
