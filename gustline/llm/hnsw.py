"""Per-shard Hierarchical Navigable Small World (HNSW) graph for maximum inner product search.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical Navigable
Small World graphs" (2018). Insertions and searches run in batches so that numpy can vectorise the traversal.
"""

from dataclasses import dataclass

import numpy as np

from gustline.llm.batches import lengths_to_offsets

BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 4
PAIRS_IN_CACHE = 1024
NO_NODE = -1

# Pruning is expensive, so during the build a neighbour list may exceed its limit by this fraction before it is pruned.
SLACK = 0.5

_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """HNSW graph with nodes numbered top down: each layer holds a prefix of the nodes, and node 0 is the entry point.

    Each layer is a matrix with `degree` neighbour slots per node. The bottom layer has `2 * degree + 1`. The
    extra slot links all nodes in a ring so that pruning can never make a node unreachable.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from distinct vectors. They must be in random order, because position determines level."""
        num_nodes = len(vectors)
        shapes = [(num_nodes, 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((shapes[-1][0] // degree, degree))
        layers = [
            np.full((size, width + int(width * SLACK)), NO_NODE, np.int32)
            for size, width in shapes
        ]
        graph, num_inserted = cls(_scale_to_float32(vectors), layers), 1
        while num_inserted < num_nodes:
            # Nodes in a batch cannot link to each other, so keep it small relative to the graph. They share one level.
            level_ends = (len(layer) for layer in layers if len(layer) > num_inserted)
            stop = min(
                num_inserted + min(BATCH_SIZE, 1 + num_inserted // 4), *level_ends
            )
            graph._insert(np.arange(num_inserted, stop), degree, beam)
            num_inserted = stop
        for level, (size, width) in enumerate(shapes):
            layers[level] = graph._pruned(
                np.arange(size), layers[level], room=width, keep=width
            )
        layers[0] = np.column_stack(
            [layers[0], np.roll(np.arange(num_nodes, dtype=np.int32), -1)]
        )
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, offsets: np.ndarray
    ) -> "Graph":
        """Restore a graph from the result of `flat`."""
        lengths = np.diff(offsets)
        bottom_width = lengths[-1]
        degree = lengths[-1] // 2
        spans = [
            (0, bottom_width),
            *(
                (start, start + degree)
                for start in range(bottom_width, lengths[0], degree)
            ),
        ]
        layers = [
            neighbours[offsets[:-1][lengths >= stop, None] + np.arange(start, stop)]
            for start, stop in spans
        ]
        return cls(_scale_to_float32(vectors), layers)

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened neighbour lists, ordered by node and then bottom layer first, and each node's offset."""
        num_nodes = len(self.vectors)
        neighbours = np.hstack(
            [
                np.pad(layer, ((0, num_nodes - len(layer)), (0, 0)))
                for layer in self.layers
            ]
        )
        layer_sizes = np.concatenate(
            [np.full(layer.shape[1], len(layer)) for layer in self.layers]
        )
        in_layer = np.arange(num_nodes)[:, None] < layer_sizes
        return neighbours[in_layer], lengths_to_offsets(in_layer.sum(axis=1))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each of up to `BATCH_SIZE` queries.

        Results are sorted best first and padded with `NO_NODE`.
        """
        queries = _scale_to_float32(queries, axis=1)
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)
        return self._walk(self.layers[0], queries, entry_points, beam)

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes[0] < len(layer)
            candidates = self._walk(
                layer, self.vectors[nodes], candidates, beam if in_layer else 1
            )
            if in_layer:
                neighbours = self._diverse(nodes, candidates, degree)
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(
                    layer,
                    nodes,
                    neighbours,
                    keep=2 * degree if layer is self.layers[0] else degree,
                )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's best unexpanded nodes until none remain in its beam."""
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        # Each query has one visited flag per node, preceded by a sentinel flag for `NO_NODE`.
        stride = len(layer) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            frontier = np.sort(frontier, axis=1)
            visited_idx = (active * stride + 1)[:, None] + frontier
            is_new = ~visited.take(visited_idx)
            is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
            new = np.flatnonzero(is_new)
            visited[visited_idx.take(new)] = True
            scored = np.full(frontier.shape, _EMPTY_SLOT)
            scored.put(
                new,
                self._beam_entries(
                    queries, active.take(new // frontier.shape[1]), frontier.take(new)
                ),
            )

            best = np.sort(np.hstack([beams[active], scored]), axis=1)[:, :beam]
            expand_idx = np.argsort(best & 1 == 1, axis=1, kind="stable")[
                :, :EXPANSIONS_PER_STEP
            ]
            to_expand = np.take_along_axis(best, expand_idx, 1)
            np.put_along_axis(best, expand_idx, to_expand | 1, 1)
            beams[active] = best
            still_active = to_expand[:, 0] & 1 == 0
            active = active[still_active]
            frontier = layer.take(_decode_node_ids(to_expand[still_active]), axis=0)
            frontier[to_expand[still_active] & 1 == 1] = NO_NODE
            frontier = frontier.reshape(
                len(active), expand_idx.shape[1] * layer.shape[1]
            )
        return _decode_node_ids(beams)

    def _beam_entries(
        self, queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Score nodes and pack each into an int64 that sorts best first: score, node id, then an 'expanded' bit."""
        scores = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), PAIRS_IN_CACHE):
            chunk = slice(start, start + PAIRS_IN_CACHE)
            scores[chunk] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[chunk], 0),
                self.vectors.take(nodes[chunk], 0),
            )
        bits = (-scores).view(np.int32)
        # Float bit patterns sort like integers, except that negative values sort in reverse.
        return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, deferring any that is closer to a selected neighbour than to the node."""
        scores = np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[candidates])
        scores[candidates == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)[
            :, : (candidates != NO_NODE).sum(axis=1).max()
        ]
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        deferred = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            deferred[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~deferred[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(deferred, axis=1, kind="stable")[:, :max_neighbours],
            1,
        )

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray, keep: int
    ) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour list that overflows."""
        rows, cols = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[rows, cols], kind="stable")
        targets, starts, target_idx = np.unique(
            neighbours[rows, cols][order], return_index=True, return_inverse=True
        )
        slots = (
            (layer[targets] != NO_NODE).sum(axis=1)[target_idx]
            + np.arange(len(order))
            - starts[target_idx]
        )
        width = layer.shape[1]
        neighbour_lists = np.full(
            (len(targets), max(width, slots.max()) + 1), NO_NODE, np.int32
        )
        neighbour_lists[:, :width] = layer[targets]
        neighbour_lists[target_idx, slots] = nodes[rows[order]]
        layer[targets] = self._pruned(targets, neighbour_lists, room=width, keep=keep)

    def _pruned(
        self, nodes: np.ndarray, neighbour_lists: np.ndarray, room: int, keep: int
    ) -> np.ndarray:
        """Return the neighbour lists with `room` slots each, pruning any that overflow to `keep` neighbours."""
        pruned = neighbour_lists[:, :room].copy()
        overflowing = np.flatnonzero(neighbour_lists[:, room] != NO_NODE)
        pruned[overflowing] = NO_NODE
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            pruned[batch, :keep] = self._diverse(
                nodes[batch], neighbour_lists[batch], keep
            )
        return pruned


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale and cast to float32 without overflow. Scaling by a positive factor preserves inner product ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
