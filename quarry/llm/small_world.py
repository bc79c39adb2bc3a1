"""Hierarchical navigable small-world graphs over unit vectors, built and
searched for many vectors at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Neighbours per node, candidates per insertion, share of nodes on the next
# layer, and vectors handled together.
NEIGHBOURS = 24
CANDIDATES = 48
LAYER_SHARE = 1 / 16
BATCH = 256
# Unexpanded nodes that each search step expands.
_STEP = 4


@dataclass
class Layer:
    """Nodes of one layer, as places in the vectors, and their neighbours."""

    nodes: np.ndarray
    links: np.ndarray


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar nodes that a best-first search reaches.

    ``entries`` has the starting nodes of each query.  Returns nodes (-1 where
    fewer were reached) and their cosines, best first.
    """
    count = len(queries)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(vectors)), bool)
    column = np.zeros((count, len(vectors)), np.int16)
    beam = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, np.float32)
    opened = np.ones((count, width), bool)
    found = entries
    while True:
        fresh = (found >= 0) & ~seen[rows, found]
        column[rows, found] = np.arange(found.shape[1])
        fresh &= column[rows, found] == np.arange(found.shape[1])
        seen[np.nonzero(fresh)[0], found[fresh]] = True
        cosines = np.where(fresh, np.matmul(vectors[found], queries[:, :, None])[:, :, 0], -np.inf)
        beam, near = np.hstack([beam, np.where(fresh, found, -1)]), np.hstack([near, cosines])
        opened = np.hstack([opened, ~fresh])
        best = np.argpartition(-near, width - 1, axis=1)[:, :width]
        beam, near, opened = beam[rows, best], near[rows, best], opened[rows, best]
        waiting = np.where(opened, -np.inf, near)
        if not (waiting > -np.inf).any():
            order = np.argsort(-near, axis=1)
            return beam[rows, order], near[rows, order]
        step = np.argpartition(-waiting, min(_STEP, width) - 1, axis=1)[:, :_STEP]
        expand = np.where(waiting[rows, step] > -np.inf, beam[rows, step], -1)
        opened[rows, step] = True
        found = np.where(expand[:, :, None] >= 0, links[expand], -1).reshape(count, -1)


def _diverse(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``NEIGHBOURS`` candidates of each row, best first, preferring
    those that are closer to the row's vector than to an earlier choice."""
    rows = np.arange(len(candidates))[:, None]
    order = np.argsort(-near, axis=1)
    candidates, near = candidates[rows, order], near[rows, order]
    between = np.matmul(vectors[candidates], vectors[candidates].transpose(0, 2, 1))
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        chosen[:, k] = (candidates[:, k] >= 0) & ~(chosen & (between[:, k] > near[:, k, None])).any(axis=1)
    # Choices first, then the best of the rest.
    rank = np.argsort(np.where(candidates < 0, 2, ~chosen), axis=1, kind="stable")[:, :NEIGHBOURS]
    return candidates[rows, rank]


def _build_layer(vectors: np.ndarray) -> np.ndarray:
    """Insert vectors in batches: each batch finds its neighbours among the
    nodes so far and within itself, and is linked both ways."""
    count = len(vectors)
    links = np.full((count, NEIGHBOURS), -1)
    done = 0
    while done < count:
        new = np.arange(done, min(count, done + min(BATCH, max(16, done))))
        own = vectors[new] @ vectors[new].T
        np.fill_diagonal(own, -np.inf)
        best = np.argsort(-own, axis=1)[:, :CANDIDATES]
        near, found = np.take_along_axis(own, best, axis=1), new[best]
        if done:
            entries = np.tile(np.linspace(0, done - 1, 8).astype(int), (len(new), 1))
            older, cosines = beam_search(vectors[:done], links[:done], vectors[new], entries, CANDIDATES)
            found, near = np.hstack([found, older]), np.hstack([near, cosines])
        found = np.where(near > -np.inf, found, -1)
        chosen = _diverse(vectors, found, near)
        links[new, :chosen.shape[1]] = chosen
        _link_back(vectors, links, new, chosen)
        done = int(new[-1]) + 1
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not len(target):
        return
    cosines = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort([-cosines, target])
    source, target = source[order], target[order]
    touched, first, sizes = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, sizes)
    offered = np.full((len(touched), min(int(sizes.max()), CANDIDATES)), -1)
    fits = place < offered.shape[1]
    offered[np.repeat(np.arange(len(touched)), sizes)[fits], place[fits]] = source[fits]
    candidates = np.hstack([links[touched], offered])
    near = np.matmul(vectors[candidates], vectors[touched][:, :, None])[:, :, 0]
    candidates.sort(axis=1)
    near = np.matmul(vectors[candidates], vectors[touched][:, :, None])[:, :, 0]
    repeated = np.zeros(candidates.shape, bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    candidates[repeated] = -1
    near[candidates < 0] = -np.inf
    chosen = _diverse(vectors, candidates, near)
    links[touched] = -1
    links[touched, :chosen.shape[1]] = chosen


def build_graph(vectors: np.ndarray, seed: int = 0) -> list[Layer]:
    """Layers from the bottom, which has every vector, to the sparsest."""
    random = np.random.default_rng(seed)
    nodes, layers = np.arange(len(vectors)), []
    while True:
        layers.append(Layer(nodes, _build_layer(vectors[nodes])))
        upper = nodes[random.random(len(nodes)) < LAYER_SHARE]
        if len(upper) < 2 * NEIGHBOURS:
            return layers
        nodes = upper


def search_graph(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Descend from the sparsest layer and search the bottom one with a beam
    of ``width``."""
    top = layers[-1].nodes
    entries = np.tile(np.linspace(0, len(top) - 1, min(8, len(top))).astype(int), (len(queries), 1))
    for layer, below in zip(layers[:0:-1], layers[-2::-1]):
        found, _ = beam_search(vectors[layer.nodes], layer.links, queries, entries, 8)
        entries = np.where(found >= 0, np.searchsorted(below.nodes, layer.nodes[found]), -1)
    return beam_search(vectors, layers[0].links, queries, entries, min(width, len(vectors)))
