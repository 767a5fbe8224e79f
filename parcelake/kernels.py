"""The few helpers that run in Python inside tasks, each on a bounded share of the rows.

They travel with the tasks, so executors need NumPy, pandas and PyArrow but not this package.
"""

import sys
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CONTRACTION = 100
_MAX_ELLIPSE_CUTS = 400


def lower_without_marks(texts: pd.Series) -> pd.Series:
    def fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )

    return texts.map(fold, na_action="ignore")


def drop_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the distinct rows of each batch."""
    for batch in batches:
        copies = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from copies.aggregate([]).to_batches()


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges at hand by one from each node to the smallest node that they lead to."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        ends = pa.Table.from_batches(chunk).columns
        nodes = pc.unique(pa.chunked_array(ends[0].chunks + ends[1].chunks)).sort()
        left, right = (pc.index_in(end, nodes).to_numpy() for end in ends)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(linked), "root": nodes.take(root[linked])}
        )


def weighted_medians(groups: pa.Array) -> pa.Array:
    """The geometric median of each list of cells (``x``, ``y``, ``weight``, ``variance``).

    The ellipsoid method halves an ellipse around the median along the gradient. Unlike Weiszfeld's
    iteration it keeps its pace when the median is one of the points, and it proves a ``floor``
    under the least sum of distances. ``cost`` bounds the sum over the points behind the cells.
    """
    owner = pc.list_parent_indices(groups).to_numpy()
    x, y, weight, variance = (field.to_numpy() for field in groups.flatten().flatten())
    points = np.column_stack([x, y])

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weight * values, len(groups))

    centre = np.zeros((len(groups), 2))
    axes = np.eye(2) * (2 * total(np.hypot(x, y)) / total(1))[:, None, None]
    best = centre.copy()
    least = np.full(len(groups), np.inf)
    floor = np.zeros(len(groups))
    for _ in range(_MAX_ELLIPSE_CUTS):
        offset = centre[owner] - points
        distance = np.hypot(*offset.T)
        cost = total(distance)
        gradient = np.column_stack(
            [total(d / np.maximum(distance, 1e-300)) for d in offset.T]
        )
        slope = np.einsum("gij,gi->gj", axes, gradient)
        gain = np.hypot(*slope.T)
        best[cost < least] = centre[cost < least]
        least = np.minimum(least, cost)
        floor = np.maximum(floor, cost - gain)
        unsettled = least - floor > 1e-5 * least
        if not unsettled.any():
            break
        cut = slope * (unsettled / np.maximum(gain, 1e-300))[:, None]
        step = np.einsum("gij,gj->gi", axes, cut)
        centre = centre - step / 3
        axes = (2 / 3**0.5) * axes + (2 / 3 - 2 / 3**0.5) * step[:, :, None] * cut[
            :, None, :
        ]
    ceiling = total(np.sqrt(((best[owner] - points) ** 2).sum(axis=1) + variance))
    return pa.StructArray.from_arrays(
        [*best.T, ceiling, floor], ["x", "y", "cost", "floor"]
    )
