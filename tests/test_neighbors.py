"""Test nearest-neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from txnrisk.functions.vectors import to_matrix, to_packed, to_vectors

RNG = np.random.default_rng(5)
POINT_DATASETS = {
    "clusters": np.repeat(RNG.normal(size=(8, 6)) * 5, 60, axis=0)
    + RNG.normal(size=(480, 6)),
    "a third are copies": np.vstack([RNG.normal(size=(300, 4)), np.ones((150, 4))]),
    "lattice full of ties": RNG.integers(0, 3, (400, 5)).astype(float),
    "mixed scales": np.column_stack(
        [1e9 + RNG.integers(0, 5, 300), RNG.normal(size=(300, 2)) * 1e-3]
    ),
    "far outlier": np.vstack([RNG.normal(size=(200, 3)), [[1e12, 0, 0]]]),
    "all equal": np.zeros((100, 2)),
    "fewer than k": RNG.normal(size=(3, 2)),
}


def group_by_point(rows, id_col):
    neighbors = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        neighbors[row[id_col]].append((row["neighbor_id"], row["distance"]))
        assert row["rank"] == len(neighbors[row[id_col]])
    return neighbors


def make_points_table(vectors):
    ids = np.arange(len(vectors))
    return pa.table(
        {"id": ids, "class": (ids % 2).astype(np.int32), "vector": to_vectors(vectors)}
    )


def test_packed_vectors_round_trip_losslessly():
    vectors = np.array([[1.0, 2.0, 3.0], [-0.0, 5e-324, np.pi], [np.inf, 1e300, 0.1]])
    packed = to_packed(vectors)
    assert to_matrix(packed[1:], 3).tobytes() == vectors[1:].tobytes()
    assert (
        to_matrix(pa.chunked_array([packed[:1], packed[1:]]), 3).tobytes()
        == vectors.tobytes()
    )
    assert to_matrix(packed[:0], 3).shape == (0, 3)
