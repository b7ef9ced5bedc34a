"""Reading vector columns as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable_rows(ids: pa.Array, vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable rows of a batch, and their vectors as the rows of a matrix.

    A row is usable if it has an id and a vector without null or non-finite
    components. Vectors shorter than ``width`` are filled up with zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64())
    values = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(vectors)), sizes)
    usable = (pc.is_valid(vectors).to_numpy(zero_copy_only=False)
              & pc.is_valid(ids).to_numpy(zero_copy_only=False))
    usable[owners[~np.isfinite(values)]] = False
    matrix = np.zeros((len(vectors), width))
    matrix[owners, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    places = np.flatnonzero(usable)
    return places, matrix[places]


def to_bytes(whole: np.ndarray) -> bytes:
    """A matrix of whole numbers in the smallest type of float that holds them exactly."""
    small = np.abs(whole).max(initial=0) < 2 ** 24
    return whole.astype(np.float32 if small else np.float64).tobytes()


def from_bytes(data: pa.Buffer, width: int, n_rows: int) -> np.ndarray:
    """The matrix that ``to_bytes`` stored, as doubles."""
    kind = np.float32 if data.size == 4 * width * n_rows else np.float64
    return np.frombuffer(data, kind).reshape(n_rows, width).astype(np.float64)
