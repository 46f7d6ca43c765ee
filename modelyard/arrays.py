"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long, non-null lists as the rows of a matrix."""
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), -1 if len(lists) else 0)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """The rows of a matrix of numbers from 0 to 255 as a binary column."""
    buffers = [None, pa.py_buffer(matrix.astype(np.uint8).tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def unpack_bytes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """At least one equally long, non-null binary value as the rows of a matrix."""
    joined = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined, np.uint8).reshape(len(packed), -1)


def table_to_struct_array(table: pa.Table) -> pa.ChunkedArray:
    """The rows of a table, which may be empty, as struct values that share its memory."""
    batches = [batch.to_struct_array() for batch in table.to_batches()]
    return pa.chunked_array(batches, pa.struct(table.schema))
