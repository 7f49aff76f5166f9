"""The product of a sparse binary matrix and its transpose, for a tile that fits in a single task."""

import numpy as np

# Columns with at most this many nonzeros are counted pair by pair. The rest use dense matrix multiplication.
SPARSE_ROWS = 16
DENSE_COLUMNS = 2048


def count_overlaps(rows: np.ndarray, columns: np.ndarray, num_rows: int) -> np.ndarray:
    """Return a square matrix whose ``[i, j]`` entry, for rows ``i < j``, counts the columns that are nonzero in both.

    ``rows`` and ``columns`` are the distinct coordinates of the nonzeros, sorted by row. Column ids can be any integers.
    """
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    nnz_per_column = np.unique(columns, return_counts=True)[1]
    entry_column_nnz = np.repeat(nnz_per_column, nnz_per_column)
    is_sparse = (entry_column_nnz > 1) & (entry_column_nnz <= SPARSE_ROWS)
    is_dense = entry_column_nnz > SPARSE_ROWS
    return _count_overlaps_sparse(
        rows[is_sparse], columns[is_sparse], num_rows
    ) + _count_overlaps_dense(rows[is_dense], columns[is_dense], num_rows)


def _count_overlaps_sparse(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    counts = np.zeros(num_rows * num_rows, np.int64)
    entries, offset = np.arange(len(rows)), 0
    while len(entries):
        offset += 1
        entries = entries[entries + offset < len(rows)]
        entries = entries[columns[entries] == columns[entries + offset]]
        np.add.at(counts, rows[entries] * num_rows + rows[entries + offset], 1)
    return counts.reshape(num_rows, num_rows)


def _count_overlaps_dense(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count overlaps by blocked matrix multiplication. Per-block counts are small enough to be exact in float32."""
    counts = np.zeros((num_rows, num_rows), np.int64)
    unique_columns, column_indices = np.unique(columns, return_inverse=True)
    for block_start in range(0, len(unique_columns), DENSE_COLUMNS):
        entries = slice(
            *np.searchsorted(column_indices, [block_start, block_start + DENSE_COLUMNS])
        )
        block = np.zeros(
            (num_rows, min(DENSE_COLUMNS, len(unique_columns) - block_start)),
            np.float32,
        )
        block[rows[entries], column_indices[entries] - block_start] = 1
        counts += (block @ block.T).astype(np.int64)
    return np.triu(counts, 1)
