"""Array (tensor column) expressions that stay in the JVM.

Tensors are flat arrays with the shape passed as an argument, row-major
(for a matrix of R rows and C columns, element (r, c) is at r·C + c).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.scalar import col_of


def argmax(c: str | Column) -> Column:
    """0-based position of the largest value; the first one wins a tie."""
    c = col_of(c)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def to_grid(c: str | Column, rows: int, cols: int, channels: int = 1) -> Column:
    """Flat row-major array to nested [rows][cols][channels]."""
    c = col_of(c)
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.transform(
        F.sequence(F.lit(0), F.lit(cols - 1)), lambda j: F.transform(
            F.sequence(F.lit(0), F.lit(channels - 1)), lambda k: F.get(c, (i * cols + j) * channels + k))))


def transpose(c: str | Column, rows: str | Column | int, cols: str | Column | int) -> Column:
    """Row-major (rows × cols) to row-major (cols × rows): out[t·rows + r] = in[r·cols + t]."""
    c = col_of(c)
    r = F.lit(rows) if isinstance(rows, int) else col_of(rows)
    k = F.lit(cols) if isinstance(cols, int) else col_of(cols)
    return F.transform(F.sequence(F.lit(0), r * k - 1), lambda idx: F.get(c, (idx % r) * k + F.floor(idx / r).cast("int")))


def max_pool2(c: str | Column, rows: int, cols: int) -> Column:
    """2 × 2 max pooling with stride 2; an odd last row or column is dropped."""
    c = col_of(c)
    pr, pc = rows // 2, cols // 2

    def at(r, q):
        return F.get(c, r * cols + q)

    def cell(k):
        r = F.floor(k / pc).cast("int") * 2
        q = (k % pc) * 2
        return F.greatest(at(r, q), at(r, q + 1), at(r + 1, q), at(r + 1, q + 1))

    return F.transform(F.sequence(F.lit(0), F.lit(pr * pc - 1)), cell)


def array_mean(c: str | Column) -> Column:
    c = col_of(c)
    return F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double")) / F.size(c)


def segment_sum(c: str | Column, start: int, length: int) -> Column:
    """Sum of ``length`` elements from 0-based ``start``."""
    return F.aggregate(F.slice(col_of(c), start + 1, length), F.lit(0.0), lambda acc, x: acc + x.cast("double"))
