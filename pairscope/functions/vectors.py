"""Column expressions for dense vectors stored as arrays of floats or doubles."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from pairscope.functions.matrices import (
    iter_row_blocks,
    rowwise_dot,
    to_matrix,
    normalize_rows,
)

# An unrolled dot product uses codegen and is three times as fast as a higher-order function. Above
# this dimension, compiling it takes longer than passing the vectors to NumPy.
_MAX_UNROLLED_DIM = 64
# Whole-stage codegen would fuse all terms and the surrounding joins into one method, too large for
# the JVM to optimize. Including a lambda makes Spark compile the terms separately.
_CODEGEN_FALLBACK_ZERO = "aggregate(array(0D), 0D, (total, x) -> total)"


def is_finite(value: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-empty and contains only finite values. Never returns null."""
    # array_contains returns null if an element is null. Unlike a lambda, it supports codegen.
    has_nan = array_contains(vector, lit(math.nan).cast("float"))
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_bounded & ~has_nan, lit(False))


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Check that a vector has exactly ``dim`` values, all finite. Never returns null."""
    return (size(vector) == dim) & all_finite(vector)


def is_zero_vector(vector: Column | str) -> Column:
    """Check whether all values of a valid vector are zero."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def is_normalizable(vector: Column | str, dim: int) -> Column:
    """Check that a vector is valid and non-zero, so it can be normalized. Never returns null."""
    return is_valid_vector(vector, dim) & ~is_zero_vector(vector)


def dot(left: str, right: str, dim: int) -> Column:
    """Return the double-precision dot product of two valid vectors, or null if either is null."""
    if dim <= _MAX_UNROLLED_DIM:
        terms = (
            f"double(get(`{left}`, {pos})) * get(`{right}`, {pos})"
            for pos in range(dim)
        )
        return expr(" + ".join([_CODEGEN_FALLBACK_ZERO, *terms]))

    @arrow_udf("double")
    def dot_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        chunks = (
            _arrow_dot_products(left_batch[block], right_batch[block], dim)
            for block in iter_row_blocks(len(left_batch), 8 * dim)
        )
        return pa.chunked_array(chunks, pa.float64()).combine_chunks()

    return dot_udf(left, right)


def norm(vector: str, dim: int) -> Column:
    """Return the L2 norm of a valid vector in double precision."""
    return sqrt(dot(vector, vector, dim))


def normalized_distance(left: str, right: str, dim: int) -> Column:
    """Return the Euclidean distance after L2 normalization. Both vectors must be normalizable."""

    @arrow_udf("double")
    def distance_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        diffs = normalize_rows(to_matrix(left_batch, dim)) - normalize_rows(
            to_matrix(right_batch, dim)
        )
        return pc.sqrt(rowwise_dot(diffs, diffs))

    return distance_udf(left, right)


def divide(vector: Column | str, divisor: str) -> Column:
    """Divide each element by the ``divisor`` column in double precision."""
    return transform(vector, lambda x: x.cast("double") / col(divisor))


def add(left: Column | str, right: Column | str) -> Column:
    """Add two vectors element-wise, using the wider of the two element types."""
    return zip_with(left, right, lambda a, b: a + b)


def vector_sum(vector: str, dim: int, weight: str | None = None) -> Column:
    """Aggregate a group's vectors into their element-wise sum, optionally weighted by ``weight``.

    Uses ``dim`` scalar sums, so Spark can apply partial aggregation before the shuffle.
    """
    factor = f" * `{weight}`" if weight else ""
    sums = ", ".join(f"sum(double(`{vector}`[{pos}]){factor})" for pos in range(dim))
    return expr(f"array({sums})")


def _arrow_dot_products(
    left_batch: pa.Array, right_batch: pa.Array, dim: int
) -> pa.Array:
    """Compute row-wise dot products. A result is null unless both vectors have length ``dim``."""
    length_masks = (
        pc.equal(batch.value_lengths(), dim) for batch in (left_batch, right_batch)
    )
    is_valid = pc.and_(*length_masks).fill_null(False)
    products = rowwise_dot(
        to_matrix(left_batch.filter(is_valid), dim),
        to_matrix(right_batch.filter(is_valid), dim),
    )
    return pc.replace_with_mask(
        pa.nulls(len(is_valid), pa.float64()), is_valid, pa.array(products)
    )
