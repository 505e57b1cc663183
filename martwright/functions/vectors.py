"""Linear algebra on short array columns and small constant matrices from fitted models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform, zip_with


def matrix_literal(matrix: np.ndarray) -> Column:
    """Convert a matrix to a literal array of row arrays."""
    return array(*(lit(row) for row in matrix.astype(float)))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return _total(zip_with(left, right, lambda a, b: a * b))


def matrix_vector_product(matrix: np.ndarray, vector: Column | str) -> Column:
    """Multiply a constant matrix by a vector column."""
    return transform(matrix_literal(matrix), lambda row: dot(row, vector))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return _total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def _total(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)
