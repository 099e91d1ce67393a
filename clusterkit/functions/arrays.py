"""Row-local summaries of ragged arrays, written as built-in higher-order functions.

Every expression here evaluates inside the JVM on one row at a time, so summarizing
a song never shuffles and never leaves the executor's Spark process.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element_or_null(array: str | Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array; NULL when the array is NULL or too short."""
    return F.get(_col(array), F.lit(index))


def array_to_columns(array: str | Column, width: int, prefix: str) -> list[Column]:
    """Positions 0..width-1 as columns ``<prefix>_<j>``; extras are ignored, gaps are NULL."""
    return [element_or_null(array, j).alias(f"{prefix}_{j}") for j in range(width)]


def array_sum(array: str | Column) -> Column:
    """Sum of the elements in double; NULL if the array or any element is NULL."""
    return F.aggregate(_col(array), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double"))


def array_mean(array: str | Column) -> Column:
    """Arithmetic mean in double.

    NULL for a NULL or empty array or one holding a NULL; NaN if it holds NaN.
    """
    a = _col(array)
    return F.try_divide(array_sum(a), F.size(a).cast("double"))


def array_std(array: str | Column) -> Column:
    """Population standard deviation, sqrt(sum((x - mean)^2) / n), in double.

    The mean is bound once in the finish lambda of the first pass, so the second
    pass costs one subtraction per element rather than re-evaluating the mean.
    NULL for a NULL or empty array or one holding a NULL; NaN if it holds NaN.
    """
    a = _col(array)
    n = F.size(a).cast("double")

    def second_pass(total: Column) -> Column:
        mean = F.try_divide(total, n)
        squares = F.aggregate(a, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + F.pow(x.cast("double") - mean, 2))
        return F.sqrt(F.try_divide(squares, n))

    return F.aggregate(a, F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double"), second_pass)


def matrix_column_mean(matrix: str | Column, j: int) -> Column:
    """Mean of element ``j`` over the rows of a ragged matrix.

    Rows that are NULL, too short or hold NULL at ``j`` are skipped, elements past
    the matrix width are never read, NaN propagates, and the result is NULL when no
    row has element ``j`` (including NULL and empty matrices).
    """
    m = _col(matrix)
    total = F.aggregate(m, F.lit(0.0).cast("double"),
                        lambda acc, row: acc + F.coalesce(element_or_null(row, j).cast("double"),
                                                          F.lit(0.0)))
    count = F.aggregate(m, F.lit(0).cast("long"),
                        lambda acc, row: acc + F.when(element_or_null(row, j).isNull(), 0)
                        .otherwise(1).cast("long"))
    return F.try_divide(total, count.cast("double"))


def std_around(array: str | Column, mean: Column) -> Column:
    """Population standard deviation of an array around a mean computed elsewhere.

    Pass the array's own mean (for example from a column computed earlier), so the
    array is walked once here instead of twice.
    """
    a = _col(array)
    n = F.size(a).cast("double")
    squares = F.aggregate(a, F.lit(0.0).cast("double"),
                          lambda acc, x: acc + F.pow(x.cast("double") - mean, 2))
    return F.sqrt(F.try_divide(squares, n))


def matrix_column_totals(matrix: str | Column, width: int = 12) -> tuple[Column, Column]:
    """Per-column sums (in double) and non-NULL counts over a ragged matrix's rows.

    Each is a single pass over the rows with a width-long array accumulator, so all
    columns of a matrix cost two passes rather than two per column. Short rows
    contribute nothing to their missing columns, columns past ``width`` may appear
    in the accumulators but are never read, and NaN propagates into its column's sum.
    A NULL matrix gives NULL totals.
    """
    m = _col(matrix)
    no_row = F.array().cast("array<float>")
    sums = F.aggregate(
        m, F.array_repeat(F.lit(0.0).cast("double"), width),
        lambda acc, row: F.zip_with(acc, F.coalesce(row, no_row),
                                    lambda a, x: a + F.coalesce(x.cast("double"), F.lit(0.0))))
    counts = F.aggregate(
        m, F.array_repeat(F.lit(0).cast("long"), width),
        lambda acc, row: F.zip_with(acc, F.coalesce(row, no_row),
                                    lambda a, x: a + F.when(x.isNull(), 0).otherwise(1)
                                    .cast("long")))
    return sums, counts


def mean_from_totals(sums: str | Column, counts: str | Column, j: int) -> Column:
    """Column j's mean from ``matrix_column_totals``; NULL when no row has column j."""
    return F.try_divide(element_or_null(sums, j), element_or_null(counts, j).cast("double"))


def pick_term(terms: str | Column, index: int = 1) -> Column:
    """Reduce a term list to one element; the default keeps the second term."""
    return element_or_null(terms, index)


def null_safe_size(array: str | Column) -> Column:
    """Array size with NULL counted as 0."""
    return F.coalesce(F.size(_col(array)), F.lit(0))
