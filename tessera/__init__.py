"""Sparse integer matrix products as Spark DataFrame plans.

A matrix is a DataFrame of coordinate entries ``(i, j, v)``: a missing cell is
zero, indices start at 0, and entries that share a coordinate add up.  Every
operator takes and returns such DataFrames, optionally carrying group key
columns (for example ``job_id``) so that one plan handles many matrices at once.
"""
from tessera.operators.generate import random_pair, random_square
from tessera.operators.multiply import (
    STRATEGIES,
    matmul,
    matmul_outer,
    matmul_row_block,
    matmul_row_block_pruned,
    matmul_staged,
    matmul_tiled,
    multiply_add,
    partial_products,
)
from tessera.operators.reshape import (
    assign_tiles,
    column_support,
    drop_zeros,
    from_rows,
    needed_rows,
    sum_duplicates,
    to_rows,
    transpose,
)

__all__ = [
    "STRATEGIES",
    "assign_tiles",
    "column_support",
    "drop_zeros",
    "from_rows",
    "matmul",
    "matmul_outer",
    "matmul_row_block",
    "matmul_row_block_pruned",
    "matmul_staged",
    "matmul_tiled",
    "multiply_add",
    "needed_rows",
    "partial_products",
    "sum_duplicates",
    "to_rows",
    "transpose",
]
