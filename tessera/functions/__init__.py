"""Column expressions shared by the operators; all of them run inside the JVM."""

from tessera.functions.arith import checked, exact_mul, exact_sum
from tessera.functions.random import cell_draw
from tessera.functions.tiles import band, block_of

__all__ = [
    "band",
    "block_of",
    "cell_draw",
    "checked",
    "exact_mul",
    "exact_sum",
]
