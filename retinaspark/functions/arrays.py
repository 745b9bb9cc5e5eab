"""Native array expressions for network inputs: scaling, tensor shape checks, one-hot targets."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_pixels(pixels: Column, divisor: float = 255.0) -> Column:
    """Byte values as float32 in [0, 1]."""
    return F.transform(pixels, lambda x: (x.cast("double") / F.lit(divisor)).cast("float"))


def to_tensor(pixels: Column, shape: Sequence[int]) -> Column:
    """struct(pixels, shape) after checking that the vector holds exactly prod(shape) values."""
    size = 1
    for s in shape:
        size *= s
    checked = F.when(F.size(pixels) == size, pixels).otherwise(
        F.raise_error(F.concat(F.lit(f"tensor needs {size} values, got "), F.size(pixels).cast("string"))))
    return F.struct(checked.alias("pixels"), F.array(*[F.lit(int(s)) for s in shape]).alias("shape"))


def one_hot(label: Column, classes: int = 5) -> Column:
    """float array with 1 at position ``label`` (from 0) and 0 elsewhere."""
    return F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                       lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
