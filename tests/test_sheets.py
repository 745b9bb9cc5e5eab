"""Sheets equalised in pieces equal the same sheets equalised whole. All pixels are made up for the tests."""

import math

import numpy as np
import pytest

from retinaspark.functions import pixels as P
from retinaspark.operators.sheets import equalize_sheets


def whole_sheets(pieces, side):
    """Path to bytes, with every sheet built and equalised in one piece."""
    out = {}
    for sheet in {s for s, _, _ in pieces}:
        mine = sorted((path.encode(), path, data) for s, path, data in pieces if s == sheet)
        across = math.ceil(math.sqrt(len(mine)))
        plane = np.zeros((math.ceil(len(mine) / across) * side, across * side), np.uint8)
        spots = {path: (i // across * side, i % across * side) for i, (_, path, _) in enumerate(mine)}
        for _, path, data in mine:
            y, x = spots[path]
            plane[y:y + side, x:x + side] = np.frombuffer(data, np.uint8).reshape(side, side)
        plane = P.clahe(plane)
        out |= {path: plane[y:y + side, x:x + side].tobytes() for path, (y, x) in spots.items()}
    return out


@pytest.mark.parametrize("pieces_per_part", [1, 3, 1024])
def test_pieces_equal_the_whole_sheet(spark, monkeypatch, pieces_per_part):
    monkeypatch.setattr("retinaspark.operators.sheets.PIECES", pieces_per_part)
    rng = np.random.default_rng(3)
    rows = [(f"s{n}", f"s{n}/{chr(0xE9) if i % 2 else 'z'}{i}", rng.integers(20 * i, 20 * i + 60, 256).astype(np.uint8).tobytes())
            for n in (1, 2, 5, 10) for i in range(n)]
    table = spark.createDataFrame(rows, "sheet string, path string, data binary").repartition(5)
    got = {r.path: bytes(r.data) for r in equalize_sheets(table, 16).collect()}
    assert got == whole_sheets(rows, 16)


def test_no_pieces_and_pieces_that_do_not_divide(spark):
    empty = spark.createDataFrame([], "sheet string, path string, data binary")
    assert equalize_sheets(empty, 16).collect() == []
    with pytest.raises(ValueError):
        equalize_sheets(empty, 20)
