"""Evening out the contrast of pictures that are too large for one task.

A sheet is a picture laid out from square pieces, each a row of its own.
Adaptive equalisation needs the whole sheet only for the histograms of its
tiles. Pieces are counted where they lie, the counts are added up, and each
piece then gets its sheet's finished maps, so no task ever holds a sheet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pixels import blend_maps, tile_maps
from ..session import ship_package
from .ranking import rank_rows

#: Tiles along each side of a sheet.
GRID = 8

#: Pieces of a sheet that meet one copy of its maps, so that a large sheet spreads over many tasks.
PIECES = 1024


def lay_out(pieces: DataFrame) -> DataFrame:
    """Place the pieces of every ``sheet`` row by row in order of path, as many in a row as make it nearly square.

    Adds place (from 0), across and down (pieces along each side of the sheet)
    to the stored table ``pieces``, whose paths are unique.
    """
    places = rank_rows(pieces.select("sheet", "path"), ["sheet"], ["path"], "place")
    across = F.ceil(F.sqrt("n"))
    sizes = places.groupBy("sheet").agg(F.count(F.lit(1)).alias("n")).select(
        "sheet", across.cast("int").alias("across"), F.ceil(F.col("n") / across).cast("int").alias("down"))
    places = places.join(sizes, "sheet").select("path", (F.col("place") - 1).alias("place"), "across", "down")
    return pieces.join(places, "path")


def _corner(place: int, across: int, side: int) -> tuple[int, int]:
    return place // across * side, place % across * side


def _tile(across: int, down: int, side: int) -> tuple[int, int]:
    """Height and width of a sheet's tiles."""
    return down * side // GRID, across * side // GRID


def equalize_sheets(pieces: DataFrame, side: int, clip_limit: int = 40) -> DataFrame:
    """Contrast-limited adaptive equalisation of whole sheets: path and data of every piece.

    ``pieces`` is a stored table with sheet, path (unique) and data, side x side
    grey bytes. ``side`` is a multiple of 8, so that tiles fit sheets of any
    size. Places without a piece are black. The result is that of
    ``functions.pixels.clahe`` on the sheet in one piece.
    """
    if side % GRID:
        raise ValueError(f"pieces of {side} pixels do not divide into {GRID} tiles")
    ship_package(pieces.sparkSession)
    placed = lay_out(pieces).checkpoint()
    sheet = ["sheet", "across", "down"]
    cells = GRID * GRID * 256

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, across, down, place, data in zip(*(batch.column(c) for c in [*sheet, "place", "data"])):
                across, down = across.as_py(), down.as_py()
                top, left = _corner(place.as_py(), across, side)
                high, wide = _tile(across, down, side)
                tile = np.add.outer((top + np.arange(side)) // high * GRID, (left + np.arange(side)) // wide)
                grey = np.frombuffer(data.as_buffer(), np.uint8).reshape(side, side)
                n = np.bincount((tile * 256 + grey).ravel(), minlength=cells)
                cell = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, len(cell)), *(pa.array(np.full(len(cell), v, np.int32)) for v in (across, down)),
                     pa.array(cell.astype(np.int32)), pa.array(n[cell])], [*sheet, "cell", "n"])

    def finish(counted: pa.Table) -> pa.Table:
        name, across, down = (counted[c][0].as_py() for c in sheet)
        high, wide = _tile(across, down, side)
        counts = np.zeros(cells, np.int64)
        counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()
        counts = counts.reshape(-1, 256)
        counts[:, 0] += high * wide - counts.sum(axis=1)  # places without a piece
        maps = tile_maps(counts, high * wide, clip_limit).astype(np.uint8)
        return pa.table({"sheet": pa.array([name], pa.string()), "maps": [maps.tobytes()]})

    def blend(data: pa.Array, place: pa.Array, across: pa.Array, down: pa.Array, maps: pa.Array) -> pa.Array:
        out = []
        for grey, p, a, d, m in zip(data, place.to_pylist(), across.to_pylist(), down.to_pylist(), maps):
            values = np.frombuffer(m.as_buffer(), np.uint8).reshape(GRID, GRID, 256).astype(np.int64)
            grey = np.frombuffer(grey.as_buffer(), np.uint8).reshape(side, side)
            out.append(blend_maps(grey, values, _tile(a, d, side), _corner(p, a, side)).tobytes())
        return pa.array(out, pa.binary())

    counted = placed.select(*sheet, "place", "data").mapInArrow(count, "sheet string, across int, down int, cell int, n long")
    counted = counted.groupBy(*sheet, "cell").agg(F.sum("n").alias("n"))  # at most 16,384 rows a sheet
    maps = counted.groupBy("sheet").applyInArrow(finish, "sheet string, maps binary")
    part = F.floor(F.col("place") / PIECES)
    parts = placed.select("sheet", part.alias("part")).distinct()
    out = placed.withColumn("part", part).join(parts.join(maps, "sheet"), ["sheet", "part"])
    return out.select("path", F.arrow_udf(blend, "binary")("data", "place", "across", "down", "maps").alias("data"))
