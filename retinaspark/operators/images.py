"""Image transforms as Spark expressions backed by Arrow-batched UDFs.

Each function maps an image struct column (height, width, nChannels, data)
to a new column; Spark ships whole Arrow batches to the Python worker, and
the per-image work is NumPy. Several steps composed in one recipe run in one
pass, so a recipe costs one Python evaluation, not one per step.
"""

from typing import Callable, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..functions import pixels as P
from ..session import ship_package

IMAGE_FIELDS = ("height", "width", "nChannels", "data")
IMAGE_STRUCT = "struct<height:int, width:int, nChannels:int, mode:int, data:binary>"
_IMAGE_ARROW = pa.struct([("height", pa.int32()), ("width", pa.int32()), ("nChannels", pa.int32()),
                          ("mode", pa.int32()), ("data", pa.binary())])

#: Bytes after which a batch of rows for Python is closed; a larger image is a batch of its own.
BATCH_BYTES = 8 << 20


def _image_structs(hs, ws, cs, ms, ds, mask) -> pa.Array:
    arrays = [pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(cs, pa.int32()),
              pa.array(ms, pa.int32()), pa.array(ds, pa.binary())]
    return pa.StructArray.from_arrays(arrays, fields=list(_IMAGE_ARROW), mask=pa.array(mask, pa.bool_()))


def small_batches(spark: SparkSession, rows: int) -> SparkSession:
    """A session like ``spark`` that hands Python at most ``rows`` rows, or a few images of 8 MB in all, at a time.

    Batches of pixels then fit in an executor and in its workers, whatever the size of an
    image. Tables are read row by row, as a columnar batch has a fixed number of rows and
    so grows with its images. What is read with it keeps these limits; the caller's
    session keeps its own.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for key in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        session.conf.set(key, str(min(rows, int(session.conf.get(key)))))
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    session.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    return session


def _rows(image: pa.Array):
    """Yield (valid, array) per row of an Arrow image struct batch."""
    flat = image.flatten() if isinstance(image, pa.StructArray) else image
    names = image.type.names if hasattr(image.type, "names") else None
    by = dict(zip(names, flat))
    hs = by["height"].to_numpy(zero_copy_only=False)
    ws = by["width"].to_numpy(zero_copy_only=False)
    cs = by["nChannels"].to_numpy(zero_copy_only=False)
    data = by["data"]
    nulls = image.is_null().to_numpy(zero_copy_only=False)
    for i in range(len(image)):
        h, w, c = hs[i], ws[i], cs[i]
        if nulls[i] or not (h > 0 and w > 0 and c > 0):
            yield False, None
            continue
        buf = data[i].as_buffer()
        if buf is None or buf.size != h * w * c:
            yield False, None
            continue
        yield True, P.as_array(np.frombuffer(buf, dtype=np.uint8), int(h), int(w), int(c))


def _float_lists(values: list) -> pa.Array:
    lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int64)
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = (np.concatenate([v for v in values if v is not None]).astype(np.float32, copy=False)
            if offsets[-1] else np.zeros(0, np.float32))
    mask = pa.array([v is None for v in values], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float32()), mask=mask)


def pixel_vector(image: Column, size: int, fn: Optional[Callable[[np.ndarray], np.ndarray]] = None) -> Column:
    """Grey values of an image resized to size x size, divided by 255, as array<float>.

    ``fn``, if given, replaces the grey-and-scale step and maps the resized
    (size, size, c) uint8 array to a flat float vector.
    """
    def run(img: pa.Array) -> pa.Array:
        out = []
        for ok, a in _rows(img):
            if not ok:
                out.append(None)
                continue
            r = P.resize_nearest(a, size, size)
            out.append(fn(r) if fn else P.to_grey(r).ravel().astype(np.float32) / np.float32(255.0))
        return _float_lists(out)

    ship_package()
    udf = F.arrow_udf(run, "array<float>")
    return udf(F.struct(*[image.getField(f).alias(f) for f in IMAGE_FIELDS]))


def flatten_pixels(image: Column) -> Column:
    """An image's bytes as a row-major array<int> (interleaved channels, as stored)."""
    def run(img: pa.Array) -> pa.Array:
        out = []
        for ok, a in _rows(img):
            out.append(a.ravel().astype(np.int32) if ok else None)
        lengths = np.array([0 if v is None else len(v) for v in out], dtype=np.int64)
        offsets = np.zeros(len(out) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        flat = np.concatenate([v for v in out if v is not None]) if offsets[-1] else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.int32()),
                                        mask=pa.array([v is None for v in out], type=pa.bool_()))

    ship_package()
    udf = F.arrow_udf(run, "array<int>")
    return udf(F.struct(*[image.getField(f).alias(f) for f in IMAGE_FIELDS]))


#: Folder recipes: the size to start from (None keeps the image's own), steps in order, and the
#: length that the longer side gets at the end.
RECIPES = {
    "color": {"size": 400, "steps": ("colour",)},
    "gray": {"size": 400, "steps": ("grey", "colour")},
    "sharp": {"size": 200, "steps": ("grey", "sharpen", "colour")},
    "equalized": {"size": 200, "steps": ("grey", "sharpen", "clahe", "colour")},
    "undistorted": {"size": None, "steps": ("colour", "sharpen"), "longest": 200},
    "equalized_own_size": {"size": None, "steps": ("grey", "clahe", "colour")},
}

#: Side of a square, (height, width), or None for the image's own size.
Size = int | tuple[int, int] | None


def shrink(image: Column, size: int, grey: bool = False) -> Column:
    """Image struct without the pixels that a later resize to size x size leaves out, and in grey if so wanted.

    Sides of at most ``size`` pixels keep their length, so the result never has more bytes than the image.
    """
    def smaller(a: np.ndarray) -> np.ndarray:
        x = P.resize_nearest(a, min(a.shape[0], size), min(a.shape[1], size))
        return P.to_grey(x) if grey else x

    return _image_udf(image, smaller)


def apply_steps(a: np.ndarray, size: Size, steps, clip_limit: int = 40, grid=(8, 8),
                longest: int | None = None) -> np.ndarray:
    """Resize to ``size``, run ``steps`` (grey, sharpen, clahe, colour) in order, then fit within ``longest``."""
    x = a
    if size is not None:
        x = P.resize_nearest(a, *(size if isinstance(size, tuple) else (size, size)))
    for s in steps:
        if s == "grey":
            x = P.to_grey(x)
        elif s == "sharpen":
            x = P.sharpen(x)
        elif s == "clahe":
            x = P.clahe(x if x.ndim == 2 else P.to_grey(x), clip_limit, grid)
        elif s == "colour":
            x = P.to_colour(x)
        else:
            raise ValueError(f"unknown step {s!r}")
    return x if longest is None else P.fit_within(x, longest)


def recipe(image: Column, size: Size, steps, clip_limit: int = 40, grid=(8, 8),
           longest: int | None = None) -> Column:
    """Processed image struct (height, width, nChannels, mode, data) after ``apply_steps``."""
    return _image_udf(image, lambda a: apply_steps(a, size, steps, clip_limit, grid, longest))


def _image_udf(image: Column, fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Image struct whose pixels are those of ``image`` after ``fn``; null where they do not fit the image's size."""
    def run(img: pa.Array) -> pa.Array:
        hs, ws, cs, ms, ds, mask = [], [], [], [], [], []
        for ok, a in _rows(img):
            if not ok:
                hs.append(None); ws.append(None); cs.append(None); ms.append(None); ds.append(None)
                mask.append(True)
                continue
            x = fn(a)
            if x.ndim == 2:
                x = x[..., None]
            hs.append(x.shape[0]); ws.append(x.shape[1]); cs.append(x.shape[2])
            ms.append({1: 0, 3: 16, 4: 24}[x.shape[2]]); ds.append(np.ascontiguousarray(x).tobytes())
            mask.append(False)
        return _image_structs(hs, ws, cs, ms, ds, mask)

    ship_package()
    udf = F.arrow_udf(run, IMAGE_STRUCT)
    return udf(F.struct(*[image.getField(f).alias(f) for f in IMAGE_FIELDS]))


def augment(image: Column, params: Column) -> Column:
    """Image struct warped by per-row params struct (angle, shift_y, shift_x, zoom_y, zoom_x).

    Returns the same struct shape as ``recipe`` (height, width, nChannels, mode, data).
    """
    def run(img: pa.Array, prm: pa.Array) -> pa.Array:
        p = {n: prm.field(n).to_numpy(zero_copy_only=False) for n in
             ("angle", "shift_y", "shift_x", "zoom_y", "zoom_x")}
        hs, ws, cs, ms, ds, mask = [], [], [], [], [], []
        for i, (ok, a) in enumerate(_rows(img)):
            if not ok:
                for col in (hs, ws, cs, ms, ds):
                    col.append(None)
                mask.append(True)
                continue
            x = P.affine_warp(a, p["angle"][i], p["shift_y"][i], p["shift_x"][i], p["zoom_y"][i], p["zoom_x"][i])
            hs.append(x.shape[0]); ws.append(x.shape[1]); cs.append(x.shape[2])
            ms.append({1: 0, 3: 16, 4: 24}[x.shape[2]])
            ds.append(np.ascontiguousarray(x).tobytes()); mask.append(False)
        return _image_structs(hs, ws, cs, ms, ds, mask)

    ship_package()
    udf = F.arrow_udf(run, IMAGE_STRUCT)
    return udf(F.struct(*[image.getField(f).alias(f) for f in IMAGE_FIELDS]), params)


def conv_vector(image: Column, size: int = 200, seed: int = 0, filters: int = 32, weights=None) -> Column:
    """The convolutional front half on the grey size x size image scaled to [0, 1].

    ``weights`` is (w1, b1, w2, b2) with w1 of shape (3, 3, 1, filters) and w2
    of shape (3, 3, filters, filters), e.g. taken from a trained network;
    without it, seeded He-normal weights are used.
    """
    if weights is None:
        weights = P.conv_weights(seed, filters, 1)
    else:
        weights = tuple(np.asarray(w, dtype=np.float32) for w in weights)

    def front(r: np.ndarray) -> np.ndarray:
        g = P.to_grey(r).astype(np.float32)[..., None] / np.float32(255.0)
        return P.conv_front(g, weights)

    return pixel_vector(image, size, front)


# ---------------------------------------------------------------- DataFrame-level transforms
# Each replaces the ``image`` column of an image table (path, image) in one
# Python pass; chain steps through ``apply_recipe`` rather than calling these
# one after another, so that a recipe costs a single pass.

def apply_recipe(df, size: Size, steps, image: str = "image", clip_limit: int = 40, grid=(8, 8),
                 longest: int | None = None):
    """Replace ``image`` by the result of ``apply_steps``."""
    return df.withColumn(image, recipe(F.col(image), size, tuple(steps), clip_limit, grid, longest))


def resize(df, width: int, height: int, image: str = "image"):
    """Nearest-neighbour resize to any width and height, aspect ratio ignored."""
    return apply_recipe(df, (height, width), (), image)


def to_grey(df, size: Size = None, image: str = "image"):
    """One 8-bit luma channel, at the image's own size unless ``size`` names another."""
    return apply_recipe(df, size, ("grey",), image)


def to_colour(df, size: Size = None, image: str = "image"):
    """Three channels (grey repeated, alpha dropped), at the image's own size unless ``size`` names another."""
    return apply_recipe(df, size, ("colour",), image)


def sharpen(df, size: Size = None, image: str = "image"):
    """3x3 sharpening of each channel, at the image's own size unless ``size`` names another."""
    return apply_recipe(df, size, ("sharpen",), image)


def clahe(df, size: Size = None, clip_limit: int = 40, grid=(8, 8), image: str = "image"):
    """Grey, contrast-limited adaptive histogram equalisation."""
    return apply_recipe(df, size, ("grey", "clahe"), image, clip_limit, grid)


def prep_color(df, image: str = "image"):
    """400x400, three channels."""
    return apply_recipe(df, **RECIPES["color"], image=image)


def prep_gray(df, image: str = "image"):
    """400x400, grey, three equal channels."""
    return apply_recipe(df, **RECIPES["gray"], image=image)


def prep_sharp(df, image: str = "image"):
    """200x200, grey, sharpen, three equal channels."""
    return apply_recipe(df, **RECIPES["sharp"], image=image)


def prep_equalized(df, image: str = "image"):
    """200x200, grey, sharpen, CLAHE, three equal channels."""
    return apply_recipe(df, **RECIPES["equalized"], image=image)


def augment_copies(df, copies: int, key: str = "image_id", image: str = "image", rotation: float = 15.0,
                   shift: float = 0.1, zoom: float = 0.1, seed: int = 0):
    """``copies`` randomly warped copies of every row (column ``copy`` from 1), plus nothing else.

    Parameters come from seeded hashes of (key, copy): rotation within
    +-``rotation`` degrees, shift within +-``shift`` of the size and zoom
    within 1 +- ``zoom`` per axis. Apply to training rows only, after splitting.
    """
    from ..functions.hashing import seeded_hash

    tag = F.concat(F.col(key).cast("string"), F.lit("#"), F.col("copy").cast("string"))

    def u(i):
        return seeded_hash(seed * 16 + i, tag) * 2 - 1

    side = F.col(image).getField
    params = F.struct((u(1) * rotation).alias("angle"), (u(2) * shift * side("height")).alias("shift_y"),
                      (u(3) * shift * side("width")).alias("shift_x"), (1 + u(4) * zoom).alias("zoom_y"),
                      (1 + u(5) * zoom).alias("zoom_x"))
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    return out.withColumn(image, augment(F.col(image), params))
