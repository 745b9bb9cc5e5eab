"""Per-image NumPy kernels on row-major interleaved B,G,R(,A) or grey uint8 pixels.

These are small helpers that Spark runs inside Arrow-batched UDFs on the
executors; they never see more than one image at a time.

Definitions (they fix the results):
  resize    nearest neighbour; per axis src = ((2 * dst + 1) * src_size) div (2 * dst_size)
  grey      ITU-R BT.601 luma (19595 * R + 38470 * G + 7471 * B + 32768) >> 16; alpha ignored
  colour    three channels: grey repeated, alpha dropped
  sharpen   inner pixel clamp(floor((32 * c - 2 * sum_of_8_neighbours + 8) / 16), 0, 255);
            the one-pixel border keeps its value
  clahe     contrast-limited adaptive histogram equalisation (Zuiderveld, 1994), see ``clahe``
"""

from __future__ import annotations

import math

import numpy as np

#: BT.601 luma weights in 16-bit fixed point, for R, G and B, and the rounding term.
LUMA_R, LUMA_G, LUMA_B, LUMA_ROUND = 19595, 38470, 7471, 32768


def as_array(data: bytes | memoryview | np.ndarray, height: int, width: int, channels: int) -> np.ndarray:
    """Pixel bytes as an (height, width, channels) uint8 array (no copy)."""
    buf = data if isinstance(data, np.ndarray) else np.frombuffer(data, dtype=np.uint8)
    return buf.reshape(height, width, channels)


def resize_nearest(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Nearest-neighbour resize of an (h, w, c) array, aspect ratio ignored."""
    h, w = img.shape[:2]
    rows = ((2 * np.arange(height, dtype=np.int64) + 1) * h) // (2 * height)
    cols = ((2 * np.arange(width, dtype=np.int64) + 1) * w) // (2 * width)
    return img[:, cols][rows] if height > h else img[rows][:, cols]  # copies less


def to_grey(img: np.ndarray) -> np.ndarray:
    """(h, w, c) -> (h, w) uint8 luma; a one-channel image is returned as is."""
    if img.shape[2] == 1:
        return img[..., 0]
    b = img[..., 0].astype(np.uint32)
    g = img[..., 1].astype(np.uint32)
    r = img[..., 2].astype(np.uint32)
    return ((LUMA_R * r + LUMA_G * g + LUMA_B * b + LUMA_ROUND) >> 16).astype(np.uint8)


def to_colour(img: np.ndarray) -> np.ndarray:
    """(h, w) or (h, w, c) -> (h, w, 3): grey repeated, alpha dropped."""
    if img.ndim == 2:
        img = img[..., None]
    if img.shape[2] == 1:
        return np.repeat(img, 3, axis=2)
    return np.ascontiguousarray(img[..., :3])


def sharpen(grey: np.ndarray, strip: int = 64) -> np.ndarray:
    """3x3 sharpening of a grey plane, or of each channel of an (h, w, c) array; the border is copied.

    Works on ``strip`` rows at a time, so that a photograph needs little memory beside its own bytes.
    """
    out = grey.copy()
    if grey.shape[0] < 3 or grey.shape[1] < 3:
        return out
    for y in range(1, grey.shape[0] - 1, strip):
        g = grey[y - 1:min(y + strip, grey.shape[0] - 1) + 1].astype(np.int16)
        s = g[:-2] + g[1:-1] + g[2:]
        s = s[:, :-2] + s[:, 1:-1] + s[:, 2:]  # of all nine pixels
        c = g[1:-1, 1:-1]
        out[y:y + len(c), 1:-1] = np.clip((34 * c - 2 * s + 8) >> 4, 0, 255)
    return out


def _tile_weights(first: int, size: int, tile: int, tiles: int):
    """Per pixel ``first`` to ``first + size - 1`` of one axis: its two nearest tiles and the second one's
    weight in units of 1 / (2 * tile)."""
    u = 2 * np.arange(first, first + size, dtype=np.int64) - tile
    before = u // (2 * tile)
    return np.clip(before, 0, tiles - 1), np.clip(before + 1, 0, tiles - 1), u - before * 2 * tile


def tile_maps(counts: np.ndarray, area: int, clip_limit: int = 40) -> np.ndarray:
    """What each tile maps the 256 grey values to, from its histogram: (tiles, 256) -> (tiles, 256).

    Histograms are clipped at max(1, clip_limit * area div 256); the excess is
    spread evenly (excess div 256 to every bin) and the remainder one each to
    bins 0, s, 2s, ... with s = max(1, 256 div remainder). A value maps to its
    cumulative share of 255, halves rounded up.
    """
    limit = max(1, clip_limit * area // 256)
    excess = np.maximum(counts - limit, 0).sum(axis=1)
    counts = np.minimum(counts, limit) + (excess // 256)[:, None]
    for t, left in enumerate(excess % 256):
        if left:
            counts[t, np.arange(left) * max(1, 256 // left)] += 1
    return (510 * np.cumsum(counts, axis=1) + area) // (2 * area)


def blend_maps(grey: np.ndarray, maps: np.ndarray, tile: tuple[int, int], at: tuple[int, int] = (0, 0)) -> np.ndarray:
    """Map each pixel by the bilinear mean of its four nearest tiles' ``maps`` (rows, columns, 256), halves rounded up.

    ``grey`` may be a piece of the whole plane; ``at`` is the row and column where it begins.
    """
    th, tw = tile
    top, bottom, fy = _tile_weights(at[0], grey.shape[0], th, maps.shape[0])
    left, right, fx = _tile_weights(at[1], grey.shape[1], tw, maps.shape[1])
    top, bottom, fy = top[:, None], bottom[:, None], fy[:, None]
    upper = (2 * tw - fx) * maps[top, left, grey] + fx * maps[top, right, grey]
    lower = (2 * tw - fx) * maps[bottom, left, grey] + fx * maps[bottom, right, grey]
    whole = 4 * th * tw
    return ((2 * ((2 * th - fy) * upper + fy * lower) + whole) // (2 * whole)).astype(np.uint8)


def clahe(grey: np.ndarray, clip_limit: int = 40, grid: tuple[int, int] = (8, 8)) -> np.ndarray:
    """Contrast-limited adaptive histogram equalisation of a grey plane, in whole numbers throughout.

    The plane is mirrored at the right and bottom to a multiple of the grid;
    see ``tile_maps`` and ``blend_maps`` for the two steps.
    """
    h, w = grey.shape
    gy, gx = grid
    th, tw = -(-h // gy), -(-w // gx)
    padded = np.pad(grey, ((0, th * gy - h), (0, tw * gx - w)), mode="reflect")
    tiles = padded.reshape(gy, th, gx, tw).transpose(0, 2, 1, 3).reshape(gy * gx, th * tw)
    idx = (np.arange(gy * gx)[:, None] * 256 + tiles).ravel()
    counts = np.bincount(idx, minlength=gy * gx * 256).reshape(gy * gx, 256)
    return blend_maps(grey, tile_maps(counts, th * tw, clip_limit).reshape(gy, gx, 256), (th, tw))


def fit_within(img: np.ndarray, longest: int) -> np.ndarray:
    """Scale an image so that its longer side has ``longest`` pixels; its shape stays."""
    h, w = img.shape[:2]
    m = max(h, w)
    return resize_nearest(img, max(1, (2 * longest * h + m) // (2 * m)), max(1, (2 * longest * w + m) // (2 * m)))


def affine_warp(img: np.ndarray, angle_deg: float, shift_y: float, shift_x: float,
                zoom_y: float, zoom_x: float) -> np.ndarray:
    """Zoom, shift (in pixels) and turn an (h, w, c) image about its centre.

    Each output pixel takes the source pixel nearest to its place (halves round
    up); places outside the image take the nearest edge value.
    """
    h, w = img.shape[:2]
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    p = (zoom_y * (np.arange(h) - cy) + shift_y)[:, None]
    q = (zoom_x * (np.arange(w) - cx) + shift_x)[None, :]
    cos, sin = math.cos(math.radians(angle_deg)), math.sin(math.radians(angle_deg))
    rows = np.floor(cy + p * cos - q * sin + 0.5).astype(np.int64)
    cols = np.floor(cx + p * sin + q * cos + 0.5).astype(np.int64)
    return img[np.clip(rows, 0, h - 1), np.clip(cols, 0, w - 1)]


def conv_weights(seed: int = 0, filters: int = 32, channels: int = 1):
    """Seeded He-normal weights for two 3x3 convolutions of ``filters`` filters, with zero biases."""
    rng = np.random.default_rng(seed)
    w1 = rng.normal(0.0, math.sqrt(2.0 / (9 * channels)), (3, 3, channels, filters)).astype(np.float32)
    w2 = rng.normal(0.0, math.sqrt(2.0 / (9 * filters)), (3, 3, filters, filters)).astype(np.float32)
    return w1, np.zeros(filters, np.float32), w2, np.zeros(filters, np.float32)


def _conv3x3_relu(x: np.ndarray, w: np.ndarray, b: np.ndarray, strip: int = 8) -> np.ndarray:
    """Works on ``strip`` rows at a time, whose neighbourhoods fit in a processor's cache."""
    h, wd, c = x.shape
    oh, ow = h - 2, wd - 2
    taps = w.reshape(9 * c, -1)
    out = np.empty((oh, ow, taps.shape[1]), np.float32)
    cols = np.empty((strip, ow, 9 * c), np.float32)
    for y in range(0, oh, strip):
        n = min(strip, oh - y)
        for k in range(9):
            dy, dx = divmod(k, 3)
            cols[:n, :, k * c:(k + 1) * c] = x[y + dy:y + dy + n, dx:dx + ow]
        out[y:y + n] = (cols[:n].reshape(n * ow, 9 * c) @ taps).reshape(n, ow, -1)
    out += b
    return np.maximum(out, 0.0, out=out)


def conv_front(x: np.ndarray, weights) -> np.ndarray:
    """Two unpadded 3x3 convolutions with ReLU, then 2x2 max-pooling, flattened (h, w, c order)."""
    w1, b1, w2, b2 = weights
    y = _conv3x3_relu(x.astype(np.float32), w1, b1)
    y = _conv3x3_relu(y, w2, b2)
    ph, pw = y.shape[0] // 2, y.shape[1] // 2
    y = y[: 2 * ph, : 2 * pw]
    y = np.maximum(y[::2], y[1::2])
    return np.maximum(y[:, ::2], y[:, 1::2]).ravel()
