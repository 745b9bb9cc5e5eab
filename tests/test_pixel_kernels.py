"""Worked cases for the per-image kernels (no Spark needed)."""

import tracemalloc

import numpy as np

from retinaspark.functions import pixels as P


def test_resize_nearest_rows():
    row = np.array([10, 20, 30, 40], np.uint8).reshape(1, 4, 1)
    assert P.resize_nearest(row, 1, 2).ravel().tolist() == [20, 40]
    row = np.array([10, 20], np.uint8).reshape(1, 2, 1)
    assert P.resize_nearest(row, 1, 4).ravel().tolist() == [10, 10, 20, 20]


def test_grey_luma_on_bgr_bytes():
    rgb = [(255, 0, 0), (0, 255, 0), (0, 0, 255), (10, 20, 30)]
    bgr = np.array([[r[::-1] for r in rgb]], np.uint8)
    assert P.to_grey(bgr).ravel().tolist() == [76, 150, 29, 18]


def test_grey_ignores_alpha_and_keeps_single_channel():
    bgra = np.array([[[30, 20, 10, 255]]], np.uint8)
    assert P.to_grey(bgra).ravel().tolist() == [18]
    g = np.array([[[7]]], np.uint8)
    assert P.to_grey(g).ravel().tolist() == [7]


def test_sharpen_centre_and_border():
    for centre, expected in ((120, 140), (200, 255), (0, 0)):
        g = np.full((3, 3), 100, np.uint8)
        g[1, 1] = centre
        out = P.sharpen(g)
        assert out[1, 1] == expected
        border = np.ones((3, 3), bool)
        border[1, 1] = False
        assert (out[border] == 100).all()


def test_sharpen_follows_its_definition_in_every_row():
    img = np.random.default_rng(3).integers(0, 256, (150, 6, 3), np.uint8)
    out = P.sharpen(img)
    for y, x, c in np.ndindex(148, 4, 3):
        around = img[y:y + 3, x:x + 3, c].astype(int)
        centre = around[1, 1]
        value = (32 * centre - 2 * (around.sum() - centre) + 8) // 16
        assert out[y + 1, x + 1, c] == min(max(value, 0), 255)


def test_sharpening_a_photograph_takes_little_more_memory_than_its_result():
    photo = np.full((2000, 1500, 3), 90, np.uint8)
    tracemalloc.start()
    P.sharpen(photo)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * photo.nbytes


def test_clahe_flat_plane():
    g = np.full((200, 200), 100, np.uint8)
    assert (P.clahe(g) == 125).all()


def test_colour_repeats_grey_and_drops_alpha():
    g = np.array([[5, 6]], np.uint8)
    assert P.to_colour(g).tolist() == [[[5, 5, 5], [6, 6, 6]]]
    bgra = np.array([[[1, 2, 3, 4]]], np.uint8)
    assert P.to_colour(bgra).tolist() == [[[1, 2, 3]]]


def test_zero_augmentation_is_identity():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, (9, 7, 3), dtype=np.uint8)
    assert (P.affine_warp(img, 0.0, 0.0, 0.0, 1.0, 1.0) == img).all()


def test_conv_front_shape_and_relu():
    w = P.conv_weights(0, 32, 1)
    x = np.random.default_rng(1).random((12, 12, 1), np.float32)
    out = P.conv_front(x, w)
    assert out.shape == (4 * 4 * 32,)
    assert (out >= 0).all()
