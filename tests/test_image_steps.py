"""Image steps against plain definitions worked out value by value; all pixels are made up for the tests."""

import math
import os
from fractions import Fraction

import numpy as np
import pytest

from retinaspark.functions import pixels as P
from retinaspark.operators import images as I
from retinaspark.operators import models as M
from retinaspark.operators.featurizers import NetworkFeatures
from retinaspark.plans import network

from helpers import IMAGE_SCHEMA, image_row


def _half_up(x: Fraction) -> int:
    return math.floor(x + Fraction(1, 2))


def _equalised(plane, limit=40, tiles=8):
    """Adaptive equalisation with exact fractions, one pixel at a time."""
    h, w = len(plane), len(plane[0])
    th, tw = -(-h // tiles), -(-w // tiles)
    mirrored = np.pad(np.array(plane), ((0, th * tiles - h), (0, tw * tiles - w)), mode="reflect")
    maps = {}
    for ty in range(tiles):
        for tx in range(tiles):
            counts = [0] * 256
            for v in mirrored[ty * th:(ty + 1) * th, tx * tw:(tx + 1) * tw].ravel():
                counts[v] += 1
            most = max(1, limit * th * tw // 256)
            cut = sum(max(0, c - most) for c in counts)
            counts = [min(c, most) + cut // 256 for c in counts]
            for k in range(cut % 256):
                counts[k * max(1, 256 // (cut % 256))] += 1
            maps[ty, tx] = [_half_up(Fraction(255 * sum(counts[:v + 1]), th * tw)) for v in range(256)]
    out = [[0] * w for _ in range(h)]
    for y in range(h):
        for x in range(w):
            u, v = Fraction(y, th) - Fraction(1, 2), Fraction(x, tw) - Fraction(1, 2)
            total = Fraction(0)
            for ty, wy in ((math.floor(u), 1 - u + math.floor(u)), (math.floor(u) + 1, u - math.floor(u))):
                for tx, wx in ((math.floor(v), 1 - v + math.floor(v)), (math.floor(v) + 1, v - math.floor(v))):
                    total += wy * wx * maps[min(max(ty, 0), 7), min(max(tx, 0), 7)][plane[y][x]]
            out[y][x] = _half_up(total)
    return out


@pytest.mark.parametrize("h,w", [(16, 16), (19, 30), (40, 24)])
def test_equalising_a_gradient(h, w):
    plane = [[(7 * y + 3 * x) % 256 for x in range(w)] for y in range(h)]
    assert P.clahe(np.array(plane, np.uint8)).tolist() == _equalised(plane)


def test_convolution_by_hand():
    x = np.arange(36, dtype=np.float32).reshape(6, 6, 1)
    centre = np.zeros((3, 3, 1, 1), np.float32)
    centre[1, 1] = 1.0
    left = np.zeros((3, 3, 1, 1), np.float32)
    left[1, 0] = 2.0
    none = np.zeros(1, np.float32)
    # the centre tap keeps rows 1-4 and columns 1-4; twice the left neighbour of the inner 2 x 2, at most 2 * 20 - 5
    assert P.conv_front(x, (centre, none, left, np.array([-5], np.float32))).tolist() == [2 * 20 - 5]


def test_resizing_to_another_shape(spark):
    data = bytes(range(15))
    df = spark.createDataFrame([("p", ("p", 3, 5, 1, 0, data))], IMAGE_SCHEMA)
    out = I.resize(df, width=2, height=3).first().image
    assert (out.height, out.width, list(out.data)) == (3, 2, [1, 3, 6, 8, 11, 13])
    assert list(I.to_colour(df).first().image.data) == [v for v in data for _ in range(3)]
    assert (I.sharpen(df).first().image.height, I.clahe(df).first().image.width) == (3, 5)


def test_fitting_keeps_the_shape():
    assert P.fit_within(np.zeros((32, 48, 3), np.uint8), 200).shape == (133, 200, 3)
    assert P.fit_within(np.zeros((500, 1, 3), np.uint8), 200).shape == (200, 1, 3)


def test_quarter_turn_and_shift():
    img = np.arange(9, dtype=np.uint8).reshape(3, 3)
    assert P.affine_warp(img, 90, 0, 0, 1, 1).tolist() == [[6, 3, 0], [7, 4, 1], [8, 5, 2]]
    assert P.affine_warp(img, 0, 1, 0, 1, 1).tolist() == [[3, 4, 5], [6, 7, 8], [6, 7, 8]]


def test_wrong_byte_count_is_no_image(spark):
    df = spark.createDataFrame([("p", ("p", 2, 2, 1, 0, bytes(5)))], IMAGE_SCHEMA)
    assert I.to_grey(df).first().image is None


def test_network_stage_travels_with_the_saved_pipeline(spark, scratch):
    import onnxruntime

    source = os.path.join(os.path.dirname(onnxruntime.__file__), "datasets", "sigmoid.onnx")  # 3 x 4 x 5 in and out
    copy = f"{scratch}/network.onnx"
    with open(source, "rb") as f, open(copy, "wb") as g:
        g.write(f.read())
    rows = [image_row(f"file:/x/{k}.png", 4, 5, 3, 40 * k) + (k % 2,) for k in range(6)]
    df = spark.createDataFrame(rows, IMAGE_SCHEMA + ", label int")
    unit = M.fit_pipeline(df, NetworkFeatures(network=copy), M.logistic())
    M.save_model(unit, f"{scratch}/unit")
    os.rename(copy, f"{copy}.away")
    got = {r.path: r.vec for r in M.load_model(f"{scratch}/unit").transform(df).collect()}
    for k in range(6):
        expected = 1 / (1 + math.exp(-(40 * k / 127.5 - 1)))
        assert np.allclose(got[f"file:/x/{k}.png"].toArray(), np.full(60, expected), atol=1e-5)


def test_jobs_ask_for_a_network(spark):
    with pytest.raises(ValueError, match="ONNX"):
        network.deep_features(spark, "anywhere")
