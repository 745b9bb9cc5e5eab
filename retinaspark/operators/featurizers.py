"""Frozen pretrained image networks applied on the executors.

The user supplies the network as an ONNX file on any storage that the executors
reach. Each Python worker loads it once (``predict_batch_udf`` caches the
predict function) and runs whole Arrow batches through it. ``NetworkFeatures``
puts the network into a pipeline and is saved together with its file.
"""

from typing import Optional, Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ..functions import pixels as P
from ..session import ship_package
from ..sources.filesystem import read_file, write_file
from .images import IMAGE_FIELDS, _float_lists, _rows


def model_input_shape(model_path: str) -> list:
    """Input tensor shape declared by an ONNX model (symbolic sizes as None)."""
    import onnxruntime as ort

    s = ort.InferenceSession(read_file(model_path), providers=["CPUExecutionProvider"])
    return [d if isinstance(d, int) else None for d in s.get_inputs()[0].shape]


def network_tensor(image: Column, channels: int, height: int, width: int) -> Column:
    """Image as a flat channels x height x width float tensor: RGB order, scaled to [-1, 1]."""
    def run(img: pa.Array) -> pa.Array:
        out = []
        for ok, a in _rows(img):
            if not ok:
                out.append(None)
                continue
            r = P.resize_nearest(a, height, width)
            rgb = P.to_colour(r)[..., ::-1] if channels == 3 else P.to_grey(r)[..., None]
            x = rgb.astype(np.float32) / np.float32(127.5) - np.float32(1.0)
            out.append(np.ascontiguousarray(x.transpose(2, 0, 1)).ravel())
        return _float_lists(out)

    ship_package()
    udf = F.arrow_udf(run, "array<float>")
    return udf(F.struct(*[image.getField(f).alias(f) for f in IMAGE_FIELDS]))


def deep_features(image: Column, model_path: str, shape: Optional[Sequence[int]] = None,
                  batch_size: int = 32) -> Column:
    """Embed each image with the ONNX network at ``model_path``; its flattened output as array<float>.

    ``shape`` is the (channels, height, width) the network takes; by default
    it is read from the model. A model with a batch dimension gets whole
    batches; one without gets one image at a time.
    """
    declared = model_input_shape(model_path)
    batched = len(declared) == 4
    c, h, w = shape or (declared[1:] if batched else declared)

    def make_predict_fn():
        import onnxruntime as ort

        sess = ort.InferenceSession(read_file(model_path), providers=["CPUExecutionProvider"])
        name = sess.get_inputs()[0].name

        def predict(x: np.ndarray) -> np.ndarray:
            x = x.reshape(-1, c, h, w).astype(np.float32)
            if batched:
                y = sess.run(None, {name: x})[0]
            else:
                y = np.stack([sess.run(None, {name: xi})[0] for xi in x])
            return y.reshape(len(x), -1).astype(np.float32)

        return predict

    udf = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size,
                            input_tensor_shapes=[[c * h * w]])
    return udf(network_tensor(image, c, h, w))


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        write_file(f"{path}/network.onnx", read_file(self.instance.getOrDefault("network")))


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> "NetworkFeatures":
        return super().load(path)._set(network=f"{path}/network.onnx")


class NetworkFeatures(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Pipeline stage: image struct -> output vector of a frozen ONNX network.

    Saving the stage, alone or in a pipeline, stores a copy of the network
    with it, so a loaded pipeline takes images and needs no other file.
    """

    network = Param(Params._dummy(), "network", "path of the ONNX file", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, network: str | None = None, inputCol: str = "image", outputCol: str = "vec"):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="vec")
        self._set(**self._input_kwargs)

    def write(self) -> _NetworkWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> _NetworkReader:
        return _NetworkReader(cls)

    def _transform(self, df):
        features = deep_features(F.col(self.getInputCol()), self.getOrDefault(self.network))
        return df.withColumn(self.getOutputCol(), array_to_vector(features)).drop(self.getInputCol())
