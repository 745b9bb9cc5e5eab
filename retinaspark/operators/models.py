"""Learners, saveable feature stages and naive Bayes kept as sufficient statistics.

Models are MLlib pipelines: a feature stage (stored vectors or pixels) and a
learner, fitted and saved as one unit so training and scoring cannot drift.
Naive Bayes is also offered as class counts plus feature sums, which add up
across batches, so a model can absorb new data without revisiting the old.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import NUM_CLASSES
from .images import pixel_vector, recipe

# ---------------------------------------------------------------- feature stages


class StoredVectors(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: stored array<float> column -> MLlib dense vector (native, no Python per row)."""

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "vec"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="vec")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


def stored_vectors(input_col: str = "features", output_col: str = "vec") -> StoredVectors:
    """Pipeline stage turning a stored array<float> column into an MLlib vector."""
    return StoredVectors(inputCol=input_col, outputCol=output_col)


class GreyPixels(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: image struct -> vector of grey values resized to size x size and scaled to [0, 1]."""

    size = Param(Params._dummy(), "size", "output side in pixels", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "image", outputCol: str = "vec", size: int = 16):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="vec", size=16)
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol: str = "image", outputCol: str = "vec", size: int = 16):
        return self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        # The pixels are not needed once reduced; dropping them keeps later
        # stages (and any cache a learner takes) free of image bytes.
        arr = pixel_vector(F.col(self.getInputCol()), self.getOrDefault(self.size))
        return df.withColumn(self.getOutputCol(), array_to_vector(arr)).drop(self.getInputCol())


class ImageRecipe(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: resize an image struct to size x size and run named steps in one Python pass.

    Steps are any of 'grey', 'sharpen', 'clahe', 'colour', in order; the
    output is an image struct (height, width, nChannels, mode, data).
    """

    size = Param(Params._dummy(), "size", "output side in pixels", typeConverter=TypeConverters.toInt)
    steps = Param(Params._dummy(), "steps", "steps after resizing", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "image", outputCol: str = "image", size: int = 200, steps=None):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="image", size=200, steps=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = recipe(F.col(self.getInputCol()), self.getOrDefault(self.size), tuple(self.getOrDefault(self.steps)))
        return df.withColumn(self.getOutputCol(), out)


# ---------------------------------------------------------------- learners

def logistic(max_iter: int = 50, reg: float = 0.05, l1_ratio: float = 0.3, features: str = "vec"):
    """Binary elastic-net logistic regression."""
    return LogisticRegression(featuresCol=features, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio)


def multinomial_logistic(max_iter: int = 50, reg: float = 0.05, l1_ratio: float = 0.3, features: str = "vec"):
    """One multinomial model over all classes."""
    return LogisticRegression(featuresCol=features, maxIter=max_iter, regParam=reg,
                              elasticNetParam=l1_ratio, family="multinomial")


class IndexToClass(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage mapping a dense class index in ``prediction`` back to its class id."""

    classes = Param(Params._dummy(), "classes", "class id per index", typeConverter=TypeConverters.toListInt)
    column = Param(Params._dummy(), "column", "prediction column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, classes=None, column: str = "prediction"):
        super().__init__()
        self._setDefault(column="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        ids = F.array(*[F.lit(float(c)) for c in self.getOrDefault(self.classes)])
        col = self.getOrDefault(self.column)
        return df.withColumn(col, F.element_at(ids, F.col(col).cast("int") + 1))


class ConstantClass(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the only class seen in training."""

    value = Param(Params._dummy(), "value", "the class", typeConverter=TypeConverters.toFloat)
    column = Param(Params._dummy(), "column", "prediction column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, value: float = 0.0, column: str = "prediction"):
        super().__init__()
        self._setDefault(column="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.column), F.lit(self.getOrDefault(self.value)))


class PresentClassesOneVsRest(Estimator):
    """One-vs-rest over the classes present in the training rows.

    MLlib's one-vs-rest fits max(label) + 1 binary models, so a class missing
    from the training rows yields a model trained on negatives only, which
    some learners cannot score. Here present classes are re-indexed densely,
    one binary model is fitted per present class (the highest raw score wins)
    and the winning index is mapped back to its class id. The distinct labels
    are the only rows brought to the driver.
    """

    def __init__(self, classifier, featuresCol: str = "vec", labelCol: str = "label",
                 parallelism: int = 5):
        super().__init__()
        self.classifier, self.featuresCol, self.labelCol = classifier, featuresCol, labelCol
        self.parallelism = parallelism

    def _fit(self, df: DataFrame):
        present = [int(r[0]) for r in df.select(self.labelCol).distinct().orderBy(self.labelCol).collect()]
        if len(present) == 1:
            return PipelineModel(stages=[ConstantClass(value=float(present[0]))])
        idx = (F.array_position(F.array(*[F.lit(c) for c in present]), F.col(self.labelCol).cast("int"))
               - 1).cast("double")
        data = df.select(self.featuresCol, idx.alias("_class_index"))
        ovr = OneVsRest(classifier=self.classifier, featuresCol=self.featuresCol,
                        labelCol="_class_index", parallelism=self.parallelism)
        return PipelineModel(stages=[ovr.fit(data), IndexToClass(classes=present)])


def one_vs_rest(classifier, features: str = "vec", parallelism: int = 5) -> PresentClassesOneVsRest:
    """One binary model per class present in training; the highest raw score wins."""
    return PresentClassesOneVsRest(classifier, featuresCol=features, parallelism=parallelism)


def learner(name: str, seed: int = 1, features: str = "vec"):
    """The learners compared side by side, by name."""
    if name == "ovr_logreg":
        return one_vs_rest(logistic(features=features), features)
    if name == "multinomial_logreg":
        return multinomial_logistic(features=features)
    if name == "ovr_naive_bayes":
        return one_vs_rest(NaiveBayes(featuresCol=features, smoothing=1.0, modelType="multinomial"), features)
    if name == "ovr_tree":
        return one_vs_rest(DecisionTreeClassifier(featuresCol=features, seed=seed), features)
    if name == "ovr_forest":
        return one_vs_rest(RandomForestClassifier(featuresCol=features, numTrees=10, seed=seed), features)
    if name == "ovr_boosted":
        return one_vs_rest(GBTClassifier(featuresCol=features, maxIter=10, seed=seed), features)
    if name == "ovr_linear_svm":
        return one_vs_rest(LinearSVC(featuresCol=features, maxIter=50, regParam=0.05), features)
    if name == "tree_regressor":
        return DecisionTreeRegressor(featuresCol=features, maxDepth=5, seed=seed)
    raise ValueError(f"unknown learner {name!r}")


LEARNERS = ("ovr_logreg", "multinomial_logreg", "ovr_naive_bayes", "ovr_tree", "ovr_forest",
            "ovr_boosted", "ovr_linear_svm")


def fit_pipeline(df: DataFrame, featurizer, classifier) -> PipelineModel:
    """Fit a feature stage and a learner as one saveable unit."""
    return Pipeline(stages=[featurizer, classifier]).fit(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, replacing what is there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Restore a fitted pipeline saved with ``save_model``."""
    return PipelineModel.load(path)


def mlp(layers=(256, 128, 5), max_iter: int = 30, seed: int = 1, features: str = "vec"):
    """Perceptron with sigmoid hidden layers and a softmax output."""
    return MultilayerPerceptronClassifier(featuresCol=features, layers=list(layers), maxIter=max_iter, seed=seed)


# ---------------------------------------------------------------- naive Bayes state

def nb_state(df: DataFrame, label: str = "label", features: str = "features",
             classes: int = NUM_CLASSES) -> DataFrame:
    """Sufficient statistics per class: label, n, feature_sums (array<double>).

    Every class 0..classes-1 gets a row, n 0 when it has no rows. Sums are
    combined map-side by ``Summarizer``.
    """
    spark = df.sparkSession
    sums = (df.select(F.col(label).cast("int").alias("label"), array_to_vector(F.col(features)).alias("v"))
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("v")).alias("s"))
            .select("label", "n", vector_to_array("s").alias("feature_sums")))
    grid = spark.createDataFrame([(c,) for c in range(classes)], "label int")
    return grid.join(sums, "label", "left").select(
        "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "feature_sums")


def nb_add(state: DataFrame, more: DataFrame) -> DataFrame:
    """Add two states: counts and feature sums add per class."""
    both = state.unionByName(more)
    width = F.max(F.size("feature_sums"))
    return (both.groupBy("label")
            .agg(F.sum("n").alias("n"), F.collect_list("feature_sums").alias("parts"), width.alias("w"))
            .select("label", F.col("n").cast("bigint").alias("n"),
                    F.when(F.size(F.filter("parts", lambda p: p.isNotNull())) == 0, F.lit(None))
                    .otherwise(F.aggregate(
                        F.filter("parts", lambda p: p.isNotNull()),
                        F.array_repeat(F.lit(0.0), F.col("w")),
                        lambda acc, p: F.zip_with(acc, p, lambda a, b: a + b))).alias("feature_sums")))


def nb_params(state: DataFrame, width: int, smoothing: float = 1.0) -> DataFrame:
    """One-vs-rest multinomial naive Bayes parameters of the positive side per class.

    log_prior_c = ln((n_c + s) / (N + 2 s)) with N all rows;
    log_likelihood_cj = ln((S_cj + s) / (sum_j S_cj + D s)) with D = ``width``.
    A class without rows has uniform likelihoods.
    """
    total = F.sum("n").over(Window.partitionBy())
    sums = F.coalesce(F.col("feature_sums"), F.array_repeat(F.lit(0.0), width))
    out = state.select("label", "n", sums.alias("feature_sums"), total.alias("_N"))
    s = float(smoothing)
    denom = F.aggregate("feature_sums", F.lit(0.0), lambda a, x: a + x) + F.lit(width * s)
    return out.select(
        "label", "n", "feature_sums",
        F.log((F.col("n") + s) / (F.col("_N") + 2 * s)).alias("log_prior"),
        F.transform("feature_sums", lambda x: F.log((x + s) / denom)).alias("log_likelihood"))


def nb_score_columns(params_rows, features: str = "features") -> tuple[Column, Column]:
    """(raw_scores, prediction) columns for collected parameter rows.

    raw_c = log_prior_c + sum_j x_j * log_likelihood_cj; prediction is the
    class with the largest raw score, ties to the smallest. The parameters are
    classes x features numbers, so they travel inside the expression.
    """
    rows = sorted(params_rows, key=lambda r: r["label"])
    raws = []
    for r in rows:
        lik = F.array(*[F.lit(float(v)) for v in r["log_likelihood"]])
        dot = F.aggregate(F.zip_with(F.col(features), lik, lambda x, l: x.cast("double") * l),
                          F.lit(0.0), lambda a, v: a + v)
        raws.append(F.lit(float(r["log_prior"])) + dot)
    raw = F.array(*raws)
    pred = (F.array_position(raw, F.array_max(raw)) - 1).cast("double")
    return raw, pred


def save_nb(params: DataFrame, path: str) -> None:
    """Store naive Bayes parameters as a table."""
    params.write.mode("overwrite").parquet(path)


def load_nb(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
