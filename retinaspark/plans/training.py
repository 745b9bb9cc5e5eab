"""Training, saving, loading and scoring jobs, and their metrics.

Feature rows come from the stored feature table (vectors, no pixels) or from
pixels reduced to small grey vectors on the executors that read them; label
joins happen on keys after that reduction, so raw pixels are never shuffled.
Splits use seeded hashes of the image id and are the same on every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..operators import models as M
from ..operators.batch_training import class_probabilities, fit_in_batches
from ..operators.images import pixel_vector, recipe, small_batches
from ..operators.labelling import labelled_pixels
from ..operators.metrics import accuracy_table, classification_metrics, row_cross_entropy
from ..operators.sampling import holdout_split
from ..session import input_state, job_dir, path_exists, read_table
from ..sources.features import FEATURE_WIDTH
from ..sources.images import class_folder_images
from .features import FEATURE_INPUT, feature_table, joined_feature_rows
from .sql_common import IMAGES_CTE, LABELLED_CTE, LINES_CTE, seeded_hash_sql, with_ctes

TRAIN_SHARE = 0.6


def _models_dir(spark, data_dir, job):
    """Where ``job`` alone saves its models."""
    return job_dir(spark, f"{job}/models", data_dir)


def _naive_bayes_path(spark, data_dir):
    """The fitted naive Bayes of the current input; another input has another model."""
    return f"{_models_dir(spark, data_dir, 'fit_naive_bayes')}/{input_state(spark, data_dir, *FEATURE_INPUT)}"


def _train_test(df: DataFrame, seed: int = 0) -> DataFrame:
    return df.withColumn("split", F.when(seeded_hash(seed, F.col("image_id")) < TRAIN_SHARE, "train")
                         .otherwise("test"))


# ---------------------------------------------------------------- naive Bayes as statistics

def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest multinomial naive Bayes on the training rows; parameters per class, saved."""
    rows = _train_test(feature_table(spark, data_dir)).where(F.col("split") == "train")
    params = M.nb_params(M.nb_state(rows), FEATURE_WIDTH)
    path = _naive_bayes_path(spark, data_dir)
    M.save_nb(params, path)
    return M.load_nb(spark, path).select("label", "n", "log_prior", "log_likelihood")


FIT_NAIVE_BAYES_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + f"""
, lat AS (SELECT image_id, arg_max_null(features, computed_at) AS features FROM image_features
          WHERE featurizer = 'pooled_cnn_v1' GROUP BY image_id),
ok AS (SELECT * FROM lat WHERE features IS NOT NULL AND len(features) = 32
         AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL))),
tr AS (SELECT l.label, ok.features FROM labelled l JOIN ok ON l.image_id = ok.image_id
       WHERE {seeded_hash_sql("0", "l.image_id")} < 0.6),
cls AS (SELECT range::INTEGER AS label FROM range(5)),
cnt AS (SELECT cls.label, COUNT(tr.label) AS n FROM cls LEFT JOIN tr ON cls.label = tr.label GROUP BY cls.label),
pos AS (SELECT cls.label, j.pos, COALESCE(SUM(tr.features[j.pos]), 0) AS s
        FROM cls CROSS JOIN (SELECT range::INTEGER AS pos FROM range(1, 33)) j
        LEFT JOIN tr ON tr.label = cls.label GROUP BY cls.label, j.pos),
tot AS (SELECT label, SUM(s) AS t FROM pos GROUP BY label),
lik AS (SELECT pos.label, list(LN((pos.s + 1) / (tot.t + 32)) ORDER BY pos.pos) AS log_likelihood
        FROM pos JOIN tot ON pos.label = tot.label GROUP BY pos.label)
SELECT cnt.label, cnt.n, LN((cnt.n + 1) / ((SELECT SUM(n) FROM cnt) + 2)) AS log_prior, lik.log_likelihood
FROM cnt JOIN lik ON cnt.label = lik.label
"""


def _nb_model(spark, data_dir):
    path = _naive_bayes_path(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fit_naive_bayes(spark, data_dir)
    return M.load_nb(spark, path)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out feature rows with the saved naive Bayes: raw score per class and prediction."""
    params = _nb_model(spark, data_dir).collect()
    raw, pred = M.nb_score_columns(params)
    rows = _train_test(feature_table(spark, data_dir)).where(F.col("split") == "test")
    return rows.select("path", "image_id", "label", raw.alias("raw_scores"), pred.alias("prediction"))


def update_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes kept as class counts and sums: batch 1 is saved and read back, then batch 2 is added."""
    rows = feature_table(spark, data_dir).withColumn("_h", seeded_hash(1, F.col("image_id")))
    first = M.nb_state(rows.where(F.col("_h") < 0.5))
    path = f"{job_dir(spark, 'update_naive_bayes', data_dir)}/state_after_batch_1"
    first.write.mode("overwrite").parquet(path)
    state = M.nb_add(spark.read.parquet(path), M.nb_state(rows.where(F.col("_h") >= 0.5)))
    return M.nb_params(state, FEATURE_WIDTH).select("label", "n", "feature_sums", "log_prior", "log_likelihood")


# ---------------------------------------------------------------- MLlib pipelines on stored vectors

def train_ovr_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest logistic regression on stored vectors of manifest-labelled images; save; training accuracy."""
    base = job_dir(spark, "ovr_from_manifest", data_dir)
    joined_feature_rows(spark, data_dir).write.mode("overwrite").parquet(f"{base}/rows")
    rows = _train_test(spark.read.parquet(f"{base}/rows"))
    train = rows.where(F.col("split") == "train")
    model = M.fit_pipeline(train, M.stored_vectors(), M.learner("ovr_logreg"))
    M.save_model(model, f"{_models_dir(spark, data_dir, 'train_ovr_from_manifest')}/ovr_logreg")
    scored = model.transform(train)
    return accuracy_table(scored.withColumn("model", F.lit("ovr_logreg")), ["model", "split"])


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved one-vs-rest logistic model and score the held-out rows as the tables now hold them; never refits."""
    path = f"{_models_dir(spark, data_dir, 'train_ovr_from_manifest')}/ovr_logreg"
    if not path_exists(spark, f"{path}/metadata"):
        train_ovr_from_manifest(spark, data_dir)
    model = M.load_model(path)
    rows = _train_test(joined_feature_rows(spark, data_dir)).where(F.col("split") == "test")
    return model.transform(rows).select(F.lit("ovr_logreg").alias("model"), "split", "path", "seq",
                                        "image_id", "label", "prediction")


def cross_validated_accuracy(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated accuracy of one-vs-rest logistic regression, with mean and spread."""
    rows = feature_table(spark, data_dir).withColumn(
        "fold", F.floor(seeded_hash(3, F.col("image_id")) * folds).cast("int"))

    def run(k: int) -> DataFrame:
        model = M.fit_pipeline(rows.where(F.col("fold") != k), M.stored_vectors(), M.learner("ovr_logreg"))
        return accuracy_table(model.transform(rows.where(F.col("fold") == k)), ["fold"])

    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(run, range(folds)))
    per_fold = parts[0]
    for p in parts[1:]:
        per_fold = per_fold.unionByName(p)
    per_fold = per_fold.select("fold", F.col("n").cast("bigint").alias("n"), "accuracy").checkpoint(eager=True)
    every = Window.partitionBy()  # over the five fold rows
    return per_fold.select("fold", "n", "accuracy", F.avg("accuracy").over(every).alias("mean_accuracy"),
                           F.stddev_pop("accuracy").over(every).alias("std_accuracy"))


def compare_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven learners fitted on the same training rows; training and test metrics for each; each saved."""
    rows = _train_test(feature_table(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    models_dir = _models_dir(spark, data_dir, "compare_learners")

    def run(name: str) -> DataFrame:
        model = M.fit_pipeline(train, M.stored_vectors(), M.learner(name))
        M.save_model(model, f"{models_dir}/{name}")
        return model.transform(rows).select(F.lit(name).alias("model"), "split", "label", "prediction")

    # each fit is a sequence of small jobs; running the learners side by side
    # keeps the cluster busy between one learner's iterations
    with ThreadPoolExecutor(max_workers=len(M.LEARNERS)) as pool:
        preds = list(pool.map(run, M.LEARNERS))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    return classification_metrics(allp, ["model", "split"])


def fit_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 regression tree on the grade; RMSE and accuracy of rounded, clamped predictions per split."""
    rows = _train_test(feature_table(spark, data_dir)).withColumn("label_d", F.col("label").cast("double"))
    reg = M.learner("tree_regressor").setLabelCol("label_d")
    model = M.fit_pipeline(rows.where(F.col("split") == "train"), M.stored_vectors(), reg)
    path = f"{_models_dir(spark, data_dir, 'fit_tree_regressor')}/tree_regressor"
    M.save_model(model, path)
    train_pred = model.transform(rows.where(F.col("split") == "train"))
    test_pred = M.load_model(path).transform(rows.where(F.col("split") == "test"))
    pred = train_pred.unionByName(test_pred)
    cls = F.least(F.greatest(F.round("prediction"), F.lit(0.0)), F.lit(4.0))
    d = F.col("prediction") - F.col("label_d")
    return pred.groupBy(F.lit("tree_regressor").alias("model"), "split").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg((cls == F.col("label_d")).cast("double")).alias("accuracy"))


# ---------------------------------------------------------------- pixel learners

def _five_class_folder_images(spark, data_dir, table: str = "fundus_images") -> DataFrame:
    fl = read_table(spark, data_dir, "folder_labels").where(
        ~F.col("folder").endswith("negative") & ~F.col("folder").endswith("positive"))
    return class_folder_images(read_table(spark, data_dir, table), fl, keep_pixels=True)


def folder_model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{_models_dir(spark, data_dir, 'folder_classifier_train_test')}/folder_naive_bayes"


def folder_classifier_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest naive Bayes on 16x16 grey pixels of five-class training folders; metrics per split.

    The saved unit holds the pixel stage and the learner together.
    """
    spark = small_batches(spark, 2048)
    imgs = _five_class_folder_images(spark, data_dir)
    nb = M.one_vs_rest(M.NaiveBayes(featuresCol="vec", smoothing=1.0, modelType="multinomial"))
    model = M.fit_pipeline(imgs.where(F.col("split") == "train"), M.GreyPixels(size=16), nb)
    M.save_model(model, folder_model_path(spark, data_dir))
    pred = model.transform(imgs).select("split", "label", "prediction")
    return classification_metrics(pred.withColumn("model", F.lit("ovr_naive_bayes")), ["model", "split"])


def retrain_folder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the archive's training folders to a saved naive Bayes model; old and new model on the same test folders.

    Models are kept as class counts and pixel sums, so retraining reads only
    the new images. Archive images whose id is among the test images stay out.
    """
    spark = small_batches(spark, 2048)

    def pixels(images: DataFrame) -> DataFrame:
        return images.select("image_id", "label", pixel_vector(F.col("image"), 16).alias("features"))

    collection = _five_class_folder_images(spark, data_dir)
    test = collection.where(F.col("split") == "test")
    archive = _five_class_folder_images(spark, data_dir, "archive_images").where(F.col("split") == "train")
    more = archive.join(test.select("image_id").distinct(), "image_id", "left_anti")
    models = _models_dir(spark, data_dir, "retrain_folder_model")
    M.save_nb(M.nb_params(M.nb_state(pixels(collection.where(F.col("split") == "train"))), 256), f"{models}/saved")
    state = M.load_nb(spark, f"{models}/saved").select("label", "n", "feature_sums")
    M.save_nb(M.nb_params(M.nb_add(state, M.nb_state(pixels(more))), 256), f"{models}/retrained")

    params = {name: M.load_nb(spark, f"{models}/{name}").collect() for name in ("saved", "retrained")}
    hits = [(M.nb_score_columns(rows)[1] == F.col("label")).cast("double").alias(name) for name, rows in params.items()]
    found = pixels(test).select(*hits).agg(F.count(F.lit(1)).alias("n_test"), *[F.avg(name).alias(name) for name in params])
    report = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(sum(r["n"] for r in rows)).cast("bigint").alias("n_train"), "n_test",
                 F.col(name).alias("accuracy"), (1 - F.col(name)).alias("error")) for name, rows in params.items()]))
    return found.select(report.alias("r")).select("r.*")


def screen_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether either eye of each held-out person shows disease, by a naive Bayes model of other people's images.

    A person is the image id without its last '_' part. All images of one
    person are on the same side of the split, so no eye helps to grade its pair.
    """
    rows = feature_table(spark, data_dir).select(
        F.regexp_replace("image_id", "_[^_]*$", "").alias("patient_id"), (F.col("label") > 0).cast("int").alias("label"), "features")
    training = seeded_hash(0, F.col("patient_id")) < TRAIN_SHARE
    model = f"{_models_dir(spark, data_dir, 'screen_patients')}/naive_bayes"
    M.save_nb(M.nb_params(M.nb_state(rows.where(training), classes=2), FEATURE_WIDTH), model)
    _, positive = M.nb_score_columns(M.load_nb(spark, model).collect())
    return (rows.where(~training).withColumn("positive", positive.cast("int")).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("images"), F.sum("positive").alias("positive_images"),
                 F.max("label").alias("label"), F.max("positive").alias("prediction")))


def binary_folder_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression on 16x16 grey pixels of two-class folders; accuracy per split.

    Test predictions (path, prediction) are written for inspection.
    """
    spark = small_batches(spark, 2048)
    fl = read_table(spark, data_dir, "folder_labels").where(
        F.col("folder").isin("training/negative", "training/positive", "test/negative", "test/positive"))
    imgs = class_folder_images(read_table(spark, data_dir, "fundus_images"), fl,
                                                 keep_pixels=True)
    model = M.fit_pipeline(imgs.where(F.col("split") == "train"), M.GreyPixels(size=16),
                           M.logistic(max_iter=20))
    M.save_model(model, f"{_models_dir(spark, data_dir, 'binary_folder_demo')}/binary_logreg")
    pred = model.transform(imgs).select("path", "split", "label", "prediction").checkpoint(eager=True)
    pred.where(F.col("split") == "test").select("path", "prediction").write.mode("overwrite").parquet(
        f"{job_dir(spark, 'binary_folder_demo', data_dir)}/test_predictions")
    return accuracy_table(pred.withColumn("model", F.lit("binary_logreg")), ["model", "split"])


def manifest_pixel_rows(spark: SparkSession, data_dir: str, size: int = 16) -> DataFrame:
    """Manifest-labelled images as grey size x size vectors: path, image_id, label, pixels.

    Only images with a label are reduced, where they are read.
    """
    labelled = labelled_pixels(read_table(spark, data_dir, "fundus_images"), read_table(spark, data_dir, "grade_manifest"))
    return labelled.select("path", "image_id", "label", pixel_vector(F.col("image"), size).alias("pixels"))


def fit_mlp_report(rows: DataFrame, model_name: str = "mlp_pixels") -> DataFrame:
    """Fit the perceptron on rows with split 'train'; n, accuracy and cross-entropy per split."""
    data = rows.withColumn("vec", array_to_vector("pixels"))
    model = M.mlp().fit(data.where(F.col("split") == "train"))
    pred = model.transform(data).withColumn("p", vector_to_array("probability"))
    hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
    return pred.groupBy(F.lit(model_name).alias("model"), "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"),
        F.avg(row_cross_entropy("p", "label")).alias("cross_entropy"))


def fit_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron 256-128-5 on 16x16 grey pixels of manifest-labelled images; 20% held out by seeded hash."""
    spark = small_batches(spark, 2048)
    rows = manifest_pixel_rows(spark, data_dir, 16).checkpoint(eager=True)
    return fit_mlp_report(holdout_split(rows, 0.2, seed=4))


def train_in_batches(spark: SparkSession, data_dir: str, size: int = 16, epochs: int = 3) -> DataFrame:
    """Softmax classifier trained in shuffled batches of eight; batches, accuracy and cross-entropy after each epoch.

    A tenth of the manifest-labelled images is held out by seeded hash. A run that was
    stopped goes on after its last saved epoch; after a finished run the next one begins anew.
    An image whose bytes do not fit its size counts as black.
    """
    spark = small_batches(spark, 2048)
    labelled = labelled_pixels(read_table(spark, data_dir, "fundus_images"), read_table(spark, data_dir, "grade_manifest"))
    grey = F.coalesce(recipe(F.col("image"), size, ("grey",)).getField("data"), F.lit(bytes(size * size)))
    rows = holdout_split(labelled.select("path", "image_id", "label", grey.alias("pixels")), 0.1, seed=4).checkpoint()
    train, test = rows.where("split = 'train'").drop("split"), rows.where("split = 'test'")

    base = f"{_models_dir(spark, data_dir, 'train_in_batches')}/{input_state(spark, data_dir, 'fundus_images', 'grade_manifest')}"
    run = 0
    while path_exists(spark, f"{base}/run-{run}/epoch-{epochs - 1}/_SUCCESS"):
        run += 1
    after = fit_in_batches(train, f"{base}/run-{run}", size * size, epochs)

    graded = F.explode(F.array(*[
        F.struct(F.lit(epoch).alias("epoch"), class_probabilities("pixels", weights).alias("p")) for epoch, weights in enumerate(after)]))
    graded = test.select("label", graded.alias("g")).select("label", "g.*")
    hit = F.array_position("p", F.array_max("p")) == F.col("label") + 1
    return graded.groupBy("epoch").agg(
        F.lit(train.count() // 8).cast("bigint").alias("batches"), F.count(F.lit(1)).alias("n_test"),
        F.avg(hit.cast("double")).alias("accuracy"), F.avg(row_cross_entropy("p", "label")).alias("cross_entropy"))
