"""Prepare labeled posts, train the production model, save, load and score.

The production model is a three-stage MLlib pipeline: ``Tokenizer`` (lower
case, split at single white-space characters), ``HashingTF`` (5,000 raw term
count buckets) and ``LinearSVC`` (5 iterations, regularization 0.01).
Cleaning runs before the pipeline as column expressions, so a saved model
holds only stock stages and loads anywhere.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions.text import clean_text
from chirpline.operators.dedup import dedup_text
from chirpline.operators.split import keyed_split
from chirpline.session import dataset_key, run_path, work_path
from chirpline.sources.tables import read_labeled, with_label

NUM_FEATURES = 5000
MAX_ITER = 5
REG_PARAM = 0.01
FINISHED = "_FINISHED"


def clean_posts(df: DataFrame, stop_words: list[str], text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by its cleaned form (NULL stays NULL)."""
    return df.withColumn(text_col, clean_text(F.col(text_col), stop_words))


def prepare_posts(df: DataFrame, stop_words: list[str], id_col: str = "item_id",
                  text_col: str = "text", stage_path: str | None = None) -> DataFrame:
    """Clean, then blank texts an earlier id already had; ids, labels, row count kept.

    With ``stage_path`` the cleaned rows are written there first, so the
    dedup's two branches read them instead of each running the cleaning.
    """
    cleaned = clean_posts(df, stop_words, text_col)
    if stage_path:
        cleaned.write.mode("overwrite").parquet(stage_path)
        cleaned = df.sparkSession.read.parquet(stage_path)
    return dedup_text(cleaned, text_col, id_col, mode="blank")


def prepared_table_path(spark: SparkSession, labeled_path: str) -> str:
    """A fresh folder for one run's prepared table.

    Each run writes its own copy, so jobs running at the same time never
    overwrite each other's input.
    """
    return run_path(spark, "prepared", dataset_key(labeled_path))


def prepare_training_set(spark: SparkSession, labeled_path: str, stop_words: list[str],
                         out_path: str | None = None) -> DataFrame:
    """Read, clean and dedup the labeled posts; write and return the prepared table.

    Writing the table cuts the lineage: training, splitting and scoring read
    the stored rows instead of cleaning again.  Columns: ``item_id,
    sentiment, text``.
    """
    path = out_path or prepared_table_path(spark, labeled_path)
    # Clean once into the shared folder: the dedup reads the cleaned rows in
    # two branches, and the regex work should not run in both.
    prepared = prepare_posts(read_labeled(spark, labeled_path), stop_words,
                             stage_path=path.rstrip("/") + "-cleaned")
    prepared.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def production_pipeline(text_col: str = "text", label_col: str = "label",
                        num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER,
                        reg_param: float = REG_PARAM) -> Pipeline:
    tokenizer = Tokenizer(inputCol=text_col, outputCol="tokens")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    svm = LinearSVC(featuresCol="features", labelCol=label_col, maxIter=max_iter,
                    regParam=reg_param)
    return Pipeline(stages=[tokenizer, tf, svm])


def training_rows(df: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Rows a model can learn from: label 0 or 1, NULL text taken as empty."""
    return (df.where(F.col(label_col).isin(0, 1))
              .select(F.coalesce(F.col(text_col), F.lit("")).alias(text_col),
                      F.col(label_col).cast("double").alias(label_col)))


def side_rows(prepared: DataFrame, side: str) -> DataFrame:
    """``text, label`` of the prepared, labeled posts on one side of the keyed split."""
    return training_rows(with_label(keyed_split(prepared, "item_id")).where(F.col("side") == side))


def train_model(df: DataFrame, **params) -> PipelineModel:
    """Fit the production pipeline on ``text, label`` rows."""
    return production_pipeline(**params).fit(training_rows(df))


def model_path(spark: SparkSession, labeled_path: str, name: str = "model") -> str:
    """The folder of a dataset's model: ``<work>/models/<dataset>/<name>``."""
    return work_path(spark, "models", dataset_key(labeled_path), name)


def save_model(model: PipelineModel, path: str, trained_on: str = "") -> str:
    """Save ``model``; a last file marks it as finished and says what it was trained on.

    Overwriting removes that file first, so an interrupted save never looks finished.
    """
    model.write().overwrite().save(path)
    marker, fs = hadoop_path(SparkSession.active(), f"{path}/{FINISHED}")
    out = fs.create(marker, True)
    out.writeUTF(trained_on)
    out.close()
    return path


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def dataset_state(spark: SparkSession, labeled_path: str, stop_words: list[str]) -> str:
    """A short text that changes when the labeled posts or the stop words do."""
    path, fs = hadoop_path(spark, labeled_path)
    words = sha1("\n".join(stop_words).encode()).hexdigest()[:12]
    return f"{fs.getContentSummary(path).getLength()}:{fs.getFileStatus(path).getModificationTime()}:{words}"


def trained_on(spark: SparkSession, path: str) -> str | None:
    """What the model saved at ``path`` was trained on; None if there is no finished one."""
    marker, fs = hadoop_path(spark, f"{path}/{FINISHED}")
    if not fs.exists(marker):
        return None
    file = fs.open(marker)
    state = file.readUTF()
    file.close()
    return state


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Input columns plus ``prediction`` and ``margin`` (raw score of class 1).

    Pipeline working columns are dropped again; NULL text scores as empty.
    """
    cols = df.columns
    scored_in = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    model = _rebind(model, "_text")
    out = model.transform(scored_in)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return out.select(*cols, F.col("prediction"), margin.alias("margin"))


def _rebind(model: PipelineModel, text_col: str) -> PipelineModel:
    """A copy of the model whose tokenizer reads ``text_col``."""
    stages = list(model.stages)
    first = stages[0]
    if isinstance(first, Tokenizer) and first.getInputCol() != text_col:
        stages[0] = first.copy().setInputCol(text_col)
    return PipelineModel(stages)


def train_and_save(spark: SparkSession, labeled_path: str, stop_words: list[str],
                   path: str | None = None) -> tuple[PipelineModel, str, int, DataFrame]:
    """Prepare, keyed split, fit on the train side and save (overwriting).

    Returns the model, where it was saved, the training row count and the
    prepared table the model was trained from.
    """
    prepared = prepare_training_set(spark, labeled_path, stop_words)
    rows = side_rows(prepared, "train").persist()
    n_rows = rows.count()
    model = production_pipeline().fit(rows)
    rows.unpersist()
    target = path or model_path(spark, labeled_path)
    save_model(model, target, dataset_state(spark, labeled_path, stop_words))
    return model, target, n_rows, prepared


def saved_model(spark: SparkSession, labeled_path: str, stop_words: list[str]) -> str:
    """Path of the dataset's saved model.

    It is trained first if there is none, if its save was interrupted, or if the posts
    or stop words have changed since.
    """
    path = model_path(spark, labeled_path)
    if trained_on(spark, path) != dataset_state(spark, labeled_path, stop_words):
        train_and_save(spark, labeled_path, stop_words, path)
    return path
