"""Learn a SQL file's object type from its text, for files outside the standard layout.

Training rows are audited files whose folder names their type.  Features are
hashed word unigrams and bigrams of the comment-masked text (so the
``CREATE PROCEDURE`` / ``CREATE VIEW`` phrases weigh in), and the model is a
multinomial logistic regression; both are Spark ML stages trained across
the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.text import mask_comments
from spanlake.operators.keyed import number_within
from spanlake.session import checkpointed
from spanlake.plans import corpus as C
from spanlake.sources.tables import read_table


def labelled_files(files: DataFrame) -> DataFrame:
    """(path, content, label) for audited files whose folder maps to an object type."""
    scoped = C.with_path_parts(C.audited(C.corpus(files), files))
    return scoped.select("path", "content", C.folder_type("folder_name").alias("label")).filter(
        F.col("label").isNotNull())


def type_pipeline(num_features: int = 1 << 16) -> Pipeline:
    words = RegexTokenizer(inputCol="masked", outputCol="words", pattern=r"[A-Za-z_]+", gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    index = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=50, regParam=0.01,
                               family="multinomial")
    return Pipeline(stages=[words, pairs, both, tf, index, model])


def _masked(files: DataFrame) -> DataFrame:
    return files.withColumn("masked", mask_comments("content"))


def train(labelled: DataFrame) -> PipelineModel:
    return type_pipeline().fit(_masked(labelled))


def predict(model: PipelineModel, files: DataFrame) -> DataFrame:
    """(path, predicted type) for (path, content) rows."""
    labels = model.stages[4].labels
    scored = model.transform(_masked(files).withColumn("label", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored).select("path", "predicted")


def holdout_split(labelled: DataFrame, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """Sorted by path, every ``every``-th file (positions every, 2*every, ...) is held out."""
    numbered = number_within(labelled.select("path", F.lit(0).alias("_all")), "_all", "path", "_pos")
    held = checkpointed(numbered.filter(F.col("_pos") % every == 0).select("path"))
    return labelled.join(held, "path", "left_anti"), labelled.join(held, "path", "left_semi")


def object_type_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four fifths of the labelled files and predict the held-out fifth from content alone."""
    labelled = labelled_files(C.corpus(read_table(spark, folder, "sql_files")))
    rest, held = holdout_split(labelled)
    model = train(rest)
    return predict(model, held.select("path", "content"))
