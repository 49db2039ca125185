"""Labelled 28×28 grey images: flattening, scaling and a feed-forward digit classifier."""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.expressions import argmax
from wearline.sources.tables import read_table

# Class names of the ten digit classes, in class-id order.
CLASS_NAMES = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9")


def flatten_scale(images: DataFrame, pixels: str = "pixels", scale: float = 255.0) -> DataFrame:
    """Row-major flattening of the pixel grid, each value divided by ``scale`` (nulls stay null)."""
    return images.withColumn("features", F.transform(F.flatten(pixels), lambda v: v.cast("double") / F.lit(scale)))


def image_flatten_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """784 values in 0..1 per image."""
    return flatten_scale(read_table(spark, data_dir, "digit_images")).select("image_id", "subset", "label", "features")


def digit_mlp_classifier(spark: SparkSession, data_dir: str, hidden: int = 128, max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Train a 784-hidden-10 network on the training images; class probabilities and call per test image."""
    flat = image_flatten_scale(spark, data_dir).withColumn(
        "vec", array_to_vector(F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    )
    width = flat.select(F.size("features")).first()[0]
    mlp = MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label", layers=[width, hidden, 10],
                                         maxIter=max_iter, seed=seed)
    model = mlp.fit(flat.filter(F.col("subset") == "train").withColumn("label", F.col("label").cast("double")))
    scored = model.transform(flat.filter(F.col("subset") == "test"))
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return scored.select(
        "image_id", "label", probs.alias("probabilities"), argmax(probs).alias("prediction"),
        F.element_at(names, argmax(probs) + 1).alias("class_name"),
    )


# Reference SQL (DuckDB dialect): flattening and scaling.
IMAGE_FLATTEN_SCALE_SQL = (
    "SELECT image_id, subset, label, list_transform(flatten(pixels), lambda v: v::DOUBLE / 255) AS features FROM digit_images"
)
