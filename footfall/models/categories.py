"""Text classification that suggests categories for catalogue products."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct

from footfall.sources.scratch import materialize

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_WORD_FEATURES = 2**15
# The model's weights, one per category and feature, must fit on a single machine.
MAX_CATEGORIES = 1000
SMOOTHING = 0.1


def _get_latest_products(snapshots: DataFrame, new_since: date) -> DataFrame:
    """Return each product's latest text and category, and a flag for new products."""
    text = concat_ws(" ", "title", "description").alias("text")
    latest = max_by(struct(text, "category"), struct("snapshot_at", "line_id"))
    return (
        snapshots.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            latest.alias("latest"),
            (F.min("snapshot_at").cast("date") >= new_since).alias("new"),
        )
        .select("id", "latest.*", "new")
    )


def _with_word_features(products: DataFrame) -> DataFrame:
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    return hashing_tf.transform(tokenizer.transform(products))


def suggest_categories(snapshots: DataFrame, new_since: date) -> DataFrame:
    """Predict a category for each product that has none or was first listed on or after ``new_since``.

    A Naive Bayes classifier is trained on the titles and descriptions of all other products.
    """
    products = materialize(_get_latest_products(snapshots, new_since))
    needs_category = col("new") | col("category").isNull()
    train_df = products.filter(~needs_category)
    inference_df = products.filter(needs_category)

    num_categories = train_df.select("category").distinct().count()
    if num_categories > MAX_CATEGORIES:
        raise ValueError(
            f"{num_categories} categories, but one model holds at most {MAX_CATEGORIES}"
        )
    if not num_categories:
        predictions = inference_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        indexer = StringIndexer(inputCol="category", outputCol="label")
        model = Pipeline(stages=[indexer, NaiveBayes(smoothing=SMOOTHING)]).fit(
            _with_word_features(train_df)
        )
        labels = model.stages[0].labels
        classifier = model.stages[1]
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=labels
        )
        predictions = label_decoder.transform(
            classifier.transform(_with_word_features(inference_df))
        )
    return predictions.select(
        "id", col("category").alias("listed_category"), "predicted_category"
    )
