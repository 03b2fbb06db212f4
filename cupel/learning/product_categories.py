"""Product category prediction from name, cost and product line, using naive Bayes on hashed tokens."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

from cupel.session import create_local_dataframe
from cupel.storage.files import OwnFolder
from cupel.storage.warehouse import Warehouse

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.1


class CategoryModel:
    """A classifier persisted in ``gold.product_category_model`` as its categories and the path to its weights."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("gold", "product_category_model")

    def fit(self, products: DataFrame) -> None:
        """Train on the product dimension rows that have a category, and save the model."""
        labelled = products.dropna(subset=["category"])
        # Safe to collect: the ERP has only a small number of categories.
        categories = sorted(
            name for (name,) in labelled.select("category").distinct().collect()
        )
        model_path = None
        if categories:
            label = array_position(lit(categories), col("category")) - 1
            model = NaiveBayes(smoothing=_SMOOTHING).fit(
                _add_features(labelled).withColumn("label", label)
            )
            model_path = OwnFolder(self.table.folder, "weights").location
            model.save(model_path)
        schema = "location string, categories array<string>"
        self.table.replace(
            create_local_dataframe(
                products.sparkSession, [(model_path, categories)], schema
            )
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_category`` using the saved model. It is null only if the training set was empty."""
        model_path, categories = self.table.read().first()
        if not categories:
            return products.withColumn("predicted_category", lit(None).cast("string"))
        model = (
            NaiveBayesModel.load(model_path)
            .setRawPredictionCol("")
            .setProbabilityCol("")
        )
        category = get(lit(categories), col("prediction").cast("int"))
        return model.transform(_add_features(products)).select(
            *products.columns, category.alias("predicted_category")
        )


def _add_features(products: DataFrame) -> DataFrame:
    """Add hashed features built from the name tokens, product line and log2 cost bucket."""
    name_tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    line_token = concat_ws(" ", lit("line:"), "product_line")
    cost_token = concat_ws(" ", lit("cost:"), floor(log2("cost")))
    terms = products.withColumn(
        "terms", array_union(name_tokens, array(line_token, cost_token))
    )
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(terms)
