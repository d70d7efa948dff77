"""Predict categories from product names, since sales without a category are excluded from Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    desc,
    explode,
    lit,
    log,
    log1p,
    split,
    when,
)

from ordermill.functions.text import normalize_text
from ordermill.operators.latest import greatest_per_key
from ordermill.operators.lookup import lookup_join
from ordermill.sources.workspace import materialize

# Sentinel token added to every name, so that its counts give the category sizes for the prior.
_PRIOR_TOKEN = ""


def predict_categories(
    products: DataFrame, smoothing: float = 20.0, min_labelled: int = 10
) -> DataFrame:
    """Return the latest record for each product, with a category predicted from its name.

    Uses naive Bayes, shrinking each token's category distribution towards the catalogue prior with
    `smoothing` pseudo-counts. The model consists of counts, so subtracting one for a product's own
    label gives an exact leave-one-out prediction. Comparing the actual and predicted categories
    therefore measures accuracy without label leakage and reveals likely mislabelled products.
    """
    latest = greatest_per_key(
        products.dropna(subset="product_id"),
        key=["product_id"],
        by=["ingest_date", "categoria", "nome_produto"],
    )
    tokens = array_union(
        split(normalize_text("nome_produto"), " "), array(lit(_PRIOR_TOKEN))
    )
    catalogue = materialize(
        latest.select("product_id", "nome_produto", "categoria", tokens.alias("words"))
    )
    labelled_count = catalogue.dropna(subset=["nome_produto", "categoria"]).count()
    if labelled_count < min_labelled:
        return catalogue.drop("words").withColumn(
            "categoria_prevista", lit(None).cast("string")
        )

    product_tokens = catalogue.select(
        "product_id", "categoria", explode("words").alias("word")
    )
    examples = product_tokens.dropna(subset="categoria").withColumnRenamed(
        "categoria", "label"
    )
    token_counts = materialize(examples.groupBy("word", "label").count())
    is_prior_token = col("word") == _PRIOR_TOKEN
    category_sizes = token_counts.filter(is_prior_token)
    # A category that shares no token with a name can only be predicted if it is the largest, or
    # the second largest when the product itself is held out of the largest.
    fallbacks = category_sizes.orderBy(desc("count"), desc("label")).limit(2)
    model = lookup_join(
        token_counts.filter(~is_prior_token).union(fallbacks),
        category_sizes.select("label", col("count").alias("size")),
        ["label"],
    )

    held_out_count = col("categoria").eqNullSafe(col("label")).cast("int")
    training_count = labelled_count - col("categoria").isNotNull().cast("int")
    prior = (col("size") - held_out_count) / training_count
    evidence = when(is_prior_token, 0.0).otherwise(
        log1p((col("count") - held_out_count) / (smoothing * prior))
    )
    scores = (
        lookup_join(product_tokens, model, ["word"], sized_like=token_counts)
        .filter(col("count") > held_out_count)
        .groupBy("product_id", col("label").alias("categoria_prevista"))
        .agg(F.round(log(F.max(prior)) + F.sum(evidence), 9).alias("score"))
    )
    predictions = greatest_per_key(
        scores, ["product_id"], ["score", "categoria_prevista"]
    )
    return catalogue.join(predictions, "product_id", "left").drop("words", "score")
