"""Repeat purchase prediction for the next batch."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    when,
)

from ordermill.operators.frames import collect_batch_dates, create_literal_df
from ordermill.sources.workspace import materialize


def predict_repeat_purchases(sales: DataFrame, half_life: float = 2.0) -> DataFrame:
    """Return each prior buyer's purchase probability and actual outcome for the latest batch.

    A logistic regression is trained on all earlier batches, with features from the customer's
    history before each one. A batch's weight halves every `half_life` batches. If the training data
    lacks either class, no model can be fitted and the customer's smoothed purchase rate is used.
    """
    purchases = materialize(
        sales.groupBy("cliente_id", "data").agg(count("*").alias("lines"))
    )
    batch_dates = collect_batch_dates(purchases, column="data")
    column_types = {"batch": "int", "data": "string"}
    batch_lookup = create_literal_df(
        sales.sparkSession, column_types, enumerate(batch_dates)
    )
    purchases = purchases.join(broadcast(batch_lookup), "data")
    latest_batch = len(batch_dates) - 1

    examples = materialize(
        _build_examples(purchases, list(range(max(latest_batch, 0) + 1)))
    )
    features_df = examples.withColumn("features", array_to_vector("features"))
    train_df = features_df.filter(col("target") < latest_batch)
    scoring_df = features_df.filter(col("target") == latest_batch)

    class_counts = train_df.agg(count_if("comprou"), count_if(~col("comprou"))).first()
    probability = col("rate")
    if all(class_counts):
        weight = F.pow(lit(0.5), (latest_batch - 1 - col("target")) / half_life)
        labelled_df = train_df.withColumns(
            {"label": col("comprou").cast("int"), "weight": weight}
        )
        regression = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight")
        scoring_df = regression.fit(labelled_df).transform(scoring_df)
        probability = vector_to_array("probability")[1]
    output_columns = ["cliente_id", "lotes_com_compra", "ultimo_lote", "comprou"]
    return scoring_df.select(*output_columns, probability.alias("probabilidade"))


def _build_examples(purchases: DataFrame, target_batches: list[int]) -> DataFrame:
    """Build features from earlier batches and the `comprou` label per customer and target batch."""
    batch = col("batch")
    target = col("target")
    prior_purchases = col("lotes_com_compra")
    is_before_target = batch < target
    tenure = target - col("first")
    recency = target - col("last")
    rate = col("rate")
    features = array(
        log(rate / (1 - rate)), log(col("lines") / tenure), log(recency), log(tenure)
    )
    return (
        purchases.withColumn("target", explode(lit(target_batches)))
        .groupBy("cliente_id", "target")
        .agg(
            count_if(is_before_target).alias("lotes_com_compra"),
            F.max(when(is_before_target, col("data"))).alias("ultimo_lote"),
            F.min(batch).alias("first"),
            F.max(when(is_before_target, batch)).alias("last"),
            F.sum(when(is_before_target, col("lines"))).alias("lines"),
            bool_or(batch == target).alias("comprou"),
        )
        .filter(prior_purchases > 0)
        # Discount the first purchase: it starts the observation period and is not a repeat.
        .withColumn("rate", (prior_purchases - 0.5) / tenure)
        .withColumn("features", features)
    )
