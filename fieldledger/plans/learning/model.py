"""Train, save, load and evaluate a logistic regression model on hashed token features."""

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.values import Value, empty_if_null
from fieldledger.sinks.run import Step

NUM_FEATURES = 2**14
# Hold out one in N jobs by job id, so the train/test split is stable across runs.
TEST_SPLIT_MODULUS = 5
# L2 regularization strength, expressed as a number of examples. Its effect shrinks as the training set grows.
PRIOR_STRENGTH = 8.0


def assign_split(label_col: str, unlabelled_split: str) -> Column:
    return (
        F.when(F.isnull(label_col), unlabelled_split)
        .when(F.col("job_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )


def tokenize_category(name: str, value: Value) -> Column:
    """Encode a categorical value as a single token."""
    return F.array(F.concat(F.lit(f"{name}="), F.lower(F.trim(empty_if_null(value)))))


def tokenize_words(name: str, text: Value) -> Column:
    """Split text into one lowercase token per word."""
    words = F.regexp_extract_all(F.lower(empty_if_null(text)), F.lit(r"\p{L}+"), 0)
    return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))


def levels(name: str, value: Column, thresholds: Iterable[float]) -> Column:
    """Thermometer-encode a number as one token per threshold reached, so that similar values share most tokens."""
    threshold_tokens = [
        F.when(value >= threshold, f"{name}>={threshold}") for threshold in thresholds
    ]
    return F.array_compact(
        F.array(F.when(value.isNull(), f"{name}=unknown"), *threshold_tokens)
    )


def combine_tokens(*token_arrays: Column) -> Column:
    return F.array_distinct(F.concat(*token_arrays)).alias("tokens")


def _hash_features(examples: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(examples)


def _train_model(examples: DataFrame, train_count: int) -> LogisticRegressionModel:
    # Aggregate duplicate examples into weighted rows, so each iteration reads only distinct examples.
    aggregated = examples.groupBy("tokens", "label").agg(F.count("*").alias("weight"))
    # Add one featureless example per class, so the model is defined even if a class is missing or the input is empty.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.array(), F.col("id") == 1, F.lit(1)
    )
    weighted = aggregated.sortWithinPartitions("tokens", "label").union(pseudo_examples)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / (train_count + 2),
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    return estimator.fit(
        _hash_features(weighted.withColumn("label", F.col("label").cast("double")))
    )


def fit_and_score(step: Step, examples: DataFrame, train_count: int) -> DataFrame:
    """Fit a model of `label` from `tokens` on the 'train' split, save it, and score every row with the saved model."""
    model_path = f"{step.store.root}/models/{step.name}/{step.run.id}"
    _train_model(examples.filter(F.col("split") == "train"), train_count).save(
        model_path
    )
    step.report(model=model_path)
    return score(examples, model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class `probability` to rows with `tokens`. Tokens not seen in training have zero weight."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(examples)
    )
    return scored.select(
        *examples.columns, F.get(vector_to_array("probability"), 1).alias("probability")
    )


def build_error_metrics() -> dict[str, Column]:
    """Build 'test' mean squared error metrics for the model and for a baseline predicting the 'train' positive rate."""
    label = F.col("label").cast("double")

    def split_mean(split: str, value: Column) -> Column:
        return F.avg(F.when(F.col("split") == split, value))

    train_positive_rate = split_mean("train", label)
    test_positive_rate = split_mean("test", label)
    return {
        "test_jobs": F.count_if(F.col("split") == "test"),
        "test_squared_error": split_mean("test", (F.col("probability") - label) ** 2),
        "constant_squared_error": test_positive_rate * (1 - train_positive_rate) ** 2
        + (1 - test_positive_rate) * train_positive_rate**2,
    }


def ranking_quality(
    scored: DataFrame, scores: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute ROC AUC on the 'test' split for each score, cast to an integer.

    Only the label counts per score value are collected to the driver, so each score must have low cardinality.
    """
    score_map = F.create_map(
        *(
            part
            for name, value in scores.items()
            for part in (F.lit(name), value.cast("int"))
        )
    )
    label_counts = (
        scored.filter(F.col("split") == "test")
        .select("label", F.explode(score_map).alias("name", "value"))
        .groupBy("name", "value")
        .agg(
            F.count_if("label").alias("true"),
            F.count_if(~F.col("label")).alias("false"),
        )
        .collect()
    )
    auc_by_name = {}
    for name in scores:
        concordant_pairs = total_positives = total_negatives = 0
        for _, _, positives, negatives in sorted(
            row for row in label_counts if row.name == name
        ):
            concordant_pairs += positives * (total_negatives + negatives / 2)
            total_positives = total_positives + positives
            total_negatives = total_negatives + negatives
        auc_by_name[name] = (
            concordant_pairs / (total_positives * total_negatives)
            if total_positives and total_negatives
            else None
        )
    return auc_by_name
