"""Entity resolution: predict whether two keys have the same owner, using a matcher trained on hand-labelled pairs.

Pairs in the held-out fold are used only for evaluation.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.evidence import (
    MAX_PHONE_LINES,
    generate_candidate_pairs,
    evidence_to_array,
    extract_facts,
    with_pair_features,
)
from keyloom.operators.graph import with_singletons
from keyloom.operators.skew import lookup_join
from keyloom.operators.splitting import bounded_components
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.models import ModelStore
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import materialize

HELD_OUT_FOLD = 0
MATCHER_MODEL = "same_owner"
GROUPING_MODEL = "owner_groups"

_PAIR_COLUMNS = ["key_a", "key_b"]


def same_owner_model(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Train and save the matcher, and write the same-owner probability of every pair submitted for review.

    The saved report includes the ROC AUC on the held-out fold.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, out)
    pairs = _read_labelled_pairs(inputs)
    features = with_pair_features(
        pairs.select(*_PAIR_COLUMNS).distinct(),
        extract_facts(inputs.index(), inputs.cells()),
    )
    featurized_pairs = materialize(lookup_join(pairs, features, _PAIR_COLUMNS))
    model = train_matcher(featurized_pairs)

    table = outputs.table("pair_scores")
    held_out_label = F.when(_is_held_out(), F.col("same_owner"))
    part = table.stage(
        score_pairs(model, featurized_pairs).select(
            "pair_id", "fold", "same_owner", "score"
        ),
        metrics=[
            F.count(held_out_label).alias("held_out"),
            F.sum(held_out_label).alias("held_out_matches"),
        ],
    )
    table.publish(part)
    scores = table.read_part(part)

    auc = None
    if 0 < (part.report["held_out_matches"] or 0) < part.report["held_out"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="same_owner"
        )
        auc = evaluator.evaluate(scores.filter(_is_held_out()))
    if model:
        ModelStore(outputs, MATCHER_MODEL).save(
            model, {"held_out_pairs": part.report["held_out"], "auc": auc}
        )
    return scores


def learned_owner_groups(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    min_score: float = 0.7,
    max_size: int = MAX_PHONE_LINES,
) -> DataFrame:
    """Write every key in either store with its owner ID (the smallest key in its group) and group size.

    Keys that share a personal identifier are scored and linked if they reach `min_score`. To detect gateways,
    the matcher considers how many keys share a value and how much of each key's data that value accounts for.
    A shared handset or home is only supporting evidence. Groups over `max_size` are too large to be one person
    and are split at their weakest edges. The saved report includes precision and recall on the held-out fold.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, out)
    facts = extract_facts(inputs.index(), inputs.cells(), max_size)
    pairs = _read_labelled_pairs(inputs)
    training_pairs = pairs.filter(_is_training())
    candidate_pairs = generate_candidate_pairs(facts).withColumn(
        "is_candidate", F.lit(True)
    )
    combined_pairs = candidate_pairs.unionByName(
        training_pairs.select(*_PAIR_COLUMNS), allowMissingColumns=True
    )
    combined_pairs = combined_pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.bool_or("is_candidate").alias("is_candidate")
    )
    features = materialize(with_pair_features(combined_pairs, facts))
    model = train_matcher(lookup_join(training_pairs, features, _PAIR_COLUMNS))

    # Break ties by hash so that a component with equally scored edges is split gradually.
    strength = (F.col("score") * 10_000).cast("bigint") * 1024 + F.pmod(
        F.xxhash64(*_PAIR_COLUMNS), F.lit(1024)
    )
    matches = score_pairs(model, features.filter("is_candidate")).filter(
        F.col("score") >= min_score
    )
    edges = matches.select(
        F.col("key_a").alias("src"),
        F.col("key_b").alias("dst"),
        strength.alias("strength"),
    )
    keys = (
        inputs.index()
        .select("phonenum")
        .union(inputs.cells().select("row_key"))
        .toDF("node")
        .distinct()
    )
    owners = with_singletons(keys, bounded_components(edges, max_size)).toDF(
        "phonenum", "owner_id", "group_size"
    )
    groups = outputs.table("owner_groups").replace(owners)
    if model:
        ModelStore(outputs, GROUPING_MODEL).save(
            model, _evaluate_grouping(groups, pairs.filter(_is_held_out()))
        )
    return groups


def train_matcher(featurized_pairs: DataFrame) -> LogisticRegressionModel | None:
    """Fit logistic regression on the training pairs' `evidence`, or return None if either class is missing."""
    # `evidence` has low cardinality, so aggregating to weighted examples gives the optimizer a much smaller table.
    class_counts = (
        featurized_pairs.filter(_is_training())
        .groupBy("evidence")
        .agg(
            F.count_if(F.col("same_owner") == 0).alias("no"),
            F.count_if(F.col("same_owner") == 1).alias("yes"),
        )
    )
    examples = class_counts.select(
        "evidence", F.posexplode(F.array("no", "yes")).alias("same_owner", "pairs")
    )
    examples = materialize(
        examples.filter(F.col("pairs") > 0).sortWithinPartitions(
            "evidence", "same_owner"
        )
    )
    if examples.select("same_owner").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        labelCol="same_owner",
        weightCol="pairs",
        regParam=0.001,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return estimator.fit(
        examples.withColumn("features", array_to_vector(evidence_to_array("evidence")))
    )


def score_pairs(
    model: LogisticRegressionModel | None, featurized_pairs: DataFrame
) -> DataFrame:
    """Add the same-owner probability as `score` to rows from `with_pair_features`, using 0.5 if there is no model."""
    if model is None:
        return featurized_pairs.withColumn("score", F.lit(0.5))
    # Summing the weights of the set bits stays within whole-stage codegen, unlike `model.transform`.
    logit_terms = [
        f"getbit(evidence, {position}) * {weight:.17e}"
        for position, weight in enumerate(model.coefficients)
    ]
    return featurized_pairs.withColumn(
        "score", 1 / (1 + F.exp(-model.intercept - F.expr(" + ".join(logit_terms))))
    )


def _read_labelled_pairs(inputs: Inputs) -> DataFrame:
    return inputs.table("owner_labels").withColumns(
        {"key_a": F.least(*_PAIR_COLUMNS), "key_b": F.greatest(*_PAIR_COLUMNS)}
    )


def _is_training() -> Column:
    return (F.col("fold") != HELD_OUT_FOLD) & F.col("same_owner").isin(0, 1)


def _is_held_out() -> Column:
    return (F.col("fold") == HELD_OUT_FOLD) & F.col("same_owner").isin(0, 1)


def _evaluate_grouping(
    groups: DataFrame, held_out_pairs: DataFrame
) -> dict[str, object]:
    pairs_with_owners = held_out_pairs
    for side in "ab":
        owners = groups.select(
            F.col("phonenum").alias(f"key_{side}"),
            F.col("owner_id").alias(f"owner_{side}"),
        )
        pairs_with_owners = lookup_join(
            pairs_with_owners, owners, [f"key_{side}"], "left"
        )
    predicted = F.col("owner_a") == F.col("owner_b")
    actual = F.col("same_owner") == 1
    true_positives = F.count_if(predicted & actual)
    return (
        pairs_with_owners.agg(
            F.count("*").alias("held_out_pairs"),
            F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
            F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
        )
        .first()
        .asDict()
    )
