"""A classifier that predicts a value's attribute label from its format."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.model import VALUE_COLUMNS
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.models import ModelStore
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import materialize

VALUE_MODEL = "value_labels"

# Features of a value: its length, its sequence of character classes, and its prefixes and suffixes.
# Written as SQL so that feature extraction is saved with the model.
_FEATURES_SQL = r"""
    SELECT * EXCEPT (text, shape), array(
        concat('length ', least(length(text), 40)),
        concat('shape ', shape),
        concat('shape and length ', shape, ' ', least(length(text), 40)),
        concat('start and length ', left(text, 2), ' ', least(length(text), 40)),
        concat('start ', left(text, 1)), concat('start ', left(text, 2)), concat('start ', left(text, 3)),
        concat('start ', left(text, 4)), concat('start ', left(text, 5)),
        concat('end ', right(text, 1)), concat('end ', right(text, 4))
    ) AS traits
    FROM (
        SELECT *, lower(attrivalue) AS text,
               regexp_replace(regexp_replace(regexp_replace(
                   attrivalue, r'[\p{L}&&\P{IsHan}]+', 'a'), r'\p{IsHan}+', 'H'), r'\p{Nd}+', '9') AS shape
        FROM __THIS__
    )
"""

_MAX_LABELS = 1000


def misfiled_value_model(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Train a label classifier on the indexed values, and write each distinct value with its predicted label.

    A value is `suspect` if the prediction differs from its indexed label. About 20% of the values, selected
    by hash, are `held_out` from training, and the saved report includes the accuracy on that set.
    """
    outputs = Outputs(spark, out)
    is_held_out = F.substring(F.md5("attrivalue"), -1, 1).isin("0", "1", "2")
    values = materialize(
        Inputs(spark, source)
        .index()
        .select(*VALUE_COLUMNS)
        .distinct()
        .withColumn("held_out", is_held_out)
    )
    model = train_value_model(values.filter(~F.col("held_out")))

    is_suspect = F.coalesce(F.col("predicted") != F.col("attriname"), F.lit(False))
    table = outputs.table("value_checks")
    is_correct = F.when(F.col("held_out"), (~F.col("suspect")).cast("int"))
    part = table.stage(
        predict_labels(model, values).withColumn("suspect", is_suspect),
        metrics=[
            F.count(is_correct).alias("held_out"),
            F.avg(is_correct).alias("accuracy"),
        ],
    )
    table.publish(part)
    if model:
        ModelStore(outputs, VALUE_MODEL).save(model, part.report)
    return table.read_part(part)


def train_value_model(values: DataFrame) -> PipelineModel | None:
    """Fit a single-pass naive Bayes classifier on (attriname, attrivalue) rows, or return None for empty input."""
    labels = sorted(
        row.attriname
        for row in values.select("attriname").distinct().take(_MAX_LABELS + 1)
    )
    if len(labels) > _MAX_LABELS:
        raise ValueError(
            f"the index has more than {_MAX_LABELS} labels, too many to tell apart by their values"
        )
    if not labels:
        return None
    hashing_tf = HashingTF(inputCol="traits", outputCol="features", numFeatures=1 << 14)
    feature_stages = [SQLTransformer(statement=_FEATURES_SQL), hashing_tf]
    training_df = StringIndexerModel.from_labels(
        labels, inputCol="attriname", outputCol="label"
    ).transform(values)
    classifier = NaiveBayes(smoothing=0.05).fit(
        PipelineModel(feature_stages).transform(training_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel([*feature_stages, classifier, label_decoder])


def predict_labels(model: PipelineModel | None, values: DataFrame) -> DataFrame:
    """Add `predicted` and `confidence` columns for each `attrivalue`; both are null if there is no model."""
    if model is None:
        return values.withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    confidence = F.array_max(vector_to_array("probability"))
    return model.transform(values).select(
        *values.columns, "predicted", confidence.alias("confidence")
    )
