"""Train a double-bottom and double-top classifier on manual labels to score the full history."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    count,
    exp,
    get,
    lit,
    when,
)

from barwright.functions.columns import sum_of
from barwright.models.parameters import JsonPersistenceMixin
from barwright.models.shapes import SHAPE_BARS, labelled_ends, shapes_at
from barwright.operators.setups import PATTERNS
from barwright.schemas import BAR_KEY

log = logging.getLogger(__name__)

CLASSES = ("NONE", *PATTERNS)


def labelled_examples(labels: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return one row per labelled shape and class, with the label count in ``votes``."""
    label_counts = (
        labelled_ends(labels, CLASSES)
        .groupBy(*BAR_KEY, "label")
        .agg(count("*").alias("votes"))
    )
    return shapes_at(shapes, label_counts)


@dataclass(frozen=True)
class SetupClassifier(JsonPersistenceMixin):
    """Multinomial logistic regression on a shape's standardised closes."""

    classes: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, reg_param: float = 0.01, max_iter: int = 20
    ) -> Self:
        """Fit on the output of :func:`labelled_examples`. With no examples, the classifier always predicts ``NONE``."""
        observed_labels = examples.agg(collect_set("label")).first()[0]
        classes = [name for name in CLASSES if name in observed_labels] or [CLASSES[0]]
        if len(classes) == 1:
            return cls(classes, [[0.0] * SHAPE_BARS], [0.0])
        training = examples.select(
            array_to_vector("shape").alias("features"),
            (array_position(lit(classes), col("label")) - 1)
            .cast("double")
            .alias("label"),
            "votes",
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=reg_param,
            maxIter=max_iter,
            weightCol="votes",
        )
        model = estimator.fit(training)
        if model.summary.totalIterations >= max_iter:
            log.warning(
                "The classifier had not converged after %d iterations", max_iter
            )
        return cls(
            classes,
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector.toArray().tolist(),
        )

    def predict(self, shapes: DataFrame) -> DataFrame:
        """Add the most likely class as ``predicted`` and its probability as ``confidence``."""

        def compute_logit(weights: list[float], intercept: float) -> Column:
            return intercept + sum_of(
                col("shape")[i] * weight for i, weight in enumerate(weights)
            )

        logits = col("scores")
        max_logit = array_max("scores")
        softmax_denominator = sum_of(
            exp(logits[i] - max_logit) for i in range(len(self.classes))
        )
        predicted = get(
            lit(self.classes), (array_position(logits, max_logit) - 1).cast("int")
        )
        return (
            shapes.withColumn(
                "scores", array(*map(compute_logit, self.weights, self.intercepts))
            )
            .withColumns(
                {"predicted": predicted, "confidence": 1 / softmax_denominator}
            )
            .drop("scores")
        )

    def accuracy(self, examples: DataFrame) -> float | None:
        """Return the accuracy weighted by ``votes``, or ``None`` if there are no examples."""
        correct_votes = when(col("predicted") == col("label"), col("votes")).otherwise(
            0
        )
        return (
            self.predict(examples).agg(F.sum(correct_votes) / F.sum("votes")).first()[0]
        )
