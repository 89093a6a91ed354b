"""Deterministic, bounded-size sampling for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count_if, element_at, lit

from giftgraph.llm.columns import hash_to_unit_interval, text_or_empty
from giftgraph.support.salting import broadcast_if_small
from giftgraph.support.scratch import materialize_measured


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, classes: Sequence, per_class: int
) -> DataFrame:
    """Return a stratified sample (``doc_id``, ``text``, ``label``) of about ``per_class`` documents per class.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels that are not in ``classes``, have no matching
    document or conflict with each other are ignored. IDs are sampled by hash before the text is joined.
    Each row's ``weight`` is the number of labelled documents it represents.
    """
    consistent_labels = (
        labels.filter(col("label").isin(*classes))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .drop("other")
    )
    valid_labels, class_counts = materialize_measured(
        consistent_labels, array(*(count_if(col("label") == c) for c in classes))
    )
    weights = lit([max(count / per_class, 1.0) for count in class_counts])
    class_index = array_position(lit(list(classes)), col("label")).cast("int")
    weighted = valid_labels.withColumn("weight", element_at(weights, class_index))
    sampled = broadcast_if_small(
        weighted.filter(
            hash_to_unit_interval("doc_id", lit("sample")) * col("weight") < 1
        )
    )
    return documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled, "doc_id"
    )
