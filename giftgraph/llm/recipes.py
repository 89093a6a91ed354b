"""Model training recipes for the corpus tables, shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from giftgraph.llm.domains import DomainClassifier
from giftgraph.llm.mixing import Mixture
from giftgraph.llm.quality import QualityModel

# Target fraction of tokens for each language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used to evaluate the quality model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_default_quality_model(
    documents: DataFrame, labels: DataFrame
) -> QualityModel:
    """Train the quality model on the labels outside the holdout split."""
    return QualityModel.train(documents, labels.filter(~is_held_out()))


def fit_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates so that the language distribution matches ``LANGUAGE_WEIGHTS``, regardless of source.

    The ``lang`` tag is only considered reliable for documents with ``quality = 1`` in ``labels``. The
    classifier is trained on those documents and then predicts every document's language from its text.
    """
    high_quality_ids = labels.filter("quality = 1").select("doc_id").distinct()
    tags = (
        documents.select("doc_id", col("lang").alias("domain"))
        .distinct()
        .join(high_quality_ids, "doc_id")
    )
    classifier = DomainClassifier.train(documents, tags, list(LANGUAGE_WEIGHTS))
    return Mixture.fit(documents, classifier, LANGUAGE_WEIGHTS)
