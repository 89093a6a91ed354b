"""Reader for the Parquet tables of a corpus, stored as ``<corpus_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``, for a subset of documents: ``doc_id``, ``quality`` (0 or 1)
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory. The table may contain additional columns."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
