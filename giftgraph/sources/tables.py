"""Read and write the Parquet tables of one election, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

LINES_SCHEMA = "line_id bigint, file_name string, line string"
SCHEMAS = {
    "candidates": (
        "seq bigint, id string, nome string, partido string, cod_cidade bigint, cidade string, "
        "cargo string, num_cand bigint, nasc string, genero string, cod_status bigint, "
        "status string"
    ),
    "donations": (
        "num_recibo string, src string, dst string, nome_doador string, cod_cidade bigint, "
        "valor decimal(18,2), data string, descricao string, filed_at timestamp"
    ),
    "candidate_lines": LINES_SCHEMA,
    "donation_lines": LINES_SCHEMA,
    "watchlist": "id string, motivo string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, which may be a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a table with its declared schema. The table must not already exist in ``folder``."""
    df.to(DataType.fromDDL(SCHEMAS[name])).write.parquet(f"{folder}/{name}.parquet")
