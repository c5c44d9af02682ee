"""Load corpus tables and define holdout splits that keep evaluation rows out of training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from the data directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


@dataclass(frozen=True)
class Holdout:
    """A holdout split of documents whose id string's CRC-32 modulo ``folds`` is ``remainder``."""

    folds: int
    remainder: int

    @property
    def held_out(self) -> Column:
        """Whether a row's ``doc_id`` is in the holdout set."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.folds == self.remainder).alias("held_out")

    def training(self, df: DataFrame) -> DataFrame:
        """Return the training split, excluding held-out rows."""
        return df.filter(~self.held_out)
