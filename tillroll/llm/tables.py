"""Schemas and a reader for the input text tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage import files

SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "benchmark": {"item_id": "long", "text": "string"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` and cast known columns to their declared types, which all-null columns may lack."""
    df = spark.read.parquet(files.join(input_dir, f"{name}.parquet"))
    column_types = {
        column: dtype for column, dtype in SCHEMAS[name].items() if column in df.columns
    }
    return df.withColumns(
        {column: df[column].cast(dtype) for column, dtype in column_types.items()}
    )
