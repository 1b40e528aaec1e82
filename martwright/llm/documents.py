"""Build document keys that tolerate null or duplicate ids, and look up documents by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64


def document_key_column() -> Column:
    """Build `doc_key`, which is never null, is equal for rows with the same id and text, and sorts by id, nulls last."""
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    # Match the nullable fields of a stored key. Otherwise joins would need a cast, which costs a second shuffle.
    return key.cast("struct<no_id: boolean, doc_id: long, text_hash: long>").alias(
        "doc_key"
    )


def lookup_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join `wanted` to `docs` on `doc_key`, adding a `document` struct with all columns of `docs`.

    Documents are deduplicated by key, keeping the row whose other columns sort first. Each task drops its local
    duplicates before the texts are shuffled, and the join reuses that single shuffle.
    """
    keyed = docs.select(document_key_column(), struct("*").alias("document"))
    key_window = Window.partitionBy("doc_key").orderBy(
        to_json(col("document").dropFields("text"))
    )
    deduplicated = (
        keyed.withColumn("twin", row_number().over(key_window))
        .filter("twin = 1")
        .drop("twin")
    )
    return deduplicated.join(wanted.hint("merge"), "doc_key")


def flatten_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of `struct_col` followed by `extra_cols`, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col(struct_col)[name].alias(name) for name in field_names), *extra_cols
    )
