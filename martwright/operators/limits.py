"""Row limits too large for `DataFrame.limit`, which moves all output rows through a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.locations import OwnedLocation


def cap_rows(
    df: DataFrame, max_rows: int, scratch: OwnedLocation, row_count: int | None = None
) -> DataFrame:
    """Return `max_rows` arbitrary rows, or all rows if `df` is within the limit. Pass `row_count` if it is known.

    If `df` is within the limit, the only cost is a count. Otherwise a slightly oversized sample is written to
    `scratch` in parallel, and the excess is filtered out by file name and row index. The result reads
    from `scratch`.
    """
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    row_count = df.count() if row_count is None else row_count
    if row_count <= max_rows:
        return df
    if max_rows == 0:
        return df.limit(0)
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    sample_fraction = min(1.0, (1.01 * max_rows + 1000) / row_count)
    for candidates_df in (df.sample(fraction=sample_fraction, seed=0), df):
        staged_df = scratch.keep(candidates_df)
        remaining_rows = max_rows
        for name, count in sorted(staged_df.groupBy(file_name).count().collect()):
            if count >= remaining_rows:
                return staged_df.filter(
                    (file_name < name)
                    | ((file_name == name) & (row_index < remaining_rows))
                )
            remaining_rows -= count
    return staged_df
