"""Track each row's position in its source file, so that file order can be restored after a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_source_position(scan_df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``file_size`` and ``position`` to a DataFrame that comes directly from a Spark file reader.

    Sorting by ``position`` restores row order within a file, regardless of how Spark split it. The position is a struct
    of ``split`` (the split's starting byte offset) and ``row`` (monotonically increasing within the split). A Parquet
    file is treated as a single split, since its reader provides each row's index.
    """
    metadata = scan_df.metadataColumn("_metadata")
    if "row_index" in scan_df.select(metadata).schema[0].dataType.names:
        split_offset = F.lit(0).cast("long")
        row_id = metadata["row_index"]
    else:
        split_offset = metadata["file_block_start"]
        row_id = F.monotonically_increasing_id()
    return scan_df.select(
        "*",
        source_path(scan_df),
        metadata["file_size"].alias("file_size"),
        F.struct(split_offset.alias("split"), row_id.alias("row")).alias("position"),
    )


def source_path(scan_df: DataFrame) -> Column:
    """Return the URL-decoded ``file_path`` of each row of a file scan."""
    encoded_path = scan_df.metadataColumn("_metadata")["file_path"]
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_path"
    )
