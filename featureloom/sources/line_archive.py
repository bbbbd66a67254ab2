"""Restore CSV files from an archive table of ``(file_id, line_no, raw_line)``.

Each task writes its partition as one file. The original file boundaries are not preserved: no
reader depends on them, and a very large file would have to be written by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.plans.partitions import spread
from featureloom.plans.storage import scratch_path

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 2**33


def restore_files(lines_df: DataFrame) -> str:
    """Write headerless archived lines to files and return the output directory."""
    path = scratch_path(lines_df.sparkSession, "csv")
    spread(lines_df.select("raw_line")).write.text(path)
    return path


def restore_files_with_header(lines_df: DataFrame) -> str:
    """Write archived lines to files, each with a header, and return the output directory.

    Every archived file must have the same header on line 1.
    """
    line = F.col("raw_line")
    is_header = F.col("line_no") == 1
    header_row = lines_df.filter(is_header).select(line).first()
    if header_row is None:
        raise NotEnoughRows("The archive holds no header line.")
    header = header_row.raw_line

    # Replace archived headers with blank lines, which readers skip, so that a header-only archive
    # still produces a file.
    mismatch = F.raise_error(
        F.concat(F.lit(f"Expected the header {header} but found "), line)
    )
    body = F.when(~is_header, line).when(line == header, "").otherwise(mismatch)
    is_first_row = F.monotonically_increasing_id() % _PARTITION_ID_STRIDE == 0
    content = F.concat(F.when(is_first_row, header + "\n").otherwise(""), line)

    path = scratch_path(lines_df.sparkSession, "csv")
    output_df = spread(lines_df.select(body.alias("raw_line"))).select(content)
    output_df.write.option("maxRecordsPerFile", 0).text(path)
    return path
