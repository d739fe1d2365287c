"""Text exports of topic payloads and record dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as text lines, in the DataFrame's order.

    A null value is written as an empty line.  Text with newlines stays as
    it is, so such a value spans several lines of the file.
    """
    df.select(F.coalesce(F.col(column), F.lit("")).alias("value")).write.mode("errorifexists").text(path)
