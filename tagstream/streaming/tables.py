"""Tables that a stream keeps current by replacing whole parts of them.

A batch writes the parts it changes to a new folder and then notes them in the
table's log, as one small file that appears at once.  Readers take the newest
noted folder of each part, so they find a complete table at any moment, also
while a batch is being written.  Folders that newer ones replaced stay until
the storage's own clean-up takes them, since a reader may still be using them.

A table belongs to one streaming checkpoint, whose batch numbers order its log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG = "part bigint, batch bigint, folder string"


def create_table(spark: SparkSession, path: str) -> None:
    """Start the table's log; a table that exists stays as it is."""
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{path}/log")


def newest_parts(spark: SparkSession, path: str) -> dict[int, Row]:
    """For each part of the table, the batch that wrote it last and the folder it stands in."""
    noted = spark.read.schema(LOG).parquet(f"{path}/log").groupBy("part")
    return {r["part"]: r["last"] for r in noted.agg(F.max(F.struct("batch", "folder")).alias("last")).collect()}


def read_table(spark: SparkSession, path: str, schema, parts: set[int] | None = None) -> DataFrame:
    """The table as the last finished batch left it, or only some ``parts`` of it."""
    newest = newest_parts(spark, path)
    folders = [
        f"{path}/{last['folder']}/part={part}"
        for part, last in newest.items()
        if last["folder"] and (parts is None or part in parts)
    ]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def has_batch(spark: SparkSession, path: str, batch: int) -> bool:
    """Whether the table already holds what this batch brought."""
    return any(last["batch"] >= batch for last in newest_parts(spark, path).values())


def replace_parts(rows: DataFrame, path: str, batch: int, parts: set[int] | None = None) -> dict[int, str]:
    """Let ``rows``, whose column ``part`` says where each belongs, take the place of those parts.

    Of ``parts``, those without a row are left empty.  Returns the folder of each
    part, an empty name for an empty part.
    """
    spark = rows.sparkSession
    folder = f"batch-{batch}-{uuid.uuid4().hex}"
    rows.write.partitionBy("part").parquet(f"{path}/{folder}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/{folder}").select("part").distinct().collect()
    folders = dict.fromkeys(parts or (), "") | {r["part"]: folder for r in written}
    if folders:
        noted = spark.createDataFrame([(part, batch, name) for part, name in folders.items()], LOG)
        noted.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return folders
