"""A status table from which deleted posts and withdrawn points vanish, earlier versions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.operators.notices import DELETE, after_notices, offending, standing_notices
from tagstream.schemas import NOTICE, STATUS
from tagstream.sources.statuses import event_stream, status_stream
from tagstream.streaming.merging import id_part
from tagstream.streaming.tables import create_table, has_batch, newest_parts, read_table, replace_parts

STANDING = "kind string, user_id bigint, status_id bigint"

#: Parts into which notices on authors are dealt; those on posts follow the posts' ids.
AUTHOR_PARTS = 16


def _file_system(spark: SparkSession, path: str):
    """The storage that holds a path, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


class ReplacedParts:
    """The parts of a table that this run wrote and has since replaced.

    They are erased when the next batch starts, so readers have the time of a
    batch to finish, or by :meth:`erase` once the job has stopped.
    """

    def __init__(self, table: str) -> None:
        self.table = table
        self._live: dict[int, str] = {}
        self._replaced: list[str] = []

    def note(self, folders: dict[int, str]) -> None:
        """Take in where a batch wrote its parts; an empty name means that a part has no rows left."""
        for part, folder in folders.items():
            if before := self._live.pop(part, None):
                self._replaced.append(f"{self.table}/{before}/part={part}")
            if folder:
                self._live[part] = folder

    def erase(self, spark: SparkSession) -> None:
        while self._replaced:
            storage, place = _file_system(spark, self._replaced[-1])
            storage.delete(place, True)
            self._replaced.pop()


def earlier_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders beside the current table that may still hold erased posts, for the table's owner to delete.

    A run erases only what it wrote itself; these are left by earlier runs or
    by batches that failed.  Call it while no job writes the table.
    """
    live = {f"{last['folder']}/part={part}" for part, last in newest_parts(spark, table).items()}
    storage, pattern = _file_system(spark, f"{table}/batch-*/part=*")
    found = [f.getPath().toString() for f in storage.globStatus(pattern) or ()]
    return sorted(f for f in found if "/".join(f.rsplit("/", 2)[1:]) not in live)


def _parts(rows: DataFrame, name: str) -> set[int]:
    return {r["part"] for r in rows.select(id_part(name).alias("part")).distinct().collect()}


def erasing_writer(
    spark: SparkSession,
    statuses: str,
    notices: str,
    table: str,
    standing: str,
    checkpoint: str,
    replaced: ReplacedParts,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Land statuses in ``table`` and do what notices demand, whichever comes first (not yet started).

    ``standing`` keeps the notices for copies that land later.  It is written
    first; taking notices in twice changes nothing, and the statuses of a batch
    appear all at once, so a batch that runs again loses and repeats nothing.
    A notice on an author reads ids, authors and points of all earlier posts, but
    only parts that hold something to remove are written anew.
    """
    for path in (table, standing):
        create_table(spark, path)
    on_author = -1 - F.pmod(F.xxhash64("user_id"), F.lit(AUTHOR_PARTS))
    notice_part = F.when(F.col("kind") == DELETE, id_part("status_id")).otherwise(on_author).alias("part")

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        replaced.erase(session)
        if has_batch(session, table, batch_id):
            return
        posts = batch.filter("status is not null").select("status.*")
        told = standing_notices(batch.filter("status is null"))
        touched = {r["part"] for r in told.select(notice_part).distinct().collect()}
        if touched and not has_batch(session, standing, batch_id):
            merged = standing_notices(read_table(session, standing, STANDING, touched).unionByName(told))
            replace_parts(merged.withColumn("part", notice_part).repartitionByRange("part", "status_id"), standing, batch_id)

        changed = _parts(posts, "id")
        if touched:
            reached = None if min(touched) < 0 else touched
            changed |= _parts(offending(read_table(session, table, STATUS, reached), told), "id")
        if changed:
            known = read_table(session, standing, STANDING, changed | set(range(-AUTHOR_PARTS, 0)))
            rows = after_notices(read_table(session, table, STATUS, changed).unionByName(posts), known)
            replaced.note(replace_parts(rows.withColumn("part", id_part("id")).repartitionByRange("part", "id"), table, batch_id, changed))

    landed = status_stream(spark, statuses, max_files_per_trigger=max_files_per_trigger).select(F.struct("*").alias("status"))
    told = event_stream(spark, notices, NOTICE, max_files_per_trigger).select("kind", "user_id", "status_id")
    both = landed.unionByName(told, allowMissingColumns=True)
    return both.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
