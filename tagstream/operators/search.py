"""Term search over landed statuses.

A search answers "the newest statuses carrying a term".  The landed table can
hold several rows per status id (redeliveries, refreshed counters); a status
is one id, represented by its copy with the largest retweet_count, then
favorite_count, created_at, text and geo.  Whether a status matches is decided on that copy.

Plan shape, for a table far larger than memory:

1. :func:`best_copies` groups by id.  Every row crosses the shuffle as id,
   its copy-order key and a match flag; only matching copies carry the
   columns a report asks for.  Spark runs this ``max_by`` as a
   sort-based aggregation (its buffer is not fixed-width), partial before
   the shuffle, so an id repeated many times costs one row per task.
2. A capped search (:func:`newest_matches`) carries the columns asked for of
   each match and cuts the newest ``n`` with a top-n, in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.tags import has_whole_tag
from tagstream.schemas import FLU


def copy_order() -> Column:
    """Which copy of an id represents it: the largest by these columns in turn, null lowest.

    Texts compare by code point and points by latitude, then longitude, so
    every evaluation (and any engine) picks the same copy.
    """
    return F.struct("retweet_count", "favorite_count", "created_at", "text", "geo")


def best_copies(
    statuses: DataFrame,
    term: str = FLU,
    carry: Iterable[str] = ("created_at",),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per status id whose chosen copy matches ``term``.

    Columns id, the ``carry`` columns of the chosen copy (top-level status
    columns) and the ``extra`` expressions evaluated on it.  Rows sharing an
    id are one status (see :func:`copy_order`).
    """
    fields = {c: F.col(c) for c in carry}
    fields.update(extra or {})
    matched = has_whole_tag("text", (term,))
    payload = F.struct(
        matched.alias("matched"),
        F.when(matched, F.struct(*[e.alias(n) for n, e in fields.items()])).alias("row"),
    )
    best = statuses.groupBy("id").agg(F.max_by(payload, copy_order()).alias("best"))
    return best.where(F.col("best.matched")).select("id", *[F.col(f"best.row.{n}").alias(n) for n in fields])


def search_order() -> list[Column]:
    """Search order: newest first by created_at, then id, both descending."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def newest_matches(
    statuses: DataFrame, term: str = FLU, n: int = 5000, columns: dict[str, Column] | None = None
) -> DataFrame:
    """The ``n`` newest statuses carrying ``term``, by their chosen copies.

    Fewer rows when fewer match.  Columns are those of ``statuses``, or id,
    created_at and the named ``columns`` alone; nothing else travels with a match.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    if columns is None:
        columns = {c: F.col(c) for c in statuses.columns if c not in ("id", "created_at")}
        kept = statuses.columns
    else:
        kept = ["id", "created_at", *columns]
    matches = best_copies(statuses, term, extra=columns)
    return matches.orderBy(*search_order()).limit(n).select(*kept)


def search_page(statuses: DataFrame, term: str = FLU, size: int = 15) -> DataFrame:
    """First page of a search: the ``size`` newest matching statuses with their rank.

    Columns id, created_at, text, user_id, rank (1 for the newest).  Matches
    carry these columns alone.
    """
    page = newest_matches(statuses, term, size, {"text": F.col("text"), "user_id": F.col("user.id")})
    return ranked_by_search_order(page).select("id", "created_at", "text", "user_id", "rank")


def ranked_by_search_order(rows: DataFrame) -> DataFrame:
    """Add ``rank`` (1 = newest) to an already capped set of rows."""
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*search_order())))
