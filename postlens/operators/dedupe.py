"""Removing redeliveries and deleted posts, and upserting posts by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.schemas import POST_COLUMNS


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per id: the row with the earliest posted_time, unchanged.

    ``min_by`` over the rest of the row keeps an input row intact (never a mix of
    several rows); the id is the group's and is not shuffled a second time with it.
    Ids repeat only through redelivery, so no id is hot.
    """
    rest = [c for c in POST_COLUMNS if c != "id"]
    earliest = posts.groupBy("id").agg(F.min_by(F.struct(*rest), F.col("posted_time")).alias("r"))
    # An id without any posted_time has no earliest row; all its columns are null.
    return earliest.select(F.when(F.col("r").isNotNull(), F.col("id")).alias("id"),
                           *[F.col(f"r.{c}").alias(c) for c in rest])


def merge_by_id(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: per id, the latest fresh row if any, else the deduplicated existing row.

    ``fresh`` carries ``arrived_at``, ``path`` and ``line_no``; the latest
    delivery (by arrived_at, then path, then line_no) wins. Existing ids
    without a fresh row are kept by an anti join, so neither side is grouped
    together with the other.
    """
    row = F.struct(*POST_COLUMNS)
    order = F.struct("arrived_at", "path", "line_no")
    latest = (fresh.groupBy("id").agg(F.max_by(row, order).alias("r"))
              .select(*[F.col(f"r.{c}").alias(c) for c in POST_COLUMNS]))
    kept = dedupe_posts(existing.join(latest.select("id"), "id", "left_anti"))
    return kept.unionByName(latest)


def without_deleted(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """``posts`` without any row whose id is in ``deleted``; other rows unchanged, repeats kept."""
    return posts.join(deleted.select("id"), "id", "left_anti").select(posts.columns)
