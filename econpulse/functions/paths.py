"""Lexical normalization and checks for file paths. Paths read from rows are never opened."""

import posixpath

from pyspark.sql import Column
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column


def _apply_path_segment(kept: Column, segment: Column) -> Column:
    parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
    return (
        F.when(segment.isin("", "."), kept)
        .when(segment == "..", parent)
        .otherwise(F.concat(kept, F.array(segment)))
    )


def normalize_path(pointer: ColumnOrName) -> Column:
    """Resolve empty, `.` and `..` segments in an absolute path; null if it is not absolute."""
    pointer = as_column(pointer)
    needs_normalizing = (
        pointer.contains("//") | pointer.contains("/.") | pointer.endswith("/")
    )
    segments = F.aggregate(
        F.split(pointer, "/"), F.array().cast("array<string>"), _apply_path_segment
    )
    resolved = F.concat(F.lit("/"), F.array_join(segments, "/"))
    return F.when(
        pointer.startswith("/"), F.when(needs_normalizing, resolved).otherwise(pointer)
    )


def path_in_root(path: ColumnOrName, root: str) -> Column:
    """Check whether a normalized path equals or is under `root`. False for a null path."""
    prefix = posixpath.normpath(root).rstrip("/") + "/"
    return F.coalesce(F.concat(path, F.lit("/")).startswith(prefix), F.lit(False))


def pointer_in_root(pointer: ColumnOrName, root: str) -> Column:
    """Normalize a raw path and check whether it equals or is under `root`."""
    return path_in_root(normalize_path(pointer), root)
