"""Write a table of uploads to a landing folder, byte for byte.

Uploads have a ``file_id``, a ``path`` and their ``content``. Paths are untrusted sender input, so
they must not escape the landing folder or let one upload overwrite another. Landing returns the
``file_id`` and ``path`` of each upload, with the ``name`` and ``size_bytes`` of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.operators.relational import aggregate
from tablegate.operators.skew import with_join_hint
from tablegate.sources.files import is_file_name, safe_name, write_files
from tablegate.sources.scratch import materialize

DISPLACED_UPLOADS = "displaced uploads"


def land_uploads(
    uploads: DataFrame, folder: str, name: Column | None = None
) -> DataFrame:
    """Write each upload to ``name``, which defaults to ``<file_id>_<encoded base name>``."""
    name = _unique_upload_name() if name is None else name
    size_bytes = F.octet_length("content").cast("bigint").alias("size_bytes")
    files_df = uploads.select(
        "file_id", "path", name.alias("name"), size_bytes, "content"
    )
    return write_files(files_df, folder)


def land_under_own_paths(uploads: DataFrame, folder: str) -> DataFrame:
    """Write each upload to its original path under the landing folder.

    An upload goes to the ``DISPLACED_UPLOADS`` folder instead if its path is invalid, is reused by
    a later upload, or is a parent folder of another upload.
    """
    depth_expr = "explode(sequence(1, size(split(path, '/')))) AS depth"
    prefixes_df = uploads.selectExpr("file_id", "path", depth_expr).selectExpr(
        "*", "substring_index(path, '/', depth) AS place"
    )
    prefix_summary_df = aggregate(
        prefixes_df, ["place"], file_id="max(file_id)", has_place="every(place = path)"
    )
    path_owners_df = materialize(prefix_summary_df.where("has_place").drop("place"))
    segments = F.split("path", "/")
    can_keep_path = (
        F.col("has_place")
        & F.forall(segments, is_file_name)
        & (segments[0] != DISPLACED_UPLOADS)
    )
    fallback_name = F.concat(F.lit(f"{DISPLACED_UPLOADS}/"), _unique_upload_name())
    name = F.when(can_keep_path, F.col("path")).otherwise(fallback_name)
    return land_uploads(
        uploads.join(with_join_hint(path_owners_df), "file_id", "left"), folder, name
    )


def _unique_upload_name() -> Column:
    """Build a safe, unique file name for an upload, regardless of its path."""
    return F.concat_ws("_", "file_id", safe_name(F.substring_index("path", "/", -1)))
