"""List, watch, read, hash and write individual files on the executors, as DataFrame rows.

A file's ``name`` is its path relative to a folder, with no restriction on prefix or characters.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.relational import spread, with_columns
from tablegate.sources import file_tasks
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import materialize

cloudpickle.register_pickle_by_value(file_tasks)

# Leaves room for an id and a suffix within the 255-byte file name limit.
_MAX_NAME_LENGTH = 180

# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10


def safe_name(text: Column) -> Column:
    """Percent-encode text into a name that every file system and reader accepts.

    Only the ``.csv`` extension is preserved, because Spark infers compression from some others.
    """
    encoded = F.regexp_replace(F.url_encode(text), r"\.(?!csv\z)", "%2E")
    for char in "*_":
        encoded = F.replace(encoded, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.right(encoded, F.lit(_MAX_NAME_LENGTH))


def is_file_name(text: Column) -> Column:
    """Check whether text is a valid file name without encoding."""
    return text.rlike(r"\A(?!\.\.?\z)[^/\x00]+\z") & (F.octet_length(text) <= 255)


def list_files(folder: Location, pattern: str = "*") -> DataFrame:
    """List the ``name``, ``size_bytes`` and ``modified_ns`` of matching files, non-recursively.

    The location may also be a single file, or may not exist. The result is materialized.
    """
    list_fn = partial(file_tasks.list_folder, folder.arrow_uri(), pattern)
    single_partition_df = folder.spark.range(1, numPartitions=1)
    return materialize(
        single_partition_df.mapInArrow(list_fn, file_tasks.LISTING_SCHEMA)
    )


def watch_files(folder: Location, pattern: str = "*") -> DataFrame:
    """Stream the full ``list_files`` result as one micro-batch whenever the listing changes."""
    source = file_tasks.FolderSource
    folder.spark.dataSource.register(source)
    options = {"address": folder.arrow_uri(), "pattern": pattern}
    return folder.spark.readStream.format(source.name()).options(**options).load()


def read_files(files_df: DataFrame, folder: Location, largest_kept: int) -> DataFrame:
    """Return the ``sha256`` and ``content`` of each file in a materialized listing.

    The listing needs ``name`` and ``size_bytes``. Files are read in blocks, and content is omitted
    for those larger than ``largest_kept`` bytes. A file that cannot be opened, has changed size
    since it was listed or is not UTF-8 gets a ``read_error`` instead.
    """
    spark = files_df.sparkSession
    listing_df = files_df.select("name", "size_bytes")
    num_files, cost_bytes = listing_df.selectExpr(
        "count(*)", f"sum(size_bytes + {_FILE_OPEN_COST_BYTES})"
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        (cost_bytes or 0) // _max_partition_bytes(spark),
    )
    read_fn = partial(file_tasks.read_whole, folder.arrow_uri(), largest_kept)
    return listing_df.repartition(max(min(num_tasks, num_files), 1)).mapInArrow(
        read_fn, file_tasks.CONTENTS_SCHEMA
    )


def hash_files(folder: Location, pattern: str = "*") -> DataFrame:
    """Return the ``name``, ``size_bytes`` and ``sha256`` of matching files of any size."""
    hashed_df = read_files(list_files(folder, pattern), folder, largest_kept=0)
    return hashed_df.select("name", "size_bytes", "sha256")


def read_lines(files_df: DataFrame, folder: Location) -> DataFrame:
    """Read the ``text`` of each line of the listed files, distributing byte ranges across tasks.

    Lines are ordered within each ``file`` and ``split``, the start offset of the byte range.
    """
    split_bytes = _max_partition_bytes(files_df.sparkSession)
    offsets_expr = f"explode(sequence(0L, size_bytes - 1, {split_bytes}L)) AS split"
    splits_df = files_df.selectExpr(
        "name AS file", "size_bytes AS file_size", offsets_expr
    )
    max_tasks = files_df.sparkSession.conf.get("spark.sql.files.maxPartitionNum", None)
    num_tasks = min(splits_df.count() + 1, int(max_tasks or 1 << 20))
    read_fn = partial(file_tasks.read_lines, folder.arrow_uri(), split_bytes)
    return splits_df.repartition(num_tasks).mapInArrow(read_fn, file_tasks.LINES_SCHEMA)


def with_contents(files_df: DataFrame, folder: str, **path_exprs: str) -> DataFrame:
    """Add a column per keyword with the text of the file, if any, at its path under ``folder``."""
    folder_uri = Location(files_df.sparkSession, folder).arrow_uri()
    paths_df = with_columns(files_df, path_exprs)
    return paths_df.mapInArrow(
        partial(file_tasks.read_texts, folder_uri, list(path_exprs)), paths_df.schema
    )


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` as UTF-8 to its ``name``, and materialize the other columns."""
    write_fn = partial(
        file_tasks.write_whole, _ensure_folder_uri(files_df.sparkSession, folder)
    )
    return materialize(
        spread(files_df).mapInArrow(write_fn, files_df.drop("content").schema)
    )


def write_in_parts(parts_df: DataFrame, folder: str, header: str) -> None:
    """Write one file of any size per ``name``: the header, then ``text`` ordered by ``place``."""
    sorted_df = (
        parts_df.repartition("name")
        .sortWithinPartitions("name", "place")
        .select("name", "text")
    )
    write_fn = partial(
        file_tasks.write_in_parts,
        _ensure_folder_uri(parts_df.sparkSession, folder),
        header,
    )
    sorted_df.mapInArrow(write_fn, "name string").write.format("noop").mode(
        "append"
    ).save()


def _ensure_folder_uri(spark: SparkSession, folder: str) -> str:
    location = Location(spark, folder)
    location.make_folder()
    return location.arrow_uri()


def _max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
