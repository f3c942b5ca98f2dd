"""Access to small files and folders on any file system that Spark is configured for."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession

from tablegate.errors import StoreError


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        # Hadoop would parse the text before a colon in a bare file name as a URI scheme.
        path = re.sub(r"\A(?=[^/]*:(?!/))", "./", str(path))
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    def arrow_uri(self) -> str:
        """Return this path as a URI for Arrow's file systems, which executor tasks can use."""
        return quote(re.sub(r"\As3a:", "s3:", str(self)), safe=":/@")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create this file. An existing file is never overwritten."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: Location) -> None:
        """Rename this path; raise ``StoreError`` if the target exists or the rename fails."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StoreError(
                f"another writer has published {target}; run the job again"
            )

    def delete(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
