"""Tables that grow by whole commits, on any file system with an atomic rename.

A table is a folder. Each commit writes its rows to a new folder under ``data`` and then
renames a small file into ``versions``, which lists the data folders that now count. So a
reader sees all of a commit or nothing, and a run that stops halfway leaves folders that
no version lists; running it again completes the table. Nothing is deleted here: earlier
versions stay readable until someone removes their folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """The table in the folder ``path``; it exists from its first commit on."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _latest(self) -> int:
        """The number of the newest version, 0 if there is none."""
        folder = self._fs.Path(f"{self.path}/versions")
        files = folder.getFileSystem(self._conf)
        if not files.exists(folder):
            return 0
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def folders(self) -> list[str]:
        """The data folders of the newest version, oldest first."""
        version = self._latest()
        if not version:
            return []
        listed = self._spark.read.text(f"{self.path}/versions/{version:010d}", wholetext=True).first()[0]
        return [f"{self.path}/data/{name}" for name in listed.split()]

    def read(self, schema: str) -> DataFrame:
        """All rows of the newest version; none before the first commit."""
        folders = self.folders()
        return self._spark.read.schema(schema).parquet(*folders) if folders else self._spark.createDataFrame([], schema)

    def append(self, rows: DataFrame) -> None:
        """Commit ``rows`` beside those of the newest version."""
        self._commit(rows, keep=True)

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` in place of those of the newest version, from which they may be read."""
        self._commit(rows, keep=False)

    def _commit(self, rows: DataFrame, keep: bool) -> None:
        version, before = self._latest(), self.folders()
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/data/{name}")
        self._publish(version + 1, [*(folder.rsplit("/", 1)[1] for folder in before if keep), name])

    def _publish(self, version: int, names: list[str]) -> None:
        """Make ``names`` the table's data folders, unless another run has published that version."""
        draft, final = self._fs.Path(f"{self.path}/versions/_draft-{names[-1]}"), self._fs.Path(f"{self.path}/versions/{version:010d}")
        out = draft.getFileSystem(self._conf).create(draft)
        try:
            out.write("\n".join(names).encode())
        finally:
            out.close()
        # Unlike FileSystem.rename, this fails if the version exists.
        no_options = self._spark.sparkContext._gateway.new_array(self._fs.Options.Rename, 0)
        self._fs.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, final, no_options)
