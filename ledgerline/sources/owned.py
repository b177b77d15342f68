"""Changes to a table that a streaming query writes.

Readers of such a table go by the stream's own list of files, in ``_spark_metadata``, whose latest
part names every file of the table (``start_table_stream`` asks for that). A change writes its new
files first, which no reader sees yet, and then replaces that one part in a single rename. So a
reader sees the table before the change or after it, and the stream goes on from its checkpoint.

Files that a change takes off the list stay in their folders, for readers that began before it. The
storage's own rules for old files may remove them. A stream that reads the table takes new files
for new rows, so only tables without such readers should be changed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

#: After so many micro-batches Spark writes the list of files as a whole.
LIST_INTERVAL = "spark.sql.streaming.fileSink.log.compactInterval"


@contextmanager
def whole_list(spark: SparkSession) -> Iterator[None]:
    """Streams started inside write their whole list of files with every micro-batch."""
    before = spark.conf.get(LIST_INTERVAL)
    spark.conf.set(LIST_INTERVAL, "1")
    try:
        yield
    finally:
        spark.conf.set(LIST_INTERVAL, before)


class OwnedTable:
    """The files of a table that a streaming query writes to ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.store = self._place(self.path).getFileSystem(self.conf)

    def _place(self, path: str):
        return self.hadoop.Path(path)

    def _latest(self) -> tuple[int, str]:
        folder = self._place(f"{self.path}/_spark_metadata")
        names = [f.getPath().getName() for f in self.store.listStatus(folder)] if self.store.exists(folder) else []
        parts = [(int(n.removesuffix(".compact")), n) for n in names if n.removesuffix(".compact").isdigit()]
        if not parts:
            raise ValueError(f"no streaming query has written to {self.path}")
        number, name = max(parts)
        if not name.endswith(".compact"):
            raise ValueError(f"the stream to {self.path} doesn't write whole lists of files; restart it with {LIST_INTERVAL}=1")
        return number, f"{self.path}/_spark_metadata/{name}"

    def _listed(self, part: str) -> tuple[str, list[dict]]:
        lines = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        stream = self.store.open(self._place(part))
        try:
            version, *rest = lines.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()
        return version, [json.loads(line) for line in rest]

    def files(self) -> list[dict]:
        """What the list says of every file: among others ``path``, a URI, and ``size``."""
        return self._listed(self._latest()[1])[1]

    def rows_of(self, files: Collection[str], schema) -> DataFrame:
        """The rows of some of the table's files, with the partition columns."""
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[unquote(f) for f in files])

    def change(self, rows: DataFrame, partition_cols: Sequence[str] = (), without: Collection[str] = ()) -> None:
        """Add ``rows`` to the table and take the files ``without`` off it, in one step for every reader."""
        run = uuid.uuid4().hex[:12]
        staging = f"{self.path}/_adding-{run}"
        writer = rows.write.partitionBy(*partition_cols) if partition_cols else rows.write
        writer.parquet(staging)
        added, root = [], self._place(staging).toUri().getPath() + "/"
        found = self.store.listFiles(self._place(staging), True)
        while found.hasNext():
            file = found.next()
            if not file.getPath().getName().startswith("part-"):
                continue
            folder, _, name = file.getPath().toUri().getPath().split(root, 1)[1].rpartition("/")
            target = self._place(f"{self.path}/{folder}/{MERGED}{run}-{name}" if folder else f"{self.path}/{MERGED}{run}-{name}")
            self.store.mkdirs(target.getParent())
            if not self.store.rename(file.getPath(), target):
                raise OSError(f"could not move {file.getPath()} to {target}")
            status = self.store.getFileStatus(target)
            added.append({"path": status.getPath().toUri().toString(), "size": status.getLen(), "isDir": False, "modificationTime": status.getModificationTime(),
                          "blockReplication": status.getReplication(), "blockSize": status.getBlockSize(), "action": "add"})
        self.store.delete(self._place(staging), True)
        self._relist(run, added, set(without))

    def _relist(self, run: str, added: list[dict], without: set[str]) -> None:
        done = None
        while done != (latest := self._latest()[0]):  # again if the stream has listed more files meanwhile
            part = self._latest()[1]
            version, listed = self._listed(part)
            new = {f["path"] for f in added}
            kept = [f for f in listed if f["path"] not in without and f["path"] not in new]
            draft = self._place(f"{self.path}/_spark_metadata/.{run}.tmp")
            out = self.store.create(draft, True)
            out.write(bytearray("\n".join([version, *[json.dumps(f, separators=(",", ":")) for f in kept + added]]).encode()))
            out.close()
            jvm = self.spark.sparkContext._jvm
            how = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
            how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.store.getUri(), self.conf).rename(draft, self._place(part), how)
            done = latest


#: Names of files that a change has written begin so.
MERGED = "whole-"
