"""A recursive tree of source files as one row per whole file.

Spark's own scans pass over empty files and names that start with ``_`` or a dot.  So tasks list the tree, level by level, and
open the files that they are given; no list of files passes through the driver.  In a store that only the Hadoop client knows, the driver
lists the tree and one ``binaryFile`` scan reads its folders.  Contents are decoded by byte-order mark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fnmatch import fnmatch
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.session import checkpointed
from spanlake.sources.hadoopfs import HadoopFS, glob_literal

FILES_PER_TASK = 500
FOLDERS_PER_TASK = 100
BATCH_BYTES = 4 << 20


def decode_by_bom(content: str) -> Column:
    """Text of a binary column: UTF-8 unless a UTF-16 mark says otherwise; the mark is removed."""
    c = F.col(content)
    head3, head2 = F.hex(F.substring(c, 1, 3)), F.hex(F.substring(c, 1, 2))
    rest3, rest2 = F.expr(f"substr(`{content}`, 4)"), F.expr(f"substr(`{content}`, 3)")
    return (F.when(head3 == "EFBBBF", F.decode(rest3, "UTF-8"))
            .when(head2 == "FFFE", F.decode(rest2, "UTF-16LE"))
            .when(head2 == "FEFF", F.decode(rest2, "UTF-16BE"))
            .otherwise(F.decode(c, "UTF-8")))


def list_folders(folders: DataFrame, store: fs.FileSystem, wanted: Sequence[str]) -> DataFrame:
    """(path, is_folder) of the folders and the ``wanted`` files that lie directly in the folders named in ``path``."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = [(f.path, f.type == fs.FileType.Directory) for f in store.get_file_info(fs.FileSelector(folder))
                         if f.type == fs.FileType.Directory
                         or f.type == fs.FileType.File and any(fnmatch(f.base_name.lower(), p) for p in wanted)]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()),
                                                  pa.array([d for _, d in found], pa.bool_())], ["path", "is_folder"])

    return folders.select("path").mapInArrow(entries, "path string, is_folder boolean")


def open_files(paths: DataFrame, store: fs.FileSystem) -> DataFrame:
    """(path, content) of the files named in ``path``, opened by the tasks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, contents, size = [], [], 0
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path) as stream:
                    contents.append(stream.read())
                names.append(path)
                size += len(contents[-1])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], ["path", "content"])
                    names, contents, size = [], [], 0
            if names:
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], ["path", "content"])

    return paths.select("path").mapInArrow(read, "path string, content binary")


def opened_tree(spark: SparkSession, store: fs.FileSystem, top: str, wanted: Sequence[str]) -> DataFrame:
    """(path, content) of the ``wanted`` files below ``top``, listed and opened by the tasks."""
    folders, waiting, files, levels = spark.createDataFrame([(top,)], "path string"), 1, 0, []
    while waiting:
        found = checkpointed(list_folders(folders.repartition(1 + waiting // FOLDERS_PER_TASK), store, wanted))
        levels.append(found.where("not is_folder"))
        folders = found.where("is_folder")
        waiting, here = found.agg(F.count_if("is_folder"), F.count_if(~F.col("is_folder"))).first()
        files += here
    return open_files(reduce(DataFrame.unionByName, levels).repartition(1 + files // FILES_PER_TASK), store)


def scanned_tree(spark: SparkSession, files: HadoopFS, root: str, wanted: Sequence[str]) -> DataFrame:
    """(path, content) of the ``wanted`` files below ``root``, listed by the driver and read by Spark's scan."""
    listed = [(p, n) for p, n in files.list_files(root) if any(fnmatch(p.rsplit("/", 1)[-1].lower(), pat) for pat in wanted)]
    hidden = [p for p, n in listed if n > 0 and p.rsplit("/", 1)[-1][0] in "_."]
    if hidden:
        raise ValueError(f"files with hidden names can't be read from this store: {hidden[0]}")
    folders = sorted({p.rsplit("/", 1)[0] for p, n in listed if n > 0})
    empty = spark.createDataFrame([(p, b"") for p, n in listed if n == 0], "path string, content binary")
    if not folders:
        return empty
    name = F.lower(F.regexp_extract("path", r"([^/]*)$", 1))
    like = [name.like(pat.replace("%", r"\%").replace("_", r"\_").replace("*", "%").replace("?", "_")) for pat in wanted]
    scan = spark.read.format("binaryFile").load([glob_literal(f) for f in folders])
    return empty.unionByName(scan.filter(reduce(Column.__or__, like)).select("path", "content"))


def read_source_tree(spark: SparkSession, root: str, patterns: Sequence[str] = ("*.sql", "*.sqlproj")) -> DataFrame:
    """(path relative to ``root``, decoded content) for every file matching ``patterns``, in any case."""
    files = HadoopFS(spark, root)
    base = files.qualified(root).rstrip("/")
    wanted = [p.lower() for p in patterns]
    scheme, _, rest = base.partition(":")
    try:
        # A local path is plain text, not an address with escaped signs.
        store, top = (fs.LocalFileSystem(), "/" + rest.lstrip("/")) if scheme == "file" else fs.FileSystem.from_uri(base)
    except (pa.ArrowInvalid, OSError):
        top, found = base, scanned_tree(spark, files, root, wanted)
    else:
        found = opened_tree(spark, store, top, wanted)
    return found.select(F.expr(f"substr(path, {len(top.rstrip('/')) + 2})").alias("path"), decode_by_bom("content").alias("content"))
