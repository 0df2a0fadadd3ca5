"""Small file-system helpers over Hadoop's FileSystem, so that paths on any
store Spark can reach (local, HDFS, object stores) work the same way."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this package wrote earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_aside(spark: SparkSession, path: str, text: str) -> str:
    """Write a small file next to ``path`` under a name of its own."""
    written = f"{path}.{uuid.uuid4().hex}"
    fs, hpath = _fs_and_path(spark, written)
    stream = fs.create(hpath, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return written


def _rename(spark: SparkSession, source: str, target: str, option: str) -> None:
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = getattr(jvm.org.apache.hadoop.fs.Options.Rename, option)
    (fs, source_path), (_, target_path) = _fs_and_path(spark, source), _fs_and_path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source_path), fs.makeQualified(target_path), options)


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless there is one; of several writers at the same time one succeeds.

    That holds for local folders and HDFS. Object stores can't promise it.
    """
    written = _write_aside(spark, path, text)
    fs, hpath = _fs_and_path(spark, path)
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename would replace the file, a link never does.
            os.link(_fs_and_path(spark, written)[1].toUri().getPath(), hpath.toUri().getPath())
        else:
            _rename(spark, written, path, "NONE")
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        return False
    finally:
        delete(spark, written)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see either the old text or the whole new one."""
    _rename(spark, _write_aside(spark, path, text), path, "OVERWRITE")
