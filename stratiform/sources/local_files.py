"""Spark reader and writer options for handling large numbers of files on a local or mounted disk.

Without its native library, Hadoop spawns a ``chmod`` process for each file and directory it creates, which takes longer
than writing a small partition. No setting disables this, so ``file:`` paths use a file system subclass that sets the same
mode with a system call. It is compiled with Janino, which ships with Spark. Other URI schemes are not affected.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from functools import cache
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

_JAVA_CLASS_NAME = "stratiform.LocalFiles"

_JAVA_SOURCE = """
package stratiform;

import java.io.IOException;
import java.nio.file.Files;
import java.nio.file.LinkOption;
import org.apache.hadoop.fs.*;
import org.apache.hadoop.fs.permission.FsPermission;

public class LocalFiles extends RawLocalFileSystem {
    public void setPermission(Path path, FsPermission permission) throws IOException {
        Integer mode = Integer.valueOf((int) permission.toShort());
        try {
            Files.setAttribute(pathToFile(path).toPath(), "unix:mode", mode, new LinkOption[0]);
        } catch (UnsupportedOperationException noModes) {
            super.setPermission(path, permission);
        } catch (java.nio.file.InvalidPathException outsideLocale) {
            super.setPermission(path, permission);
        }
    }

    // Hadoop answers "localhost" for every file, which a listing would keep in memory for each of them.
    public BlockLocation[] getFileBlockLocations(FileStatus file, long start, long length) {
        return new BlockLocation[0];
    }
}
"""

_INSTALL_LOCK = Lock()


@cache
def _install(context: SparkContext) -> None:
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_JAVA_SOURCE)
    temp_dir = tempfile.mkdtemp(prefix="stratiform-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    jar_path = f"{temp_dir}/stratiform-local-files.jar"
    with ZipFile(jar_path, "w") as archive:
        archive.writestr(
            f"{_JAVA_CLASS_NAME.replace('.', '/')}.class",
            bytes(compiler.getBytecodes()[_JAVA_CLASS_NAME]),
        )
    context._jsc.addJar(jar_path)
    # Executors pick up added JARs automatically, but the driver's Hadoop configuration keeps its original class loader.
    urls = context._gateway.new_array(jvm.java.net.URL, 1)
    urls[0] = jvm.java.io.File(jar_path).toURI().toURL()
    hadoop_conf.setClassLoader(
        jvm.java.net.URLClassLoader(urls, hadoop_conf.getClassLoader())
    )


def options(spark: SparkSession) -> dict[str, str]:
    """Return options that make one read or write in this application use the subclass and skip checksum files."""
    with _INSTALL_LOCK:
        _install(spark.sparkContext)
    return {"fs.file.impl": _JAVA_CLASS_NAME, "fs.file.impl.disable.cache": "true"}
