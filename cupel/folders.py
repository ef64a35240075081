"""Directory utilities for any file system that Spark can access."""

import re

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import instr, lit, replace, substr, url_decode, when

# By default, a file stream skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_NON_RETRYABLE_ERRORS = (
    "FileNotFoundException",
    "AccessControlException",
    "AccessDeniedException",
)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(path)
        self._files = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(input_path)
        self.uri: str = self._path.toString()

    def path_to(self, name: str) -> str:
        """Return the URI of an entry in this directory."""
        return f"{self.uri.rstrip('/')}/{name}"

    def relative(self, file_uri: Column) -> Column:
        """The path within this folder of a file URI, such as Spark's `_metadata.file_path`."""
        uri = self._path.toUri()
        prefix = f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"
        encoded = substr(file_uri, instr(file_uri, prefix) + len(prefix))
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return when(encoded.contains("%"), decoded).otherwise(encoded)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Raise if it exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def contains(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self.path_to(name)))

    def entries(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, glob: str) -> int:
        """Count the entries matching a glob without transferring their names from the JVM."""
        return len(
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.uri)}/{glob}")
            )
        )

    def files_matching(self, pattern: str) -> list[str]:
        """Return the relative file paths that contain a regex match, including hidden files.

        Recursive listing and filtering run in the JVM, so only matches are transferred to Python.
        """
        jvm = self._gateway.jvm
        java = jvm.java
        hadoop = jvm.org.apache.hadoop
        guava = jvm.com.google.common
        if self.uri.startswith("file:"):
            # Avoid Hadoop's recursive listing, which spawns a process per local file to read permissions.
            root = self._path.toUri().getPath()
            commons = jvm.org.apache.commons.io
            accept_all = commons.filefilter.TrueFileFilter.INSTANCE
            files = commons.FileUtils.listFiles(
                java.io.File(root), accept_all, accept_all
            )
            paths, prefix = files.toArray(), f"{root.rstrip('/')}/"
        else:
            status_iterator = self._files.listFiles(self._path, True)
            statuses = hadoop.util.functional.RemoteIterators.toList(
                status_iterator
            ).toArray()
            paths = hadoop.fs.FileUtil.stat2Paths(
                self._as_array_of(hadoop.fs.FileStatus, statuses)
            )
            prefix = self.path_to("")
        paths = java.util.Arrays.asList(self._as_array_of(java.lang.Object, paths))
        matches = guava.collect.Collections2.filter(
            guava.collect.Lists.transform(
                paths, guava.base.Functions.toStringFunction()
            ),
            guava.base.Predicates.containsPattern(
                rf"(?s)\A\Q{prefix}\E.*?(?:{pattern})"
            ),
        )
        joined_paths = guava.base.Joiner.on("\0").join(matches)
        return sorted(
            path.removeprefix(prefix) for path in joined_paths.split("\0") if path
        )

    def encoded_uri(self, name: str) -> str:
        """Return the percent-encoded URI of an entry."""
        return self._hadoop_path(self.path_to(name)).toUri().toString()

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path_to(name))
        ).getLength()

    def lasting_fault(self, name: str) -> str | None:
        """Return the non-retryable error from opening a file, or None if it opens. Raise transient errors."""
        is_local = self.uri.startswith("file:")
        file_system = self._files.getRawFileSystem() if is_local else self._files
        try:
            file_system.open(self._hadoop_path(self.path_to(name))).close()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in _NON_RETRYABLE_ERRORS
            ):
                raise
            return error.java_exception.toString()
        return None

    def read_bytes(self, name: str) -> bytes:
        """Read the contents of a small file in this directory."""
        stream = self._files.open(self._hadoop_path(self.path_to(name)))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to this directory. The file must not already exist."""
        stream = self._files.create(self._hadoop_path(self.path_to(name)), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        source = self.path_to(name)
        target = self.path_to(new_name)
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _as_array_of(self, element_type: JavaClass, values: JavaArray) -> JavaArray:
        """Copy values into a typed Java array, since Py4J requires an exact parameter type match."""
        typed_array = self._gateway.new_array(element_type, len(values))
        self._gateway.jvm.System.arraycopy(values, 0, typed_array, 0, len(values))
        return typed_array
