"""A small JSON state on a shared file system that is replaced in one step.

Each change writes the whole state as a new numbered file, which appears under its name only when
it is complete. A name can be taken once, so of two writers that change the same state one
starts over from the other's result.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_NAME = re.compile(r"/(\d{12})\.json$")
_KEPT = 20


class State:
    """The JSON state in ``folder``. Of the files that this object wrote itself, the newest ones are kept."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self.folder, self._written = spark.sparkContext._jvm, folder.rstrip("/"), []
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._new_array = spark.sparkContext._gateway.new_array
        self._files = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def read(self) -> tuple[int, dict]:
        """Number and content of the newest state; 0 and an empty one if there is none."""
        found = self._files.globStatus(self._path("*.json")) or []
        number = max((int(m[1]) for s in found if (m := _NAME.search(s.getPath().toString()))), default=0)
        if not number:
            return 0, {}
        stream = self._files.open(self._path(f"{number:012}.json"))
        try:
            return number, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def change(self, changed: Callable[[dict], dict | None]) -> dict:
        """Replace the state by what ``changed`` makes of it and return the state that then holds.

        ``changed`` may run several times and must not alter its argument. None leaves the state as it is.
        """
        while True:
            number, old = self.read()
            new = changed(old)
            if new is None:
                return old
            if self._claim(number + 1, json.dumps(new, separators=(",", ":"))):
                return new

    def _claim(self, number: int, text: str) -> bool:
        draft, target = self._path(f"_{uuid.uuid4().hex}"), self._path(f"{number:012}.json")
        stream = self._files.create(draft, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._new_array(rename, 1)
        options[0] = rename.NONE  # fails where the name is taken
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf)
        try:
            context.rename(self._files.makeQualified(draft), self._files.makeQualified(target), options)
        except Py4JJavaError as error:
            self._files.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        self._written.append(target)
        while len(self._written) > _KEPT:
            self._files.delete(self._written.pop(0), False)
        return True
