"""Large models that the Python workers of an executor share."""

from __future__ import annotations

import mmap
import os
import pickle
import tempfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Arrays start at multiples of so many bytes.
ALIGNED = 64


class Mapped:
    """A value whose NumPy arrays lie in a file that Spark copies to every executor.

    Python functions that hold it stay small. Each worker maps the file instead
    of keeping arrays of its own, so an executor holds them once. They are
    read-only. The file stays with the session until it ends.
    """

    def __init__(self, spark: SparkSession, value: object):
        arrays: list[pickle.PickleBuffer] = []
        self.rest = pickle.dumps(value, protocol=5, buffer_callback=arrays.append)
        self.parts = []
        with tempfile.NamedTemporaryFile(prefix="mapped-", dir=SparkFiles.getRootDirectory(), delete=False) as file:
            for array in arrays:
                with array.raw() as held:
                    self.parts.append((file.tell(), file.tell() + held.nbytes))
                    file.write(held)
                file.write(bytes(ALIGNED - file.tell() % ALIGNED))
        self.name = os.path.basename(file.name)
        spark.sparkContext.addFile(file.name)

    def get(self) -> object:
        """The value, in a Python function that runs on an executor."""
        with open(SparkFiles.get(self.name), "rb") as file:
            held = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        return pickle.loads(self.rest, buffers=[held[start:end] for start, end in self.parts])
