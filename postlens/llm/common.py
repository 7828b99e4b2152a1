"""Helpers shared by the training-text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from postlens.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later stages read the files, so losing an executor never repeats the work above.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_as_bytes(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string array."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def in_parts(texts: list[str | None], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """A batch of texts in parts of bounded size, each with at least one whole text; NULL
    becomes empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


class WordValues(dict):
    """Word -> value, computed once per distinct word.

    It is emptied when it holds ``most`` words and skips words over ``longest``
    characters, so its memory is bounded whatever the texts hold; values never change.
    """

    def __init__(self, compute: Callable[[Any], Any], most: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage and the folder's path in it."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))
