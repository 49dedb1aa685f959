"""Words, folds and column helpers shared by the text operators.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z
read as a-z. Python code works on the UTF-8 bytes, where one ``translate`` and
one ``split`` give the words; Spark expressions use the same definition.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.session import work_dir

# What stands between words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Letters of scripts without spaces between words: Thai and Lao, kana, and Chinese characters.
UNSPACED = r"[\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF]"
_UNSPACED_BYTES = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]|[\xe4-\xe9][\x80-\xbf][\x80-\xbf]")
_UNSPACED_LEAD = re.compile(rb"[\xe0\xe3-\xe9]")
# Rows of an Arrow batch of whole texts.
BATCH_TEXTS = 1_000
# Texts that are copied out of an Arrow batch at once.
SLICE_ROWS = 200
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def spaced_words(text: bytes) -> bytes:
    """The text with A-Z lower-cased and every other separator byte as a space."""
    return text.translate(_WORD_BYTES)


def word_list(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return text.translate(_WORD_BYTES).split()


def letters_apart(text: bytes) -> bytes:
    """A UTF-8 text with spaces around each letter of scripts that set none between words."""
    return _UNSPACED_BYTES.sub(rb" \g<0> ", text) if _UNSPACED_LEAD.search(text) else text


def letters_apart_column(text: Column) -> Column:
    """The same for a text column."""
    return F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, copied a few at a time; null is empty."""
    for start in range(0, len(column), SLICE_ROWS):
        for value in column.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist():
            yield value or b""


def words_column(text: Column) -> Column:
    """The words of a text as an array with their case kept; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def ascii_lower(text: Column) -> Column:
    """A-Z read as a-z; all other characters stay."""
    return F.translate(text, _UPPER, _UPPER.lower())


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls into one of ``folds`` parts; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def few_texts_at_once(spark: SparkSession) -> None:
    """Let Python get the session's rows ``BATCH_TEXTS`` at a time: whole texts are long, and tasks share memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then read it as often as they need, and a lost executor does
    not lose it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
