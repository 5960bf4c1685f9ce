"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replace nulls with empty strings and alias it as ``text``."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash. A 64-bit hash would collide across the lines or documents of a large corpus.

    The result is a string because Spark's set functions take quadratic time on arrays of structs or binary values.
    """
    return F.concat(F.hex(F.xxhash64(*columns)), F.hex(F.xxhash64(F.lit(1), *columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns. This blocks predicate pushdown, so Spark doesn't recompute it for each filter."""
    return F.inline(F.array(struct))


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``, independent of other rows and of partitioning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def wrap_rows_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and select ``columns`` alongside it, avoiding name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)
