"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one  two\tTHREE\n",
    "no break here\x1f ÀÉ İ ΣΑΣ é ́x \x00",
    "漢字とかな 🙂🙂 ▁literal <|endoftext|> it's 12.5%",
    "a b a b a b c\na b a b a b c\n \n \n#*$%&|<>",
    "x" * 5000,
]
# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "page",
    "site",
    "score",
    "kept",
    "count",
    "dropped",
    "common",
    "node",
    "rank",
    "a.b",
]

_FUNCTION_WORDS = "the of and to a in is that it for was on with as by at".split()
_SYLLABLES = "ba ne ri to lu ka mi so de va pe gu".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random sentences in which about a third of the words are function words."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        function_word = rng.choices(
            _FUNCTION_WORDS, [1 / rank for rank in range(1, 17)]
        )[0]
        word = (
            function_word
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts).strip().capitalize()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    texts: list,
    lang: str | None = "en",
    source: str | None = "web",
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, source, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())
