"""Text normalization for matching manually entered IDs and addresses."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
