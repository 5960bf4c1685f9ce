"""Split CSV lines without a schema, to parse headers or detect rows with the wrong field count.

``from_csv`` can do neither because it needs the field count up front. The dialect is the same: comma delimiters,
optional double quotes, and backslash escapes for quotes and backslashes inside quoted fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving quotes. Lines without quotes skip the field regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. Empty fields become null, whether quoted or not."""
    unquoted = F.regexp_replace(
        F.substring(field, 2, F.length(field) - 2), r'\\(["\\])', "$1"
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
