"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import WHITE_SPACE, wrap_rows_in_struct, fingerprint, let
from tillhouse.operators.joins import size_aware_join, splittable_join
from tillhouse.operators.rows import first_per_key
from tillhouse.session import materialize
from tillhouse.sources.folders import Folder

_BYTES_PER_KEY = 128


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    count_copies: bool = True,
    removed_column: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that occur on at least ``min_pages`` and more than ``max_ratio`` of a site's pages.

    ``site`` identifies the host, e.g. ``urls.extract_host(F.col("url"))``; rows with a null site are grouped as one
    site. Text is split on line feeds, and lines are compared after trimming whitespace. A line counts once per page,
    and blank lines are always kept. Every row counts as a page, even if it has no text. If ``count_copies`` is false,
    pages are deduplicated by site and text before counting, so a frequently crawled page isn't mistaken for boilerplate.

    All rows and columns are preserved. Null text stays null, and text with every line removed becomes an empty string.
    If ``removed_column`` is given, that column holds the number of lines removed.

    Only line hashes are shuffled, after map-side aggregation. Texts are shuffled only if the measured size of the
    removals table is too large to broadcast.
    """
    site = F.col(site) if isinstance(site, str) else site
    text = F.col("text").cast("string")
    wrapped = wrap_rows_in_struct(
        docs,
        F.xxhash64(site).alias("site"),
        text.alias("text"),
        fingerprint(site, text).alias("page"),
    )
    with Folder.temporary(docs.sparkSession, "lines") as temp_folder:
        pages = temp_folder.store(
            wrapped.select(
                "site", "page", F.transform(_split_lines(), _line_key).alias("lines")
            )
        )
        pages_to_count = (
            pages if count_copies else first_per_key(pages, ["page"], ["site"])
        )
        boilerplate = temp_folder.store(
            _find_boilerplate_lines(pages_to_count, max_ratio, min_pages)
        )
        lines = pages.select("page", F.posexplode("lines").alias("place", "line"))
        matches = size_aware_join(
            lines, boilerplate, "line", "inner", _BYTES_PER_KEY * boilerplate.count()
        )
        removals = materialize(
            matches.groupBy("page").agg(F.collect_set("place").alias("dropped"))
        )
    (size_bytes,) = removals.agg(
        F.zeroifnull(F.sum(_BYTES_PER_KEY + 4 * F.size("dropped")))
    ).first()

    row = F.col("row").withField(
        "text",
        F.when(F.isnull("dropped"), F.col("text")).otherwise(
            let(_split_lines(), _rest)
        ),
    )
    if removed_column:
        row = row.withField(
            removed_column, F.zeroifnull(F.array_size("dropped")).cast("long")
        )
    return (
        size_aware_join(wrapped, removals, "page", "left", size_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", fingerprint("site", trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    lines = pages.select(
        "site", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
    )
    repeated_lines = (
        lines.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    line_stats = splittable_join(repeated_lines, site_totals, "site", "inner")
    return line_stats.filter(F.col("count") / F.col("site_pages") > max_ratio).select(
        "line"
    )


def _rest(lines: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )
