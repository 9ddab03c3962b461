"""SQL page-link dump -> master links.

Each dump line is one row; an INSERT statement holds hundreds of tuples.
Tuples are pulled out with one quote-aware regular expression in the JVM,
so a title may hold commas, parentheses and '),(' without breaking the
split. A statement whose body is not exactly a comma-separated list of
tuples is quarantined whole rather than half-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.functions.text import bad_utf8_byte_count, drop_invalid_utf8, strip_trailing_cr
from wikisift.functions.titles import normalize_link_title

PAGELINKS_INSERT_PREFIX = "INSERT INTO `pagelinks` VALUES "

# (pl_from,pl_namespace,'title',pl_from_namespace); inside the quotes a quote
# or backslash is always escaped with a backslash.
# Numbers that do not fit 64 bits make a tuple malformed.
_NUMBER = r"(-?(?:\d{1,18}|[0-8]\d{18}|9[01]\d{17}))"
TUPLE_PATTERN = rf"\({_NUMBER},{_NUMBER},'((?:[^'\\]++|\\.)*+)',{_NUMBER}\)"


def pagelinks_statements(lines: DataFrame) -> DataFrame:
    """(line_no, n_bad_bytes, body, tuples, well_formed) of pagelinks INSERT
    lines; body is the text between the prefix and the final ';'."""
    text = strip_trailing_cr(drop_invalid_utf8("line"))
    stmts = lines.select("line_no", bad_utf8_byte_count("line").alias("n_bad_bytes"),
                         text.alias("text")) \
        .where(F.col("text").startswith(PAGELINKS_INSERT_PREFIX))
    body = F.regexp_replace(F.expr(f"substring(text, {len(PAGELINKS_INSERT_PREFIX) + 1})"),
                            ";\\z", "")
    with_body = stmts.select("line_no", "n_bad_bytes", body.alias("body"),
                             F.col("text").endswith(";").alias("terminated"))
    tuples = F.regexp_extract_all(F.col("body"), F.lit(TUPLE_PATTERN), 0)
    return with_body.select(
        "line_no", "n_bad_bytes", "body", tuples.alias("tuples"),
        (F.col("terminated") & (F.array_join(tuples, ",") == F.col("body"))
         & (F.size(tuples) > 0)).alias("well_formed"))


def explode_insert_tuples(lines: DataFrame) -> DataFrame:
    """(line_no, tuple_no, pl_from, pl_namespace, raw_title, pl_from_namespace)
    for every tuple of every well-formed pagelinks statement."""
    return statement_tuples(pagelinks_statements(lines))


def statement_tuples(stmts: DataFrame) -> DataFrame:
    """explode_insert_tuples for statements that are split already."""
    exploded = stmts.where("well_formed").select("line_no", F.posexplode("tuples").alias("pos", "t"))
    part = lambda i: F.regexp_extract(F.col("t"), TUPLE_PATTERN, i)
    return exploded.select(
        "line_no", (F.col("pos") + 1).cast("int").alias("tuple_no"),
        part(1).cast("bigint").alias("pl_from"),
        part(2).cast("bigint").alias("pl_namespace"),
        part(3).alias("raw_title"),
        part(4).cast("bigint").alias("pl_from_namespace"))


def read_pagelinks_dump(lines: DataFrame, lossless: bool = False) -> DataFrame:
    """Master link rows, one per tuple, repeats kept, all namespaces."""
    return statement_links(pagelinks_statements(lines), lossless)


def statement_links(stmts: DataFrame, lossless: bool = False) -> DataFrame:
    """read_pagelinks_dump for statements that are split already."""
    raw = statement_tuples(stmts)
    return raw.select("pl_from", "pl_namespace",
                      normalize_link_title("raw_title", lossless).alias("pl_title"),
                      "pl_from_namespace")


def normalized_link_titles(lines: DataFrame) -> DataFrame:
    """(line_no, tuple_no, pl_title, pl_title_lossless) for every tuple."""
    raw = explode_insert_tuples(lines)
    return raw.select("line_no", "tuple_no",
                      normalize_link_title("raw_title").alias("pl_title"),
                      normalize_link_title("raw_title", lossless=True).alias("pl_title_lossless"))


def invalid_link_statements(lines: DataFrame) -> DataFrame:
    """(line_no, n_bad_bytes, well_formed, n_tuples) of pagelinks statements
    holding invalid bytes or a body that is not a clean tuple list."""
    return bad_statements(pagelinks_statements(lines))


def bad_statements(stmts: DataFrame) -> DataFrame:
    """invalid_link_statements for statements that are split already."""
    return stmts.where((F.col("n_bad_bytes") > 0) | ~F.col("well_formed")).select(
        "line_no", "n_bad_bytes", "well_formed",
        F.when(F.col("well_formed"), F.size("tuples").cast("bigint")).alias("n_tuples"))


def first_statements(lines: DataFrame, n: int) -> DataFrame:
    """The first n pagelinks INSERT lines by line_no (other lines do not
    count). A top-n on the line number alone: each task keeps n numbers."""
    stmts = lines.select("line_no", strip_trailing_cr(drop_invalid_utf8("line")).alias("text")) \
        .where(F.col("text").startswith(PAGELINKS_INSERT_PREFIX))
    first = stmts.select("line_no").orderBy("line_no").limit(n)
    return lines.join(first, "line_no", "left_semi")


def read_pagelinks_sql_files(spark, path: str) -> DataFrame:
    """Raw SQL link-dump files -> line rows (line_no, dump_file, line bytes).

    Lines are split on LF only, so a trailing CR stays on its line, and the
    text value is cast to binary, which keeps its bytes exactly (invalid
    UTF-8 included) for drop_invalid_utf8. line_no increases in file order
    within each file."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("value").cast("binary").alias("line"))
