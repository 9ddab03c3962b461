"""Batch ingest of the raw dumps into the master lake.

Each job writes two tables below its output folder: the master table and
a quarantine of the inputs that could not be read, keyed by their chunk or
line number. Both are written through lake.write_table, so each appears
whole or not at all. Run again with resume=True after a stop: tables that
were completed are kept as they are and only the missing ones are written,
so nothing is lost or written twice. The tables of other dump files are never
taken for those of this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.sources import history_dump, lake, pagelinks_dump
from wikisift.sources.lake import DEFAULT_RECORDS_PER_FILE


def ingest_history(chunks: DataFrame, out: str, fmt: str = "parquet",
                   records_per_file: int = DEFAULT_RECORDS_PER_FILE,
                   resume: bool = False) -> dict[str, str]:
    """Parse history chunks into <out>/history and <out>/history_quarantine.

    The parse runs once: both tables are written from one stored copy of it."""
    spark = chunks.sparkSession
    hist_path, bad_path = f"{out}/history", f"{out}/history_quarantine"
    lake.claim(chunks, out, "history", resume)
    todo_hist = not (resume and lake.path_exists(spark, hist_path))
    todo_bad = not (resume and lake.path_exists(spark, bad_path))
    if todo_hist or todo_bad:
        parsed = lake.kept(history_dump.parse_chunks(chunks), "parsed-history")
    if todo_bad:
        bad = parsed.where(F.col("reason").isNotNull()).select("chunk_no", "dump_file", "reason")
        lake.write_table(bad, bad_path, "parquet", None, records_per_file)
    if todo_hist:
        lake.write_history(history_dump.shape_history(parsed).drop("chunk_no"), hist_path, fmt, records_per_file)
    return {"history": hist_path, "quarantine": bad_path}


def ingest_pagelinks(lines: DataFrame, out: str, lossless: bool = False, fmt: str = "parquet",
                     records_per_file: int = DEFAULT_RECORDS_PER_FILE,
                     resume: bool = False) -> dict[str, str]:
    """Parse link-dump lines into <out>/pagelinks and <out>/pagelinks_quarantine (the
    statements with invalid bytes or a malformed body), from one stored copy of
    the split statements."""
    spark = lines.sparkSession
    links_path, bad_path = f"{out}/pagelinks", f"{out}/pagelinks_quarantine"
    lake.claim(lines, out, "pagelinks", resume)
    todo_links = not (resume and lake.path_exists(spark, links_path))
    todo_bad = not (resume and lake.path_exists(spark, bad_path))
    if todo_links or todo_bad:
        stmts = lake.kept(pagelinks_dump.pagelinks_statements(lines).drop("body"), "split-statements")
    if todo_bad:
        lake.write_table(pagelinks_dump.bad_statements(stmts), bad_path, "parquet", None, records_per_file)
    if todo_links:
        lake.write_pagelinks(pagelinks_dump.statement_links(stmts, lossless), links_path, fmt, records_per_file)
    return {"pagelinks": links_path, "quarantine": bad_path}


def fill_shared_tier(chunks: DataFrame, lines: DataFrame, root: str, tier: str = "full", pages: int = 100,
                     statements: int = 10, fmt: str = "parquet", records_per_file: int = DEFAULT_RECORDS_PER_FILE,
                     resume: bool = False) -> None:
    """Parse both dumps into the shared folder <root>/<tier> (see lake.write_shared), and
    what can't be read into <root>/quarantine/<tier>/revisions and .../pagelinks.

    The test tier holds the first good pages and the first pagelinks statements only."""
    folder, quarantine = f"{root.rstrip('/')}/{lake.check_tier(tier)}", f"{root.rstrip('/')}/quarantine/{tier}"
    spark = chunks.sparkSession
    lake.claim(chunks, folder, "revisions", resume)
    lake.claim(lines, folder, "pagelinks", resume)
    if tier == "test":
        chunks, lines = first_pages(chunks, pages), pagelinks_dump.first_statements(lines, statements)
    parsed = lake.kept(history_dump.parse_chunks(chunks), "parsed-history")
    stmts = lake.kept(pagelinks_dump.pagelinks_statements(lines).drop("body"), "split-statements")
    bad_pages = parsed.where(F.col("reason").isNotNull()).select("chunk_no", "dump_file", "reason")
    for table, bad in (("revisions", bad_pages), ("pagelinks", pagelinks_dump.bad_statements(stmts))):
        if not (resume and lake.path_exists(spark, f"{quarantine}/{table}")):
            lake.write_table(bad, f"{quarantine}/{table}", records_per_file=records_per_file)
    lake.write_shared(history_dump.shape_history(parsed), root, tier, "revisions", fmt, records_per_file, resume)
    lake.write_shared(pagelinks_dump.statement_links(stmts), root, tier, "pagelinks", fmt, records_per_file, resume)


def first_pages(chunks: DataFrame, n: int) -> DataFrame:
    """The chunks up to the n-th good page by chunk_no, or all if there are fewer.

    Only the lowest chunk numbers are parsed, and more of them only where too many of
    those were bad, so a small tier of a huge dump costs little more than finding them."""
    numbers = history_dump.page_chunks(chunks).select("chunk_no")
    tried = n + n // 10 + 10
    while True:
        lowest = numbers.orderBy("chunk_no").limit(tried)
        parsed = history_dump.parse_chunks(chunks.join(F.broadcast(lowest), "chunk_no", "left_semi"))
        parsed_count, good = parsed.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull())).first()
        if good >= n:
            last = parsed.where(F.col("reason").isNull()).select("chunk_no").orderBy("chunk_no").limit(n) \
                .agg(F.max("chunk_no")).first()[0]
            return chunks.where(F.col("chunk_no") <= F.lit(last))
        if parsed_count < tried:
            return chunks
        tried *= 4


def history_test_tier(chunks: DataFrame, n: int) -> DataFrame:
    """History rows of the first n good page chunks by chunk_no, whatever the partitioning."""
    return history_dump.read_history_dump(first_pages(chunks, n))


def pagelinks_test_tier(lines: DataFrame, n: int) -> DataFrame:
    """Link rows of the first n pagelinks INSERT statements by line_no."""
    return pagelinks_dump.read_pagelinks_dump(pagelinks_dump.first_statements(lines, n))


def build_history_test_tier(chunks: DataFrame, n: int, root: str, fmt: str = "parquet",
                            records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> str:
    """Write the history test tier at <root>/test/history, apart from full."""
    return lake.write_history(history_test_tier(chunks, n), lake.table_path(root, "test", "history"),
                              fmt, records_per_file)


def build_links_test_tier(lines: DataFrame, n: int, root: str, fmt: str = "parquet",
                          records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> str:
    """Write the link test tier at <root>/test/pagelinks, apart from full."""
    return lake.write_pagelinks(pagelinks_test_tier(lines, n), lake.table_path(root, "test", "pagelinks"),
                                fmt, records_per_file)
