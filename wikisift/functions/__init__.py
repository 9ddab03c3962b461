"""Column expressions shared by the jobs. All run inside the JVM."""

from wikisift.functions.contributors import contributor_kind, is_human, is_human_name
from wikisift.functions.text import bad_utf8_byte_count, drop_invalid_utf8, strip_trailing_cr
from wikisift.functions.timefmt import epoch_seconds, month_of
from wikisift.functions.titles import normalize_link_title, normalize_subject

__all__ = [
    "bad_utf8_byte_count", "contributor_kind", "drop_invalid_utf8", "epoch_seconds",
    "is_human", "is_human_name", "month_of", "normalize_link_title", "normalize_subject",
    "strip_trailing_cr",
]
