"""Title normalisation for subjects and link-dump titles."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_subject(title: Column | str) -> Column:
    """A typed title as matched against page titles: every '_' becomes a space.

    Nothing else changes: no trimming, no case folding.
    """
    return F.translate(F.col(title) if isinstance(title, str) else title, "_", " ")


def normalize_link_title(raw: Column | str, lossless: bool = False) -> Column:
    r"""Turn the text between the quotes of a SQL dump tuple into a link title.

    Default (the master table's convention), in order: '_' becomes a space,
    every \\" is deleted, every \\' becomes ', and a final \\\\ becomes \;
    other backslashes stay. So double quotes are lost and links to titles that
    hold them miss their page.

    lossless=True: '_' becomes a space, then every backslash-escaped
    character is replaced by that character.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    spaced = F.translate(c, "_", " ")
    if lossless:
        return F.regexp_replace(spaced, r"(?s)\\(.)", "$1")
    no_dquote = F.replace(spaced, F.lit('\\"'), F.lit(""))
    squote = F.replace(no_dquote, F.lit("\\'"), F.lit("'"))
    return F.regexp_replace(squote, r"\\\\\z", r"\\")


def upper_first(title: Column | str) -> Column:
    """The title with its first character upper-cased, as the wiki software
    stores titles by default; the rest is kept as typed."""
    c = F.col(title) if isinstance(title, str) else title
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), c.substr(F.lit(2), F.length(c)))
