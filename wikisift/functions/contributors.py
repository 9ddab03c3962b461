"""The rule that tells human contributors from bots, anonymous and system edits."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Sentinels of the master history for absent values.
MISSING_ID = -911
MISSING_NAME = "No name"
# Account used by the wiki software itself for automatic conversions; the
# match is exact and case-sensitive.
CONVERSION_SCRIPT = "script de conversion"


def is_human_name(username: Column | str) -> Column:
    """Name part of the rule: not the 'No name' sentinel, not exactly the
    conversion script, and 'bot' nowhere in the lower-cased name.

    A null name is not human.
    """
    u = F.col(username) if isinstance(username, str) else username
    return F.coalesce(
        (u != F.lit(MISSING_NAME)) & (u != F.lit(CONVERSION_SCRIPT))
        & ~F.lower(u).contains("bot"),
        F.lit(False))


def is_human(username: Column | str, contributor_id: Column | str) -> Column:
    """A revision is human when its contributor id is not -911 and its name
    passes is_human_name. A null id is not human."""
    i = F.col(contributor_id) if isinstance(contributor_id, str) else contributor_id
    return F.coalesce(i != F.lit(MISSING_ID), F.lit(False)) & is_human_name(username)


def contributor_kind(username: Column | str, contributor_id: Column | str,
                     contributor_ip: Column | str) -> Column:
    """'anonymous' (an ip is stored), 'human', 'bot' ('bot' in the lower-cased
    name) or 'other' (deleted contributors, the conversion script)."""
    u = F.col(username) if isinstance(username, str) else username
    ip = F.col(contributor_ip) if isinstance(contributor_ip, str) else contributor_ip
    return (F.when(ip.isNotNull(), F.lit("anonymous"))
            .when(is_human(u, contributor_id), F.lit("human"))
            .when(F.coalesce(F.lower(u).contains("bot"), F.lit(False)), F.lit("bot"))
            .otherwise(F.lit("other")))
