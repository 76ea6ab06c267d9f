"""Normalising account names, principal names and mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_key(c: str | Column) -> Column:
    """Comparable account name: lower-cased and trimmed, without a leading ``domain\\``,
    without an ``@suffix`` and without one trailing ``$`` (machine accounts)."""
    x = F.lower(F.trim(_col(c)))
    x = F.regexp_replace(x, r"^[^\\]*\\", "")
    x = F.regexp_replace(x, "@.*$", "")
    return F.regexp_replace(x, r"\$$", "")


def principal_user(c: str | Column) -> Column:
    """User part of a principal name: lower-cased, trimmed, text before ``@``."""
    return F.substring_index(F.lower(F.trim(_col(c))), "@", 1)


def folded_key(c: str | Column) -> Column:
    """Case- and padding-insensitive key for names compared loosely."""
    return F.lower(F.trim(_col(c)))


def mail_local_part(c: str | Column) -> Column:
    """Local part of a mail address, trimmed and lower-cased."""
    return F.substring_index(F.lower(F.trim(_col(c))), "@", 1)


def is_blank(c: str | Column) -> Column:
    """True for null, empty or all-space text."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def is_resource_account(title: str | Column = "title", dn: str | Column = "dn") -> Column:
    """Resource (room, equipment) accounts: title ``Resource`` or placed under ``OU=Resources``."""
    by_title = F.coalesce(_col(title) == "Resource", F.lit(False))
    by_unit = F.coalesce(F.lower(_col(dn)).contains("ou=resources"), F.lit(False))
    return by_title | by_unit
