"""Code tables that turn status codes into readable reasons, and the lookup that applies them.

Codes are stored in their normalised form (trimmed, lower-case hex). Each table is an
ordered list of (code, meaning); when a code is listed twice the first meaning wins.
Lookups compile to a literal map inside the generated code, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows status codes of logons and accounts, by the names of the NTSTATUS definitions.
NTSTATUS = {
    "0xc000005e": "STATUS_NO_LOGON_SERVERS",
    "0xc0000062": "STATUS_INVALID_ACCOUNT_NAME",
    "0xc0000064": "STATUS_NO_SUCH_USER",
    "0xc000006a": "STATUS_WRONG_PASSWORD",
    "0xc000006d": "STATUS_LOGON_FAILURE",
    "0xc000006f": "STATUS_INVALID_LOGON_HOURS",
    "0xc0000070": "STATUS_INVALID_WORKSTATION",
    "0xc0000071": "STATUS_PASSWORD_EXPIRED",
    "0xc0000072": "STATUS_ACCOUNT_DISABLED",
    "0xc0000133": "STATUS_TIME_DIFFERENCE_AT_DC",
    "0xc000015b": "STATUS_LOGON_TYPE_NOT_GRANTED",
    "0xc0000193": "STATUS_ACCOUNT_EXPIRED",
    "0xc0000224": "STATUS_PASSWORD_MUST_CHANGE",
    "0xc0000225": "STATUS_NOT_FOUND",
    "0xc0000234": "STATUS_ACCOUNT_LOCKED_OUT",
    "0xc0000371": "STATUS_NO_SECRETS",
}

# Kerberos error codes, by the names of RFC 4120, section 7.5.9.
KERBEROS_ERRORS = {
    "0x1": "KDC_ERR_NAME_EXP",
    "0x2": "KDC_ERR_SERVICE_EXP",
    "0x3": "KDC_ERR_BAD_PVNO",
    "0x4": "KDC_ERR_C_OLD_MAST_KVNO",
    "0x5": "KDC_ERR_S_OLD_MAST_KVNO",
    "0x6": "KDC_ERR_C_PRINCIPAL_UNKNOWN",
    "0x7": "KDC_ERR_S_PRINCIPAL_UNKNOWN",
    "0x8": "KDC_ERR_PRINCIPAL_NOT_UNIQUE",
    "0x9": "KDC_ERR_NULL_KEY",
    "0xa": "KDC_ERR_CANNOT_POSTDATE",
    "0xb": "KDC_ERR_NEVER_VALID",
    "0xc": "KDC_ERR_POLICY",
    "0xd": "KDC_ERR_BADOPTION",
    "0xe": "KDC_ERR_ETYPE_NOSUPP",
    "0xf": "KDC_ERR_SUMTYPE_NOSUPP",
    "0x10": "KDC_ERR_PADATA_TYPE_NOSUPP",
    "0x11": "KDC_ERR_TRTYPE_NOSUPP",
    "0x12": "KDC_ERR_CLIENT_REVOKED",
    "0x13": "KDC_ERR_SERVICE_REVOKED",
    "0x14": "KDC_ERR_TGT_REVOKED",
    "0x15": "KDC_ERR_CLIENT_NOTYET",
    "0x16": "KDC_ERR_SERVICE_NOTYET",
    "0x17": "KDC_ERR_KEY_EXPIRED",
    "0x18": "KDC_ERR_PREAUTH_FAILED",
    "0x19": "KDC_ERR_PREAUTH_REQUIRED",
    "0x1f": "KRB_AP_ERR_BAD_INTEGRITY",
    "0x20": "KRB_AP_ERR_TKT_EXPIRED",
    "0x21": "KRB_AP_ERR_TKT_NYV",
    "0x22": "KRB_AP_ERR_REPEAT",
    "0x23": "KRB_AP_ERR_NOT_US",
    "0x24": "KRB_AP_ERR_BADMATCH",
    "0x25": "KRB_AP_ERR_SKEW",
    "0x26": "KRB_AP_ERR_BADADDR",
    "0x27": "KRB_AP_ERR_BADVERSION",
    "0x28": "KRB_AP_ERR_MSG_TYPE",
    "0x29": "KRB_AP_ERR_MODIFIED",
    "0x2a": "KRB_AP_ERR_BADORDER",
    "0x2c": "KRB_AP_ERR_BADKEYVER",
    "0x2d": "KRB_AP_ERR_NOKEY",
    "0x2e": "KRB_AP_ERR_MUT_FAIL",
    "0x30": "KRB_AP_ERR_METHOD",
    "0x31": "KRB_AP_ERR_BADSEQ",
    "0x32": "KRB_AP_ERR_INAPP_CKSUM",
    "0x3c": "KRB_ERR_GENERIC",
    "0x3d": "KRB_ERR_FIELD_TOOLONG",
}


# Every status a logon event may carry, whichever event reports it.
STATUS_REASONS = list((KERBEROS_ERRORS | NTSTATUS).items())

# Cloud sign-in error codes that interrupt rather than fail a sign-in (MFA prompts, consent, device checks).
SIGNIN_INTERRUPT_CODES = [
    50058, 50140, 51006, 50059, 65001, 52004, 50055, 50144, 50072, 50074,
    16000, 16001, 16003, 50127, 50125, 50129, 50143, 81010, 81014, 81012,
]

# ERP session status letters and their meanings.
SESSION_STATUS = [
    ("n", "Normal"),
    ("u", "Unknown user"),
    ("c", "Illegal combination of user and client"),
    ("s", "Check user status"),
    ("p", "Illegal password"),
    ("m", "Check password parameters"),
    ("x", "Password expired"),
    ("e", "Not allowed to logon at this time (too early)"),
    ("l", "Not allowed to logon at this time (too late)"),
]

# Report outcome numbers.
REPORT_OUTCOME = [(0, "OK"), (1, "Warning"), (2, "Error")]


def first_wins(pairs: Iterable[tuple]) -> list[tuple]:
    """Drop later repeats of a code so that the first listed meaning wins."""
    seen, out = set(), []
    for code, meaning in pairs:
        if code not in seen:
            seen.add(code)
            out.append((code, meaning))
    return out


def code_map(pairs: Iterable[tuple]) -> Column:
    """A literal map column from code to meaning (first meaning wins)."""
    flat = []
    for code, meaning in first_wins(pairs):
        flat += [F.lit(code), F.lit(meaning)]
    return F.create_map(*flat)


def decode(c: Column, pairs: Iterable[tuple], default: Column | str | None = None) -> Column:
    """Meaning of the code in ``c``; ``default`` (a column or text) when unknown or null."""
    found = F.try_element_at(code_map(pairs), c)
    if default is None:
        return found
    return F.coalesce(found, default if isinstance(default, Column) else F.lit(default))


def normalized_code(c: str | Column) -> Column:
    """Status code as compared: trimmed and lower-cased."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(x))


def sql_case(expr: str, pairs: Iterable[tuple], default_sql: str) -> str:
    """The same lookup written as a SQL ``CASE`` (used by the SQL statements that state what a report returns)."""
    def q(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    whens = " ".join(f"WHEN {q(code)} THEN {q(meaning)}" for code, meaning in first_wins(pairs))
    return f"(CASE {expr} {whens} ELSE {default_sql} END)"
