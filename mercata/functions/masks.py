"""Masking and detection of personal data as column expressions.

Null and empty values pass through every mask unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns of personal data, in detection order.
PATTERNS = [
    ("phone", r"1[3-9][0-9]{9}"),
    ("id_card", r"[0-9]{17}[0-9Xx]"),
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("bank_card", r"[0-9]{16,19}"),
    ("ip", r"([0-9]{1,3}\.){3}[0-9]{1,3}"),
]


def full_match(c: Column, pattern: str) -> Column:
    """The whole value matches (``\\A`` and ``\\z`` anchor the input, not lines)."""
    return c.rlike(rf"\A(?:{pattern})\z")


def _keep_empty(c: Column, masked: Column) -> Column:
    return F.when(c.isNull() | (c == ""), c).otherwise(masked)


def mask_phone(c: Column) -> Column:
    """First 3 characters, four stars, then from the 8th on."""
    return _keep_empty(c, F.concat(F.substring(c, 1, 3), F.lit("****"), F.substr(c, F.lit(8))))


def mask_id_card(c: Column) -> Column:
    """Four stars, characters 5 to 12, four stars, then from the 17th on."""
    return _keep_empty(c, F.concat(F.lit("****"), F.substring(c, 5, 8), F.lit("****"), F.substr(c, F.lit(17))))


def mask_name(c: Column) -> Column:
    """Two characters: first and a star; longer: first, a star per middle character, last."""
    n = F.length(c)
    masked = (F.when(n == 2, F.concat(F.substring(c, 1, 1), F.lit("*")))
              .when(n > 2, F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(c, -1, 1)))
              .otherwise(c))
    return _keep_empty(c, masked)


def mask_email(c: Column) -> Column:
    """Local part (before the first '@') of 2 or fewer characters: '***@domain';
    else first, '***', last, '@domain'.  No '@' at all: '***'."""
    at = F.instr(c, "@")
    local = F.substring_index(c, "@", 1)
    domain = F.substr(c, at + 1)
    masked = (F.when(at == 0, F.lit("***"))
              .when(F.length(local) <= 2, F.concat(F.lit("***@"), domain))
              .otherwise(F.concat(F.substring(local, 1, 1), F.lit("***"), F.substring(local, -1, 1), F.lit("@"),
                                  domain)))
    return _keep_empty(c, masked)


def mask_address(c: Column) -> Column:
    """First 3 characters and three stars."""
    return _keep_empty(c, F.concat(F.substring(c, 1, 3), F.lit("***")))


def mask_bank_card(c: Column) -> Column:
    """First 4, ' **** **** ', last 4."""
    return _keep_empty(c, F.concat(F.substring(c, 1, 4), F.lit(" **** **** "), F.substring(c, -4, 4)))


def mask_ip(c: Column) -> Column:
    """First two octets and '.*.*'."""
    return _keep_empty(c, F.concat(F.substring_index(c, ".", 2), F.lit(".*.*")))


def mask_hash(c: Column) -> Column:
    """First 16 hex digits of SHA-256 and three dots."""
    return _keep_empty(c, F.concat(F.substring(F.sha2(c, 256), 1, 16), F.lit("...")))


MASKS = {
    "phone": mask_phone, "id_card": mask_id_card, "email": mask_email, "bank_card": mask_bank_card,
    "ip": mask_ip, "name": mask_name, "address": mask_address, "hash": mask_hash,
}


def detect(c: Column) -> Column:
    """Name of the first pattern the whole value matches, else null."""
    out = None
    for name, pattern in reversed(PATTERNS):
        out = F.when(full_match(c, pattern), F.lit(name)).otherwise(out if out is not None else F.lit(None))
    return out


def auto_mask(c: Column) -> Column:
    """Mask by the first matching pattern; other values unchanged."""
    out = c
    for name, pattern in reversed(PATTERNS):
        out = F.when(full_match(c, pattern), MASKS[name](c)).otherwise(out)
    return out
