"""Normalization of sheet names, column names and subscriber ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, translate

# Characters with the Unicode White_Space property, which excludes the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Prefix that the provider sometimes adds to the app's id.
PROVIDER_PREFIX = "CUS_"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def safe_name(name: Column) -> Column:
    """Normalize a sheet or header name to a lowercase identifier that starts with a letter.

    ``" Amount (USD)"`` becomes ``amount_usd`` and ``"3DS?"`` becomes ``t_3ds``.
    """
    underscored = regexp_replace(strip(name), f"[{WHITE_SPACE}]+", "_")
    lowercased = translate(underscored, ascii_uppercase, ascii_lowercase)
    return regexp_replace(
        regexp_replace(lowercased, "[^a-z0-9_]", ""), r"\A(?![a-z])", "t_"
    )


def canonical_id(raw_id: Column) -> Column:
    """Trim an id, uppercase its ASCII letters and remove the provider prefix."""
    uppercased = translate(strip(raw_id), ascii_lowercase, ascii_uppercase)
    return regexp_replace(uppercased, rf"\A{PROVIDER_PREFIX}", "")
