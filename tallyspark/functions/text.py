"""Text expressions: Unicode-aware trimming, list splitting and names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.  Written so that both Java regular expressions and RE2 accept it.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same characters one by one, for trimming without a regular expression.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Texts whose only white space can be the plain space.
PRINTABLE_ASCII = r"\A[ -~]*\z"
OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"
DOUBLE_WHITE_SPACE = rf"{WHITE_SPACE_CLASS}{{2}}"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def rstrip_ws(col: Column | str) -> Column:
    """Remove trailing Unicode white space (a carriage return included)."""
    return F.rtrim(_col(col), F.lit(WHITE_SPACE))


def split_items(col: Column | str) -> Column:
    """Split a ';' list, keeping empty items, and strip every item.

    Cutting off plain spaces is several times faster than looking for every
    kind of white space, and is all that most lists need.
    """
    col = _col(col)
    items = F.split(col, ";", -1)
    return F.when(col.rlike(PRINTABLE_ASCII), F.transform(items, lambda item: F.trim(item))) \
        .otherwise(F.transform(items, strip_ws))


def first_name(name: Column | str) -> Column:
    """The name up to its first space, or the whole name."""
    return F.get(F.split(_col(name), " ", 2), 0)


def last_name(name: Column | str) -> Column:
    """Everything after the first space of the name, '' if it has none."""
    return F.coalesce(F.get(F.split(_col(name), " ", 2), 1), F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """first_name, plus a space and last_name when last_name is not ''."""
    last = _col(last)
    return F.concat(_col(first), F.when(last != "", F.concat(F.lit(" "), last)).otherwise(F.lit("")))


def _match_key(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).casefold().split())


@F.pandas_udf(T.StringType())
def match_key(text: pd.Series) -> pd.Series:
    """NFC form, case-folded, white space runs collapsed, outer space removed.

    Spark has no Unicode normalization function, so this small helper runs
    in Arrow batches on the executors.
    """
    return text.map(_match_key)


@F.pandas_udf(T.BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    """True where the text equals its Unicode NFC form."""
    return text.map(lambda v: None if v is None else unicodedata.is_normalized("NFC", v))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
