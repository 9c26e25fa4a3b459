"""Text rules of the pipeline as Spark Column expressions.

* Lower-casing is Spark's ``lower``: full Unicode, locale-free (``İ`` becomes
  ``i̇`` and a word-final ``Σ`` becomes ``ς``).
* Tokens are split on the space character only.  Tabs, newlines and
  punctuation stay inside tokens, so ``great!`` never matches ``great``.
* Lower-casing never creates or removes a space, so lower-casing the whole text
  and then splitting gives the same tokens as splitting first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATOR = " "


def lowered(text: Column | str) -> Column:
    return F.lower(F.col(text) if isinstance(text, str) else text)


def tokens(text: Column | str) -> Column:
    """Array of the text's space-separated pieces, empty pieces included.

    Keeping empty pieces keeps positions aligned with the split; callers that
    need tokens drop the empty ones after numbering.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, TOKEN_SEPARATOR, -1)


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD and null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(col.cast("string"))


def format_stamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` with trailing fraction zeros cut, one digit kept.

    ``00:00:00.120`` gives ``00:00:00.12`` and ``.000`` gives ``.0``, as
    ``java.sql.Timestamp.toString`` prints millisecond stamps.
    """
    return F.regexp_replace(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS"), "0{1,2}$", "")


def parse_stamp(text: Column, offset: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.f`` (1-3 fraction digits) written at UTC ``offset``.

    ``offset`` is like ``+01:00``.  ``.89`` means 890 ms.  Returns null for text
    that does not have exactly that shape or is not a real date and time.
    """
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}\z")
    padded = F.concat(F.rpad(text, 23, "0"), F.lit(" " + offset))
    return F.when(shaped, F.try_to_timestamp(padded, F.lit("yyyy-MM-dd HH:mm:ss.SSS XXX")))


def decimal_count(text: Column) -> Column:
    """A base-10 integer of 0 or more as a bigint, else null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def signed_count(text: Column) -> Column:
    """A base-10 integer, possibly negative, as a bigint, else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
