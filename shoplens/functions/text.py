"""Column expressions for text fields: missing markers, log fields and word matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's tables write a missing text value either as SQL NULL or as this four-letter text.
MISSING_TEXT = "null"

# The raw search log is tab-separated; the query is the third field (0-based index 2)
# and the user the second.
LOG_SEPARATOR = "\t"
QUERY_FIELD = 2
USER_FIELD = 1

# Words are the maximal runs of letters and decimal digits.
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str, marker: str = MISSING_TEXT) -> Column:
    """The value, or NULL when it is NULL or exactly ``marker`` (case-sensitive, untrimmed)."""
    return F.nullif(_col(c), F.lit(marker))


def is_missing(c: Column | str, marker: str = MISSING_TEXT) -> Column:
    """True when the value is NULL or exactly ``marker``; never NULL itself."""
    return present(c, marker).isNull()


def split_field(value: Column | str, index: int, sep: str = LOG_SEPARATOR) -> Column:
    """Field ``index`` (0-based) of ``value`` split at every ``sep``, or NULL when absent.

    Trailing empty fields are kept (``a\\tb\\t`` has three fields), and a short line gives
    NULL instead of an index error.
    """
    pattern = sep if len(sep) == 1 and sep not in r".$|()[]{}^?*+\\" else "\\Q" + sep + "\\E"
    return F.get(F.split(_col(value), pattern, -1), index)


def words(c: Column | str) -> Column:
    """Distinct lower-case words of a text: runs of letters and digits, split at anything else."""
    runs = F.filter(F.split(_col(c), _NON_WORD), lambda w: w != F.lit(""))
    return F.array_distinct(F.transform(runs, F.lower))  # split first: lower case can add signs to a letter


def word_match(c: Column | str, query: str) -> Column:
    """True when the text shares at least one word with ``query``, both split by :func:`words`.

    NULL text gives NULL, which a filter treats as no match.
    """
    return F.arrays_overlap(words(c), words(F.lit(query)))


def action_stage(c: Column | str) -> Column:
    """Funnel stage of an action, trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))
