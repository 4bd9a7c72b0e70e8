"""Text expressions: workbook header names and typed what-if requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, tab and no-break space included.
UNICODE_SPACE = r"(?U)\s"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_header(raw: str | Column) -> Column:
    """Normalised column name of a printed sheet header.

    Lower-case, newlines to single blanks, outer blanks removed; `plant state` becomes
    `state`; a month header containing `netgen` and no `_` has each run of blanks
    replaced by `_` (`NETGEN\\nJANUARY` gives `netgen_january`).
    """
    name = F.trim(F.regexp_replace(F.lower(_col(raw)), r"\r?\n", " "))
    name = F.when(name == "plant state", F.lit("state")).otherwise(name)
    return (F.when(name.contains("netgen") & ~name.contains("_"),
                   F.regexp_replace(name, " +", "_"))
            .otherwise(name))


def is_kept_header(name: str | Column) -> Column:
    """Whether the generation ingest keeps a normalised column."""
    n = _col(name)
    return n.rlike("^net.*gen") | n.contains("aer fuel type code") | n.contains("state")


def request_fields(query: str | Column) -> Column:
    """Split a typed request into its fields (array of upper-case strings).

    With a comma, every white-space character is deleted and the text is split on
    commas; otherwise it is split on runs of white space, ignoring outer blanks.
    NULL text gives NULL.
    """
    q = _col(query)
    comma_fields = F.split(F.upper(F.regexp_replace(q, UNICODE_SPACE, "")), ",", -1)
    trimmed = F.regexp_replace(q, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    blank_fields = F.split(F.upper(trimmed), rf"{UNICODE_SPACE}+", -1)
    return F.when(q.contains(","), comma_fields).otherwise(blank_fields)
