"""Natural keys of canonical rows.

A row id joins its key parts with ``|``. A NULL part becomes the empty text
and keeps its slot, and nothing is escaped, so a child id embeds its parent
id and every foreign key can be computed without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pkey(*parts) -> Column:
    """Join key parts with '|', a NULL part as empty text.

    ``concat_ws`` would drop NULL parts and shift the slots, so the parts are
    coalesced first.
    """
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def after_first_separator(col) -> Column:
    """Text after the first '|' (a user id ``source|uid`` gives ``uid``).

    An id without a separator gives the empty text.
    """
    c = _col(col)
    pos = F.instr(c, KEY_SEPARATOR)
    return F.when(pos > 0, F.substr(c, pos + 1)).otherwise(F.when(c.isNotNull(), F.lit("")))


def after_last_separator(col) -> Column:
    """Text after the last '|' (a repository id ``source|org|name`` gives ``name``)."""
    return F.substring_index(_col(col), KEY_SEPARATOR, -1)


def epoch_key_part(ts) -> Column:
    """A timestamp as epoch milliseconds in text, used as a key part."""
    return F.unix_millis(_col(ts)).cast("string")


def category_detail_key_part(col) -> Column:
    """A category/detail object printed the way the store prints JSON keys.

    Shorter keys come first and a space follows ':' and ','; NULL fields are
    left out, so ``{"detail": "B", "category": "A"}``.
    """
    c = _col(col)
    detail = F.when(c.getField("detail").isNotNull(),
                    F.concat(F.lit('"detail": '), F.to_json(F.array(c.getField("detail"))).substr(2, 1 << 30)))
    category = F.when(c.getField("category").isNotNull(),
                      F.concat(F.lit('"category": '), F.to_json(F.array(c.getField("category"))).substr(2, 1 << 30)))
    # to_json of a one-element array is '["x"]'; strip the brackets.
    detail = F.regexp_replace(detail, r"\]$", "")
    category = F.regexp_replace(category, r"\]$", "")
    body = F.concat_ws(", ", detail, category)
    return F.when(c.isNull(), None).otherwise(F.concat(F.lit("{"), body, F.lit("}")))
