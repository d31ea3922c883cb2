"""Column expressions that clean dump values.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_nul(c: Column | str) -> Column:
    """Remove every U+0000 character and nothing else.

    Texts without one, nearly all, are returned as they are; ``translate``
    would copy each character.
    """
    return F.replace(_col(c), F.lit(NUL), F.lit(""))


def epoch_seconds(raw: Column | str) -> Column:
    """Epoch text to whole seconds.

    NULL or ``''`` gives 0; a number or numeric string gives its value
    truncated toward zero (``'1.6725E9'`` gives 1672500000, ``'-1.9'`` gives
    -1); anything else gives NULL, which callers treat as a bad epoch.
    """
    c = _col(raw)
    number = c.try_cast("decimal(38,9)").try_cast("bigint")
    return F.when(c.isNull() | (c == ""), F.lit(0).cast("bigint")).otherwise(number)


def strip_type_prefix(c: Column | str) -> Column:
    """Keep the second ``_``-separated part (``t3_abc`` -> ``abc``).

    Values without ``_`` are returned unchanged; ``a_b_c`` gives ``b`` and
    ``t1_`` gives ``''``.
    """
    c = _col(c)
    return F.when(c.contains("_"), F.split_part(c, F.lit("_"), F.lit(2))).otherwise(c)


def tsv_safe(c: Column | str) -> Column:
    """Make a value safe for an unquoted tab-separated line.

    LF, CR, tab and backslash each become one space; NUL and double quotes
    are deleted.  CRLF therefore gives two spaces.
    """
    return F.translate(_col(c), "\n\r\t\\\"" + NUL, "    ")


def parent_ref(c: Column | str) -> Column:
    """A stored parent id with damage from older loads undone.

    One trailing double quote is dropped (``abc"`` -> ``abc``); ``'null'``
    and ``''`` mean no parent and give NULL.
    """
    c = _col(c)
    fixed = F.when(c.endswith('"'), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.when(fixed.isNull() | (fixed == "") | (fixed == "null"), F.lit(None).cast("string")) \
        .otherwise(fixed)


def repaired_parent_id(c: Column | str) -> Column:
    """Stored parent id repaired in place: one trailing quote dropped,
    ``'null'`` becomes ``''``, NULL stays NULL, everything else unchanged."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c == "null", F.lit(""))
            .when(c.endswith('"'), c.substr(F.lit(1), F.length(c) - 1))
            .otherwise(c))


def utc_month(epoch: Column | str) -> Column:
    """``'YYYY-MM'`` of UTC epoch seconds; 0 or NULL gives NULL.

    Computed with integer civil-calendar arithmetic, so it needs no session
    time zone and accepts any 64-bit value.
    """
    s = _col(epoch)
    days = F.floor(s / F.lit(86400))
    z = days + F.lit(719468)
    era = F.floor(z / F.lit(146097))
    doe = z - era * F.lit(146097)
    yoe = F.floor((doe - F.floor(doe / 1460) + F.floor(doe / 36524) - F.floor(doe / 146096)) / 365)
    doy = doe - (F.lit(365) * yoe + F.floor(yoe / 4) - F.floor(yoe / 100))
    mp = F.floor((F.lit(5) * doy + 2) / 153)
    month = F.when(mp < 10, mp + 3).otherwise(mp - 9)
    year = yoe + era * 400 + F.when(month <= 2, 1).otherwise(0)
    digits = year.cast("string")
    text = F.concat(F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits), F.lit("-"),
                    F.lpad(month.cast("string"), 2, "0"))
    return F.when(s.isNull() | (s == 0), F.lit(None).cast("string")).otherwise(text)
