"""Text normalisation expressions for channel and product labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters after which a new word starts when title-casing a channel label,
# besides any Unicode whitespace:  [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -
WORD_DELIMITERS = r"""[](){}/|\<>!?@"^#$&~_,.:;*%+-"""

UNKNOWN_CHANNEL = "Unknown"

_TRIM = r"(?U)^\s+|\s+$"


def _regex_class(chars: str) -> str:
    return "".join("\\" + c if c in r"[]\^-" else c for c in chars)


def trim_unicode(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, no-break spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _TRIM, "")


def title_case(col: Column | str, delimiters: str = WORD_DELIMITERS) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    The text is cut into alternating runs of delimiters and word characters;
    each run is re-cased and the runs are joined back, all inside the JVM.
    """
    c = F.col(col) if isinstance(col, str) else col
    cls = r"\s" + _regex_class(delimiters)
    runs = F.regexp_extract_all(c, F.lit(f"(?U)[{cls}]+|[^{cls}]+"), 0)
    recased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(recased, "")


def normalize_channel(col: Column | str, delimiters: str = WORD_DELIMITERS) -> Column:
    """Reporting label of a raw channel text.

    NULL, empty or blank text becomes ``Unknown``; anything else is trimmed of
    Unicode whitespace and title-cased, so ``' ppc '`` gives ``Ppc`` and
    ``paid-search`` gives ``Paid-Search``.
    """
    trimmed = trim_unicode(col)
    return (F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN_CHANNEL))
            .otherwise(title_case(trimmed, delimiters)))


def product_key(col: Column | str) -> Column:
    """Grouping key of a product name: trimmed, inner whitespace runs made one
    space, lower-cased; NULL or empty gives ``unknown``."""
    squeezed = F.regexp_replace(trim_unicode(col), r"(?U)\s+", " ")
    return F.when(squeezed.isNull() | (squeezed == ""), F.lit("unknown")).otherwise(F.lower(squeezed))


def normalize_channel_sql(col: str, delimiters: str = WORD_DELIMITERS) -> str:
    """The same normalisation as :func:`normalize_channel`, as Spark SQL text
    (used by the published SQL views)."""
    cls = r"\s" + _regex_class(delimiters)
    trimmed = f"regexp_replace({col}, r'{_TRIM}', '')"
    runs = f"regexp_extract_all({trimmed}, r'(?U)[{cls}]+|[^{cls}]+', 0)"
    recased = f"transform({runs}, r -> concat(upper(substring(r, 1, 1)), lower(substring(r, 2))))"
    return (f"CASE WHEN {trimmed} IS NULL OR {trimmed} = '' THEN '{UNKNOWN_CHANNEL}' "
            f"ELSE array_join({recased}, '') END")
