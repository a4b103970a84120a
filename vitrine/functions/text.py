"""Text cleaning for product and customer names and state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Courtesy titles removed from the start of a customer name, exactly in this
# case and only when followed by white space.
TITLES = ("Sr.", "Sra.", "Srta.", "Dr.", "Dra.")


def _title_pattern(titles: tuple[str, ...]) -> str:
    alternatives = "|".join(t.replace(".", r"\.") for t in titles)
    return rf"^(?:{alternatives})\s+"


def clean_text(col: Column) -> Column:
    """Strip leading and trailing space characters only; tabs stay."""
    return F.trim(col)


def starts_with_title(col: Column, titles: tuple[str, ...] = TITLES) -> Column:
    """True when the value starts with one of ``titles`` followed by white space."""
    return F.coalesce(col.rlike(_title_pattern(titles)), F.lit(False))


def normalize_name(col: Column, titles: tuple[str, ...] = TITLES) -> Column:
    """Drop one leading title, strip spaces, then capitalise each word.

    ``initcap`` splits words on spaces only, so 'ANA-MARIA' gives 'Ana-maria'.
    NULL stays NULL.
    """
    return F.initcap(F.trim(F.regexp_replace(col, _title_pattern(titles), "")))


def normalize_state(col: Column) -> Column:
    """Upper-case a state code without trimming it."""
    return F.upper(col)
