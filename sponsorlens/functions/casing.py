"""Unicode case conversion that matches Python's ``str.title`` and ``str.capitalize``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED_CHAR_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def title_case(column: str) -> Column:
    """Capitalize every run of cased letters: ``osk-on-tarrow`` becomes ``Osk-On-Tarrow``.

    ``initcap`` alone starts a word only after a space.
    """
    runs = f"regexp_extract_all({column}, r'[{_CASED_CHAR_CLASS}]++|[^{_CASED_CHAR_CLASS}]++', 0)"
    return F.expr(f"array_join(transform({runs}, run -> initcap(run)), '')")


def capitalize(column: str) -> Column:
    """Capitalize the first character and lowercase the rest: ``ON HOLD`` becomes ``On hold``."""
    first_char = f"left({column}, 1)"
    # Lowercase the whole string because a letter's lowercase form can depend on the preceding one.
    return F.expr(
        f"initcap({first_char}) || substr(lower({column}), length(lower({first_char})) + 1)"
    )
