"""Text normalization for comparisons that ignore formatting differences."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, translate

from plumbline.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName, *, remove: str = "") -> Column:
    """Lowercase A-Z and delete the characters in `remove`.

    Other letters are unchanged, so the result doesn't depend on the locale or Unicode version.
    """
    return translate(text, ascii_uppercase + remove, ascii_lowercase)


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Lowercase A-Z and trim trailing spaces to match a case-insensitive warehouse collation."""
    return ascii_lower(rtrim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is empty or contains only spaces."""
    return rtrim(text) == ""
