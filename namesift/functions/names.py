"""Column expressions over DNS names.

The library uses three forms of a name:

* the *stored* name, exactly as decoded (``WWW.Example.com.``);
* the *canonical* name, without trailing dots (``WWW.Example.com``);
* the *normalised* name, canonical and with A-Z lower-cased (``www.example.com``).

Every dot is treated as a label separator, even if escaped, and labels can be empty.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    instr,
    left,
    length,
    lit,
    lower,
    octet_length,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    translate,
    when,
)

DEFAULT_LEVEL = 2


def validate_level(level: int) -> int:
    """Return ``level`` if it is a non-negative integer, otherwise raise ``ValueError``."""
    if isinstance(level, bool) or not isinstance(level, int) or level < 0:
        raise ValueError(f"the level must be a non-negative integer, not {level!r}")
    return level


def canonical(stored: Column | str) -> Column:
    """Strip trailing dots from a name."""
    return rtrim(stored, lit("."))


def fold_case(text: Column | str) -> Column:
    """Lower-case ASCII letters only, following DNS name comparison rules (RFC 4343)."""
    # lower() is several times faster than translate(), but would also fold non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalised(stored: Column | str) -> Column:
    """Strip trailing dots from a name and lower-case its ASCII letters."""
    return canonical(fold_case(stored))


def labels(stored: Column | str) -> Column:
    """Split a name into labels. The root has none; the empty string has one empty label."""
    return when(_is_root(stored), array().cast("array<string>")).otherwise(
        split(canonical(stored), r"\.")
    )


def depth(stored: Column | str) -> Column:
    """Count the labels in a stored name without building an array."""
    return when(_is_root(stored), 0).otherwise(label_count(canonical(stored)))


def label_count(name: Column | str) -> Column:
    """Count the labels in a canonical name as the number of dots plus one."""
    return octet_length(name) - octet_length(replace(name, lit("."))) + 1


def last_labels(name: Column | str, count: Column | int) -> Column:
    """Return the last ``count`` labels of a canonical name, or the whole name if it has fewer."""
    return call_function("substring_index", name, lit("."), -lit(count))


def is_deeper_than(stored: Column | str, level: int) -> Column:
    """Check whether the name has strictly more than ``level`` labels."""
    if validate_level(level) == 0:
        return ~_is_root(stored)
    first_labels = substring_index(stored, ".", level)
    return octet_length(first_labels) < octet_length(canonical(stored))


def suffix(stored: Column | str, level: int = DEFAULT_LEVEL) -> Column:
    """Return the last ``level`` labels, or null if the name has ``level`` labels or fewer."""
    return when(is_deeper_than(stored, level), last_labels(canonical(stored), level))


def subdomain(name: Column | str, name_suffix: Column | str) -> Column:
    """Strip ``name_suffix`` and the preceding dot from a canonical name."""
    return left(name, length(name) - length(name_suffix) - 1)


def parent(name: Column | str) -> Column:
    """Strip the first label from a canonical name, which must have at least two labels."""
    return substr(name, instr(name, ".") + 1)


def _is_root(stored: Column | str) -> Column:
    return (octet_length(stored) > 0) & (canonical(stored) == "")
