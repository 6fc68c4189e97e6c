"""Column functions for run names, command-line options and URIs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    btrim,
    coalesce,
    concat,
    get,
    instr,
    lit,
    lower,
    regexp_replace,
    reverse,
    size,
    substr,
    substring_index,
    translate,
    when,
)

# Accepted values for boolean options (ASCII case-insensitive).
TRUE_STRINGS = ("yes", "true", "t", "y", "1")
FALSE_STRINGS = ("no", "false", "f", "n", "0")

# Each match in a lowercased name is replaced with a single hyphen to build a slug.
NON_SLUG_PATTERN = "[^a-z0-9-]+"


def slug(name: Column) -> Column:
    """Convert a name to a lowercase slug of a-z, 0-9 and hyphens, with no leading or trailing hyphens."""
    return btrim(regexp_replace(lower(name), NON_SLUG_PATTERN, "-"), lit("-"))


def run_name(job_name: Column, started_at: Column) -> Column:
    """Join the job slug and start time (yyyyMMddHHmmss), using a string cast to avoid time zone conversion."""
    timestamp = translate(substring_index(started_at.cast("string"), ".", 1), "-: ", "")
    return concat(slug(job_name), lit("-"), timestamp)


def is_valid_job_name(name: Column) -> Column:
    """Check that a job name is 1-128 characters from a-z, 0-9 and '-', with no leading hyphen. Never returns null."""
    return coalesce(name.rlike(r"\A[a-z0-9][a-z0-9-]{0,127}\z"), lit(False))


def parse_boolean(value: Column) -> Column:
    """Parse a string as a boolean, returning null for unrecognised values."""
    lowered = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(lowered.isin(*TRUE_STRINGS), True).when(
        lowered.isin(*FALSE_STRINGS), False
    )


def has_option(arguments: Column, option: str) -> Column:
    """Check whether an argument list contains the option. Never returns null."""
    return coalesce(array_contains(arguments, option), lit(False))


def option_value(arguments: Column, option: str) -> Column:
    """Return the argument after the last occurrence of an option, or null if there is none."""
    position_from_end = array_position(reverse(arguments), option).cast("int")
    return when(
        position_from_end > 1, get(arguments, size(arguments) - position_from_end + 1)
    )


def _substring_after(text: Column, delimiter: str) -> Column:
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + len(delimiter)))


def _strip_scheme_and_trailing_slash(uri: Column) -> Column:
    return regexp_replace(coalesce(_substring_after(uri, "://"), uri), r"/\z", "")


def uri_scheme(uri: Column) -> Column:
    """Return the scheme before '://', or null if that delimiter is missing."""
    return when(uri.contains("://"), substring_index(uri, "://", 1))


def uri_bucket(uri: Column) -> Column:
    """Return the bucket (the first segment after the scheme), which may be empty."""
    return substring_index(_strip_scheme_and_trailing_slash(uri), "/", 1)


def uri_key(uri: Column) -> Column:
    """Return the object key after the bucket with one trailing slash removed, or null if there is no key."""
    return _substring_after(_strip_scheme_and_trailing_slash(uri), "/")


def join_uri(uri: Column, name: Column) -> Column:
    """Append a name to a URI, inserting a slash unless the URI is empty or already ends with one."""
    separator = when((uri == "") | uri.endswith("/"), "").otherwise("/")
    return concat(uri, separator, name)
