"""Conversions between links to exported files and file store paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_SCHEME = "store:/"
FILES_PREFIX = "/files/"
DRAFT_MARKER = "_DRAFT"

_LINK_PREFIX_PATTERN = rf"\A(?:https?://[^/]*)?(?:{STORE_SCHEME}|{FILES_PREFIX}|/*)"
_QUOTED_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_QUOTED_LIST_PATTERN = rf"\A\[\s*+(?:{_QUOTED_STRING_PATTERN}(?:\s*+,\s*+{_QUOTED_STRING_PATTERN})*+)?\s*+\]\s*+\z"


def parse_report_links(report_url: Column) -> Column:
    """Parse a registry's ``report_url``, either one link or a bracketed list of quoted links.

    Returns an array of links, or null for a malformed list.
    """
    return F.when(~report_url.startswith("["), F.array(report_url)).when(
        report_url.rlike(_QUOTED_LIST_PATTERN), F.from_json(report_url, "array<string>")
    )


def link_to_store_path(link: Column) -> Column:
    """Convert an absolute, relative or ``store:/`` link to its file store path."""
    return F.regexp_replace(F.trim(link), _LINK_PREFIX_PATTERN, "")


def strip_draft_marker(path: Column) -> Column:
    """Remove the last draft marker from the file name, leaving directory names unchanged."""
    return F.regexp_replace(path, rf"(?s)\A(.*){DRAFT_MARKER}(\.[^/]*)\z", "$1$2")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_extension(path: Column) -> Column:
    """Return the lowercase file extension, or null if the file name has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def build_download_link(path: Column, base_url: str = "") -> Column:
    """Build the download link for a stored file; relative unless ``base_url`` is given."""
    return F.concat(F.lit(base_url.rstrip("/") + FILES_PREFIX), path)


def percent_encode(text: Column) -> Column:
    """Percent-encode the text as a single URI path segment."""
    encoded = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))


def percent_decode(text: Column) -> Column:
    """Decode part of a percent-encoded URI path, returning null if it is malformed."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
