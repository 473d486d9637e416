"""Column expressions for parsing URLs and classifying HTTP requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substring_index,
)

# URL suffixes that identify image requests, which are excluded from detection.
IMAGE_SUFFIXES = (".png", ".jpg")


def is_image(url: Column, suffixes: Sequence[str] = IMAGE_SUFFIXES) -> Column:
    """Return whether the full URL ends with an image suffix (case-sensitive)."""
    return reduce(or_, (url.endswith(suffix) for suffix in suffixes), lit(False))


def is_counted_request(url: Column, suffixes: Sequence[str] = IMAGE_SUFFIXES) -> Column:
    """Return whether a request for this URL counts toward detection. Never null."""
    return url.isNotNull() & ~is_image(url, suffixes)


def url_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def url_query(url: Column | str) -> Column:
    """Extract the query string between the first ``?`` and any ``#``; empty if there is none."""
    return regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)


def query_param_names(url: Column | str) -> Column:
    """Return the URL's distinct query parameter names, sorted and joined by ``&``."""
    names = split(regexp_replace(url_query(url), "=[^&]*", ""), "&")
    return array_join(sort_array(array_distinct(array_remove(names, ""))), "&")


def path_extension(path: Column) -> Column:
    """Extract the path's file extension (one to five ASCII letters or digits) in lowercase."""
    return lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,5})\z", 1))


def is_error_status(status: Column) -> Column:
    """Return whether the status code is a client or server error."""
    return status >= 400


def is_server_error(status: Column) -> Column:
    """Return whether the status code is a server error (5xx)."""
    return status.between(500, 599)
