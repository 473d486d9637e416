"""Extract multiple capture groups from a single regex match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split


def extract_regex_groups(text: Column, pattern: str, group_count: int) -> Column:
    """Match ``pattern`` at the start of ``text`` and return an array with group N at index N.

    ``regexp_extract`` would re-evaluate the regex for every group. Instead, the match is replaced
    with its newline-delimited groups and then split, so groups must not contain newlines. If the
    text does not match and contains no newline, the array has no elements at those indices.
    """
    group_refs = "".join(f"\n${index}" for index in range(1, group_count + 1))
    return split(regexp_replace(text, f"(?s)^{pattern}", f"{group_refs}\n"), "\n")
