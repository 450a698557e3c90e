"""Helpers for parsing raw text: null markers, numbers, CSV fields and column names."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_count, regexp_replace

# Strings that represent null in the source data. Each must match the entire field exactly.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
# A plain cast would also accept padded text, 'Infinity', '1d' and hexadecimal floats.
_NUMBER_CHARACTERS = r"\A[-+.0-9eE]++\z"
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"?'


def is_missing(col_name: str) -> Column:
    """Return whether a field is null, empty or a null marker."""
    return parse_field(col_name, "string").isNull()


def parse_field(col_name: str, data_type: str) -> Column:
    """Cast a raw field to string, bigint or double. Missing or invalid values become null."""
    quoted_name = quoted(col_name)
    if data_type == "string":
        is_valid = f"{quoted_name} NOT IN ({_NULL_MARKERS_SQL})"
    else:
        is_valid = f"{quoted_name} RLIKE r'{_NUMBER_CHARACTERS}'"
    return expr(f"CASE WHEN {is_valid} THEN try_cast({quoted_name} AS {data_type}) END")


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, including empty ones. Quoted commas are not delimiters."""
    return regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(",")) + 1


def quoted(name: str) -> str:
    """Quote a column name with backticks so that names with dots ('St.Louis') resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def clean_column_names(names: Sequence[str], remove: str) -> list[str]:
    """Strip all characters in `remove` from the column names.

    Raises ValueError if the cleaned names collide. The check is case-insensitive, like column
    resolution in tables.
    """
    cleaned = [name.translate(str.maketrans("", "", remove)) for name in names]
    name_counts = Counter(name.lower() for name in cleaned)
    duplicates = [
        name for name, clean in zip(names, cleaned) if name_counts[clean.lower()] > 1
    ]
    if duplicates:
        raise ValueError(f"column names are equal after cleaning: {duplicates}")
    return cleaned


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. 'RecordedAtTime' to 'recorded_at_time'."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
