"""Reader and writer options for lossless round trips in each file format."""

from uuid import uuid4

FILE_FORMATS = ("parquet", "csv", "json")

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**_UTC_TIMESTAMP_OPTIONS, **_CSV_OPTIONS},
    "json": {**_UTC_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for a format. CSV writes null as an empty field and an empty string as two quotes."""
    return dict(_FORMAT_OPTIONS[file_format])


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for files written with :func:`get_write_options`."""
    if file_format != "csv":
        return get_write_options(file_format)
    # Empty fields and strings equal to nullValue always read as null. A random sentinel avoids matching real data.
    return {
        **get_write_options(file_format),
        "multiLine": "true",
        "nullValue": uuid4().hex,
    }
