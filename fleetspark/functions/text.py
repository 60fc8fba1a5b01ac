"""Text column helpers: decoding raw bytes and making control characters visible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: UTF-16LE bytes as characters: whole characters, then perhaps one half of a surrogate pair standing alone.
UTF16_HALF = r"(?s)\G((?:.[^\xD8-\xDF])*+(?:.[\xD8-\xDB].[\xDC-\xDF])*+)(?:.[\xD8-\xDF])?"


def decode_log_bytes(content: Column) -> Column:
    """Decode a log file's bytes.

    Content that starts with the bytes FF FE is UTF-16 little-endian after
    those two bytes; anything else is UTF-8 with each invalid byte sequence
    replaced by U+FFFD.  Half a UTF-16 character, at the end of a file that
    was cut off or inside it, is left out.
    """
    even = F.octet_length(content) - F.octet_length(content) % 2
    units = F.decode(F.substring(content, F.lit(3), even - 2), "ISO-8859-1")
    whole = F.encode(F.regexp_replace(units, UTF16_HALF, "$1"), "ISO-8859-1")
    utf16 = F.hex(F.substring(content, 1, 2)) == F.lit("FFFE")
    return F.when(utf16, F.decode(whole, "UTF-16LE")).otherwise(F.make_valid_utf8(content.cast("string")))


def pipe_count(line: Column) -> Column:
    """Number of '|' characters in ``line``."""
    return F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))


def _escape_table() -> dict[str, str]:
    """The 67 characters made visible in audit reports.

    CR, LF and TAB become the two-character texts \\r, \\n and \\t; every other
    character in U+0000..U+001F, U+007F..U+00A0 and U+00AD becomes \\x and
    two lower-case hex digits.
    """
    named = {"\r": "\\r", "\n": "\\n", "\t": "\\t"}
    codes = list(range(0x00, 0x20)) + list(range(0x7F, 0xA1)) + [0xAD]
    return {chr(c): named.get(chr(c), f"\\x{c:02x}") for c in codes}


ESCAPES = _escape_table()
_ESCAPE_CLASS = "[\\x00-\\x1F\\x7F-\\xA0\\xAD]"


def escape_invisible(line: Column) -> Column:
    """``line`` with control and invisible characters written out (see ``ESCAPES``)."""
    keys, values = zip(*sorted(ESCAPES.items()))
    table = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for v in values]))
    chars = F.regexp_extract_all(line, F.lit("(?s)."), 0)
    mapped = F.transform(chars, lambda c: F.coalesce(F.element_at(table, c), c))
    return F.when(line.rlike(_ESCAPE_CLASS), F.array_join(mapped, "")).otherwise(line)
