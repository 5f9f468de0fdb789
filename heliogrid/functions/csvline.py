"""Quote-aware splitting of one delimited text line into fields.

The export files are ';'-separated with '"' quoting. A field that starts
with a quote runs to its closing quote (a doubled quote inside stands for
one quote character), so a separator inside quotes does not split. Splitting
is a single JVM regular expression per line, linear in the line length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_pattern(sep: str = ";", quote: str = '"') -> str:
    """Regex matching one separator followed by one field (group 1).

    The line is prefixed with one separator, so every field, including an
    empty first or last one, is preceded by exactly one separator. Possessive
    repeats never go back, so a field of any length takes constant stack.
    """
    s, q = re.escape(sep), re.escape(quote)
    return f"{s}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}[^{s}]*+|[^{s}]*+)"


def raw_fields(line, sep: str = ";", quote: str = '"') -> Column:
    """Fields of a line, still quoted, as array<string>."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern(sep, quote)), 1)


def unquote(field, quote: str = '"') -> Column:
    """Removes quoting: a doubled quote becomes one quote, a single quote goes."""
    field = F.col(field) if isinstance(field, str) else field
    q = re.escape(quote)
    opened = F.regexp_replace(field, f"^{q}", "")
    return F.regexp_replace(opened, f"{q}({q}?)", "$1")


def split_fields(line, sep: str = ";", quote: str = '"') -> Column:
    """Unquoted fields of a line as array<string>.

    A line without any quote character is split directly on the separator;
    only lines with quotes take the regular-expression path.
    """
    line = F.col(line) if isinstance(line, str) else line
    quoted = F.transform(
        raw_fields(line, sep, quote), lambda f: F.when(F.instr(f, quote) == 0, f).otherwise(unquote(f, quote))
    )
    plain = F.split(line, re.escape(sep), -1)
    return F.when(F.instr(line, quote) == 0, plain).otherwise(quoted)
