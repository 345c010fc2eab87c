"""Reading parameters from page addresses, as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escapes of one UTF-8 character, the longest first; each group is one byte in hexadecimal.
_NEXT = "%([89AB][0-9A-F])"
_CHARACTERS = (
    f"%(F0)%([9AB][0-9A-F]){_NEXT * 2}",
    f"%(F[1-3]){_NEXT * 3}",
    f"%(F4)%(8[0-9A-F]){_NEXT * 2}",
    f"%(E0)%([AB][0-9A-F]){_NEXT}",
    f"%(E[1-9A-CEF]){_NEXT * 2}",
    f"%(ED)%([89][0-9A-F]){_NEXT}",
    f"%(C[2-9A-F]|D[0-9A-F]){_NEXT}",
    "%([0-7][0-9A-F])",
)
# Stands for the percent sign of a good escape while the others are protected.
_MARK = "\x01"


def decode_escapes(value: Column) -> Column:
    """Text with plus signs as spaces and percent escapes as the UTF-8 characters they stand for.

    What is no whole escape of a character stays as it is: `100%`, `%zz` or a
    lone byte such as `%E9`.
    """
    value = F.replace(value, F.lit(_MARK), F.lit("%01"))
    for pattern in _CHARACTERS:
        groups = re.compile(pattern).groups
        value = F.regexp_replace(value, "(?i)" + pattern, "".join(f"{_MARK}${i}" for i in range(1, groups + 1)))
    value = F.replace(F.replace(value, F.lit("%"), F.lit("%25")), F.lit(_MARK), F.lit("%"))
    return F.url_decode(value)


def query_parameter(url: Column, name: str) -> Column:
    """The first non-empty value of a parameter in the query string of `url`, decoded; null without one.

    The query string begins after the first `?` and ends before a `#`. Names
    are compared exactly.
    """
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    value = F.regexp_extract(F.concat(F.lit("&"), query), rf"&\Q{name}\E=([^&]+)", 1)
    return decode_escapes(F.when(value != "", value))
