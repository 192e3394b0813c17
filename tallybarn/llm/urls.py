"""URL canonicalisation, so that equivalent URLs compare equal (RFC 3986, section 6.2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_UNRESERVED_HEX_PATTERN = "^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Lower-cases the scheme and host, normalises percent-encoding, resolves dot segments and sorts query parameters.
    Removes user info, default ports, tracking parameters and the fragment. Preserves the scheme, ``www.`` and any
    trailing slash, since a server may respond differently to those variants.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)),
        r"^(http://.*):80$|^(https://.*):443$|[.:]$",
        "$1$2",
    )
    parameters = F.filter(
        F.split(_normalise_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        F.trim(url) != "",
        F.concat_ws(
            "?",
            F.concat(origin, _remove_dot_segments(_normalise_percent_encoding(path))),
            query,
        ),
    )


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case all other escapes."""

    def normalise_escape(chunk: Column) -> Column:
        hex_code = F.upper(F.substring(chunk, 2, 2))
        rest = F.substr(chunk, F.lit(4))
        escape = F.when(
            hex_code.rlike(_UNRESERVED_HEX_PATTERN), F.unhex(hex_code).cast("string")
        ).otherwise(F.concat(F.lit("%"), hex_code))
        return F.when(
            chunk.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, rest)
        ).otherwise(chunk)

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(^|/\.\.?)$", "$1/"), "(?=/)")
    return F.aggregate(segments, F.lit(""), resolve_segment)
