"""Extract the host and path of a URL in raw or canonical form.

Many URLs can refer to the same page: ``http://me@Example.com.:80/a/../%65n/`` canonicalizes to host
``example.com`` and path ``/en/``. Rules matched only against the raw URL are easy to bypass.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    translate,
    trim,
    url_decode,
    when,
)

# Hex codes of letters, digits and "-._~", which are safe to percent-decode (RFC 3986, 2.3).
_UNRESERVED = "(?i:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def fold_case(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return fold_case(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical_host(url: Column | str) -> Column:
    """Return ``url_host`` without userinfo, port, redundant percent-encoding or extra dots.

    IP addresses and non-ASCII names are not normalized.
    """
    host = regexp_replace(
        url_host(_apply_browser_cleanup(url)), r"(?s)^.*@|:[0-9]*+\z", ""
    )
    normalized = regexp_replace(fold_case(_decode_unreserved(host)), r"\.++", ".")
    return btrim(normalized, lit("."))


def canonical_path(url: Column | str) -> Column:
    """Return ``url_path`` with unreserved characters decoded and ``.`` and ``..`` resolved.

    Empty segments are removed, and an empty path becomes ``/``.
    """

    def make_state(to_skip: Column, suffix: Column) -> Column:
        return struct(to_skip.alias("to_skip"), suffix.alias("rest"))

    def prepend_segment(acc: Column, segment: Column) -> Column:
        to_skip, suffix = acc["to_skip"], acc["rest"]
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(to_skip + 1, suffix))
            .when(to_skip > 0, make_state(to_skip - 1, suffix))
            .otherwise(make_state(to_skip, concat(lit("/"), segment, suffix)))
        )

    path = _decode_unreserved(url_path(_apply_browser_cleanup(url)))
    trailing_slash = when(path.rlike(r"/\.{0,2}\z"), "/").otherwise("")
    resolved = aggregate(
        reverse(split(path, "/")),
        make_state(lit(0), trailing_slash),
        prepend_segment,
        lambda acc: when(acc["rest"] == "", "/").otherwise(acc["rest"]),
    )
    return when(path.rlike(r"^\z|//|/\."), resolved).otherwise(path)


def _apply_browser_cleanup(url: Column | str) -> Column:
    """Trim spaces, drop tabs and line breaks, and turn backslashes into slashes, as browsers do."""
    return trim(translate(url, "\\\t\n\r", "/"))


def _decode_unreserved(text: Column) -> Column:
    """Percent-decode unreserved characters only.

    All other percent signs and all plus signs are escaped first so that decoding preserves them.
    """
    escaped = regexp_replace(text, f"%(?!{_UNRESERVED})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
