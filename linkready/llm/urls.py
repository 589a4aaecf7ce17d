"""Column functions for parsing and normalizing URLs and extracting them from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkready.llm.text import ascii_lower

# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Return the URL path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _extract_query(url: Column) -> Column:
    return F.regexp_extract(url, "://[^?#]*([^#]*)", 1)


def _extract_request_target(url: Column) -> Column:
    return F.concat(F.regexp_replace(path_of(url), r"\A\z", "/"), _extract_query(url))


def _normalize_host(url: Column) -> Column:
    return F.regexp_replace(extract_host(url), r"\A.*@|:(?:80|443)\z", "")


def normalize_url(url: Column) -> Column:
    """Strip the scheme, userinfo, default port and fragment. Return null if the URL has no host."""
    return F.when(
        extract_host(url) != "",
        F.concat(_normalize_host(url), _extract_request_target(url)),
    )


def canonicalize_address(normalized_url: Column) -> Column:
    """Strip `www.` or `m.`, tracking parameters, the index page and the trailing slash.

    Expects the output of `normalize_url`.
    """
    without_tracking = F.regexp_replace(
        F.regexp_replace(normalized_url, _TRACKING_PARAMETER, ""), r"[?&]\z", ""
    )
    without_host_prefix = F.regexp_replace(
        without_tracking, r"\A(?:www|m)\.(?=[^/.]+\.)", ""
    )
    return F.regexp_replace(
        without_host_prefix, r"\A([^?]*)/(?:index\.html?)?(?=\?|\z)", "$1"
    )


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together, like `org,example,blog)/a?b=1`.

    As in web archives, `www.` is stripped, host labels are reversed and query parameters are sorted.
    A URL without a host is returned unchanged.
    """
    labels = F.split(F.regexp_replace(_normalize_host(url), r"\Awww\.", ""), r"\.")
    parameters = F.sort_array(F.split(F.substr(_extract_query(url), F.lit(2)), "&"))
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(path_of(url), r"\A/?", ")/"),
        F.regexp_replace(F.array_join(parameters, "&"), r"\A(?!\z)", "?"),
    )
    return F.when(extract_host(url) != "", key).otherwise(url)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` to an absolute URL."""
    origin = F.regexp_extract(base, r"(?s)\A.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(path_of(base), r"(?s)\A(.*)/", 1)
    path = F.regexp_extract(reference, r"\A[^?#]*", 0)
    query_and_fragment = F.regexp_extract(reference, r"(?s)[?#].*", 0)
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, r"\A.*?:", 0), reference),
        )
        .when(reference.rlike(r"\A(?:#|\z)"), base)
        .when(reference.startswith("?"), F.concat(origin, path_of(base), reference))
        .otherwise(
            F.concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_extract(acc, r"(?s)\A(.*)/", 1))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def declared_aliases(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        refresh_pattern = r"""(?i)\A[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
        raw_target = F.when(
            _extract_attribute(tag, "rel").rlike(r"(?i)(?<!\S)canonical(?!\S)"),
            _extract_attribute(tag, "href"),
        ).when(
            _extract_attribute(tag, "http-equiv").rlike(r"(?i)\Arefresh\z"),
            F.regexp_extract(_extract_attribute(tag, "content"), refresh_pattern, 1),
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAG), 1), "")
    return F.array_distinct(F.array_compact(F.transform(tags, extract_target)))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1
    )
    return F.regexp_replace(raw_value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
