"""URL parsing, normalisation and link extraction using built-in column expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Query parameters used only for campaign and click tracking.
_TRACKING_PARAM_PATTERN = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*&?"

# Captures link and meta elements. Comments, scripts and styles also match so that their non-markup content is skipped.
_HEAD_ELEMENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|((?:link|meta)\s[^<>]*+))"


def extract_host(url: Column) -> Column:
    """Return the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL.
    """
    host = F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path without the query or fragment, or an empty string if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """Normalise a URL to its host, path and query without tracking parameters. Return null if it has no host."""
    query = F.regexp_replace(
        F.regexp_replace(
            F.regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
        ),
        r"[?&]\z",
        "",
    )
    path = F.regexp_replace(extract_path(url), r"\A\z", "/")
    return F.when(extract_host(url) != "", F.concat(extract_host(url), path, query))


def infer_redirect(address: Column) -> Column:
    """Infer the likely redirect target by stripping a ``www.`` or ``m.`` prefix, index page and trailing slash."""
    without_prefix = F.regexp_replace(address, r"\A(?:www|m)\.(?=[^/]*\.)", "")
    without_index = F.regexp_replace(
        without_prefix, r"\A([^?]*/)index\.(?:html?|php)(?=\?|\z)", "$1"
    )
    return F.regexp_replace(without_index, r"\A([^/]*/[^?]*[^/?])/(?=\?|\z)", "$1")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    segments = F.split(F.regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.concat(
        F.lit("://"),
        extract_host(url),
        path,
        F.regexp_extract(url, _URL_PARTS_PATTERN, 3),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def resolve_link(page_url: Column, link: Column) -> Column:
    """Resolve a link against its page URL and normalise it with :func:`address_of`. Return null for non-web links."""
    origin = F.concat(F.lit("://"), extract_host(page_url))
    path = extract_path(page_url)
    base_dir = F.concat(F.regexp_replace(path, r"/[^/]*\z", ""), F.lit("/"))
    absolute_url = (
        F.when(link.rlike(r"(?i)\Ahttps?://"), link)
        .when(link.rlike(r"(?i)\A(?:[a-z][a-z0-9+.-]*:|#|\z)"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .otherwise(F.concat(origin, base_dir, link))
    )
    return _evaluate_once(
        _evaluate_once(absolute_url, _remove_dot_segments), address_of
    )


def _extract_attribute(element: Column, name: str) -> Column:
    value = F.regexp_extract(element, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return F.regexp_replace(value, r"""\A["']""", "")


def declared_targets(html: Column) -> Column:
    """Extract a page's canonical links and meta refresh redirect targets, without resolving them."""

    def extract_target(element: Column) -> Column:
        is_canonical = element.rlike(r"(?i)\Alink") & _extract_attribute(
            element, "rel"
        ).rlike(r"(?i)(?<!\S)canonical(?!\S)")
        is_refresh = element.rlike(r"(?i)\Ameta") & (
            F.lower(_extract_attribute(element, "http-equiv")) == "refresh"
        )
        refresh_url = F.regexp_extract(
            _extract_attribute(element, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
            1,
        )
        link = F.when(is_canonical, _extract_attribute(element, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.btrim(link, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&"))

    elements = F.array_remove(
        F.regexp_extract_all(html, F.lit(_HEAD_ELEMENT_PATTERN), 2), ""
    )
    return F.array_compact(F.transform(elements, extract_target))
