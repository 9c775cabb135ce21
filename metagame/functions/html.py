"""HTML helpers for the page extractors.

Element and attribute extraction is done with Spark's regular-expression functions, which run in
the JVM. The one step Spark has no built-in for is decoding character references (``&amp;``,
``&#x27;``, ``&#233;`` ...); ``html_unescape`` does it in Arrow batches with the standard library,
and is applied only to the short extracted values, never to whole pages.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references, as a browser does. NULL stays NULL."""
    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) else v)


def strip_tags(fragment: Column, separator: str = "") -> Column:
    """Text of an HTML fragment: every tag replaced by ``separator``."""
    return F.regexp_replace(fragment, r"<[^>]*>", separator)


def unicode_strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


INSIDE_TAG = r"""(?:[^>"']|"[^"]*"|'[^']*')"""
"""One step inside a tag: a quoted value, which may hold ``>``, is passed as a whole."""


def opening_tag(tag: str) -> str:
    """Regex for an opening ``tag``."""
    return rf"<{tag}\b{INSIDE_TAG}*+>"


def class_pattern(tag: str, css_class: str) -> str:
    """Regex for the opening tag ``tag`` whose class attribute holds the whole token ``css_class``."""
    held = "|".join(rf"{q}(?:[^{q}]*\s)?{css_class}(?:\s[^{q}]*)?{q}" for q in "\"'")
    return rf"<{tag}\b{INSIDE_TAG}*?\sclass\s*=\s*(?:{held}){INSIDE_TAG}*+>"


def element_inner(html: Column, tag: str, css_class: str) -> Column:
    """Inner HTML of the first ``tag.css_class`` element whose content holds no nested ``tag``.

    Suited to leaf-like elements (``p``, ``td``, ``tr``); NULL when the page has none.
    """
    pattern = "(?s)" + class_pattern(tag, css_class) + rf"(.*?)</{tag}\s*>"
    found = F.regexp_extract(html, pattern, 1)
    return F.when(html.rlike("(?s)" + class_pattern(tag, css_class)), found)


def attribute(tag_html: Column, name: str) -> Column:
    """Value of attribute ``name`` in the tag that ``tag_html`` starts with, NULL if it is absent."""
    pattern = rf"""(?s)^<{INSIDE_TAG}*?\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    return F.when(tag_html.rlike(pattern), F.concat(F.regexp_extract(tag_html, pattern, 1), F.regexp_extract(tag_html, pattern, 2)))
