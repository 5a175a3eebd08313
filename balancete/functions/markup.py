"""Link extraction from HTML directory listings."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTE_PATTERN = (
    rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN}|(?!\s*+=))"
)
_TAG_END_PATTERN = rf"(?:{_ATTRIBUTE_PATTERN})*+[\s/]*+>"
_HREF_NAME_PATTERN = r"[\s/]*+href(?=[\s/>=])"

# Each alternative consumes a whole construct, so any tags embedded in it are skipped.
# Only the anchor alternative has a capture group: its first href attribute.
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<script{_TAG_NAME_END_PATTERN}{_TAG_END_PATTERN}.*?(?:</script{_TAG_NAME_END_PATTERN}|\z)",
        rf"<style{_TAG_NAME_END_PATTERN}{_TAG_END_PATTERN}.*?(?:</style{_TAG_NAME_END_PATTERN}|\z)",
        rf"<a{_TAG_NAME_END_PATTERN}(?:(?!{_HREF_NAME_PATTERN}){_ATTRIBUTE_PATTERN})*+((?={_HREF_NAME_PATTERN}){_ATTRIBUTE_PATTERN}){_TAG_END_PATTERN}",
        rf"<[a-z][^\s/>]*+(?:{_TAG_END_PATTERN}|.*)",
    ]
)
_HREF_VALUE_PATTERN = r"""(?is)\A[\s/]*+href\s*+=?\s*+(["']?)(.*)\1\z"""

_ENTITY_RE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|(?P<name>[A-Za-z0-9]+[;=]?))"
)


def extract_href_attributes(page: Column) -> Column:
    """Return the raw `href=...` attribute of every anchor that has one, in document order."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP_PATTERN)), "")


def _decode_entity(match: re.Match) -> str:
    """Decode an HTML entity in an attribute. Names must match in full, so `?a=1&copy=2` is left unchanged."""
    is_known_entity = match["name"] is None or match["name"] in html.entities.html5
    return html.unescape(match[0]) if is_known_entity else match[0]


def parse_href_value(attribute: Column) -> Column:
    """Return the value of an `href=...` attribute, unquoted and with HTML entities decoded."""

    @F.pandas_udf("string")
    def decode_entities(values: pd.Series) -> pd.Series:
        return values.str.replace(_ENTITY_RE, _decode_entity, regex=True)

    return decode_entities(F.regexp_extract(attribute, _HREF_VALUE_PATTERN, 2))
