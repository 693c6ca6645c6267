"""Strict parsing of feed documents: ``{country: {area: {"dates": {day: total}}}}``.

Totals are typed as strings so that one malformed value does not invalidate its series. The maps
preserve duplicate keys, leaving deduplication to the caller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_SCHEMA = "map<string, map<string, struct<dates: map<string, string>>>>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Matches a colon and the opening quote of a string value. A closing quote is always followed by
# one of the excluded characters, so keys never match.
_TEXT_VALUE_START = r':\s*"(?!\s*[,:}\]])'
# Matches the key "dates", allowing a Unicode escape for any letter.
_DATES_KEY_PATTERN = (
    '"' + "".join(rf"(?:{letter}|\\u{ord(letter):04x})" for letter in "dates") + '"'
)


def parse_feed(body: Column) -> Column:
    """Parse the body as ``FEED_SCHEMA``, returning null if it is not valid JSON.

    Entries that do not match the schema are skipped, so non-feed JSON yields an empty map.
    Conforming documents are parsed once; others fall back to level-by-level parsing. The fallback
    also applies when the body has more ``dates`` keys than were parsed, because a struct keeps only
    the last value of a duplicate key.
    """

    def is_complete(feed: Column) -> Column:
        series = F.flatten(
            F.transform(F.map_values(feed), lambda areas: F.map_values(areas))
        )
        return F.size(F.array_compact(series["dates"])) == F.regexp_count(
            body, F.lit(_DATES_KEY_PATTERN)
        )

    strict_feed = F.get(F.filter(_parse_json_strict(body, FEED_SCHEMA), is_complete), 0)
    fallback_feed = F.get(
        F.transform(_parse_json_strict(body, "string"), _parse_by_level), 0
    )
    return F.coalesce(strict_feed, fallback_feed)


def has_items(feed: Column) -> Column:
    """Check whether any series in a parsed feed has a non-empty ``dates`` map."""
    return F.exists(
        F.map_values(feed),
        lambda areas: F.exists(
            F.map_values(areas), lambda series: F.size(series.dates) > 0
        ),
    )


def parse_integer_total(value: Column) -> Column:
    """Cast a parsed total to bigint, returning null if it was not a JSON integer."""
    return value.try_cast("bigint")


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` into a one-element array, or an empty one unless it fully matches ``schema``.

    ``from_json`` alone ignores trailing content and returns partial results. Wrapping the text in
    an envelope object detects both: the envelope's last field is only reached without error if the
    text is exactly one well-formed value.

    ``from_json`` also reads ``"12"`` and ``12`` as the same string, so strings are prefixed first.
    """
    wrapped = F.concat(F.lit('{"content":{"value":'), text, F.lit('},"closed":true}'))
    prefixed = F.regexp_replace(wrapped, _TEXT_VALUE_START, ':"text ')
    envelope_schema = f"content map<string, {schema}>, closed boolean, unparsed string"
    valid_envelopes = F.filter(
        F.array(F.from_json(prefixed, envelope_schema, _STRICT_JSON)),
        lambda parsed: parsed.closed
        & parsed.unparsed.isNull()
        & (F.size(parsed.content) == 1),
    )
    return F.transform(valid_envelopes, lambda parsed: parsed.content["value"])


def _parse_by_level(document: Column) -> Column:
    def parse_map(text: Column) -> Column:
        return F.coalesce(F.from_json(text, "map<string, string>"), F.create_map())

    def merge_dates(_: Column, series: Column) -> Column:
        entries = F.filter(
            F.map_entries(parse_map(series)), lambda entry: entry["key"] == "dates"
        )
        object_bodies = F.transform(
            entries["value"],
            lambda text: F.regexp_extract(text, r'(?s)^\s*\{\s*(".*)\}\s*$', 1),
        )
        merged = F.array_join(F.array_remove(object_bodies, ""), ",")
        return F.struct(
            parse_map(F.concat(F.lit("{"), merged, F.lit("}"))).alias("dates")
        )

    return F.transform_values(
        parse_map(document),
        lambda _, areas: F.transform_values(parse_map(areas), merge_dates),
    )
