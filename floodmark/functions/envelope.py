"""Extract log lines from the JSON envelopes of topic messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName

# The envelope that Kafka Connect's JSON converter writes around a string value.
_ENVELOPE_PREFIX = '{"schema":{"type":"string","optional":false},"payload":"'
_ENVELOPE_SUFFIX = '"}'
_UNESCAPED_ENVELOPE_PATTERN = (
    rf'\A{re.escape(_ENVELOPE_PREFIX)}([^"\\\x00-\x1f]*){re.escape(_ENVELOPE_SUFFIX)}\z'
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_payload(envelope: ColumnOrName) -> Column:
    """Return the top-level string field `payload` of a JSON object, or null for any other input.

    Nearly all envelopes are the converter's fixed prefix and suffix around a line with no escapes.
    These take a regex fast path, and only the rest fall back to the slower JSON parser.
    """
    regex_payload = F.nullif(
        F.regexp_extract(envelope, _UNESCAPED_ENVELOPE_PATTERN, 1), F.lit("")
    )
    return F.coalesce(regex_payload, _parse_json_payload(envelope))


def _parse_json_payload(envelope: ColumnOrName) -> Column:
    # Spark stops reading after the first JSON value, so parse the envelope as the first of two
    # array elements to detect trailing content. The second element is a sentinel holding the
    # envelope's own hash, which the envelope cannot contain and therefore cannot forge.
    sentinel = F.sha2(envelope, 256)
    json_array = F.concat(
        F.lit("["), envelope, F.lit(',{"payload":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        json_array, "array<struct<payload: variant>>", _STRICT_JSON_OPTIONS
    )

    def extract_string(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))

    def get_validated_payload(payloads: Column) -> Column:
        is_valid = (F.size(payloads) == 2) & (
            extract_string(F.get(payloads, 1)) == sentinel
        )
        return F.when(is_valid, extract_string(F.get(payloads, 0)))

    # The single-element `transform` binds the array to a lambda variable so it is parsed only once.
    return F.get(F.transform(F.array(parsed["payload"]), get_validated_payload), 0)
