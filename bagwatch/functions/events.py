"""Expressions over change notifications."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from bagwatch.functions.checksums import is_base64

OBJECT_RESOURCE = r"(?s)^projects/_/buckets/([^/]+)/objects/(.+)\z"
TOPIC_RESOURCE = r"(?s)^projects/([^/]+)/topics/([^/]+)\z"


def single_json(text: Column) -> Column:
    """The text if it holds exactly one JSON value without repeated keys, else null."""
    # The parser passes over text after the first value, but no such text fits both into an array and into an object.
    forms = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))]
    return F.when(reduce(and_, [F.try_parse_json(form).isNotNull() for form in forms]), text)


def body_text(data: Column) -> Column:
    """The decoded JSON body, or null when the data is not readable JSON.

    The data must be strict standard base64 whose bytes are valid UTF-8
    and hold exactly one JSON value of any kind.  Anything else, an object
    that repeats a key included, gives null, so one malformed event cannot
    stop a job.
    """
    text = F.try_validate_utf8(F.try_to_binary(data, F.lit("base64")).cast("string"))
    return single_json(F.when(is_base64(data), text))


def is_empty_object(body: Column) -> Column:
    """True when the body is a JSON object with no keys; never null."""
    return F.coalesce(F.size(F.json_object_keys(body)) == 0, F.lit(False))


def object_bucket(resource_name: Column) -> Column:
    return F.nullif(F.regexp_extract(resource_name, OBJECT_RESOURCE, 1), F.lit(""))


def object_name(resource_name: Column) -> Column:
    return F.nullif(F.regexp_extract(resource_name, OBJECT_RESOURCE, 2), F.lit(""))


def is_topic(resource_name: Column) -> Column:
    return resource_name.rlike(TOPIC_RESOURCE)
