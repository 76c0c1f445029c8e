"""Reading model replies that are meant to hold one JSON object.

Recipe, all as built-in column expressions:

1. strip white space (Unicode ``White_Space``) at both ends;
2. delete every line holding only three backticks, optionally followed by
   lower-case ``json``, and white space; strip again;
3. take the text from the first ``{`` to the last ``}``;
4. put it before its own hash in a JSON array and parse that strictly (double
   quotes only) into a VARIANT.  Exactly an object and the hash must result.
   The parser ignores text after a complete value, but a reply cannot hold its
   own hash, so trailing text or a second object always shows.

Fields of the object are then typed: a list field must be an array of
strings (else an empty array); ``reasoning`` must be a string (else ``N/A``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of the text.
EDGE_SPACE = r"(?U)^\s+|\s+\z"
# A fence line: three backticks, optional lower-case json, white space.
FENCE_LINE = r"(?mU)^```(?:json)?[^\S\n]*(?:\n|\z)"
# From the first opening brace to the last closing brace.
OBJECT_SPAN = r"(?s)\{.*\}"

PICKS_FIELD = "important_countries"
INSIGHTS_FIELD = "key_insights"
REASONING_FIELD = "reasoning"


def strip_edges(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def strip_fences(text: Column) -> Column:
    """Trimmed text without Markdown fence lines."""
    return strip_edges(F.regexp_replace(strip_edges(text), FENCE_LINE, ""))


def object_span(text: Column) -> Column:
    """Text from the first ``{`` to the last ``}``; empty when there is none."""
    return F.regexp_extract(text, OBJECT_SPAN, 0)


def parse_wrapped(span: Column) -> Column:
    """The array of the span and its hash parsed as strict JSON (a VARIANT), or null."""
    return F.try_parse_json(F.concat(F.lit("["), span, F.lit(',"'), F.sha2(span, 256), F.lit('"]')))


def single_object(span: Column, wrapped: Column) -> Column:
    """The one object of a parsed wrapper, or null unless the span was
    exactly one JSON object.  Pass column references: each input is used
    several times."""
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    whole = F.try_variant_get(wrapped, "$[1]", "string") == F.sha2(span, 256)
    ok = (F.length(span) > 0) & (F.size(items) == 2) & whole & \
        F.schema_of_variant(first).startswith("OBJECT")
    return F.when(ok, first)


def string_list(obj: Column, field: str) -> Column:
    """The field as an array of strings when it is one, else an empty array."""
    value = F.try_variant_get(obj, f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    arr = F.try_variant_get(obj, f"$.{field}", "array<string>")
    is_strings = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(arr, lambda x: x.isNotNull())
    return F.when(F.coalesce(is_strings, F.lit(False)), arr).otherwise(F.array().cast("array<string>"))


def string_field(obj: Column, field: str, default: str = "N/A") -> Column:
    value = F.try_variant_get(obj, f"$.{field}", "variant")
    is_string = F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
    return F.when(is_string, F.try_variant_get(obj, f"$.{field}", "string")).otherwise(F.lit(default))
