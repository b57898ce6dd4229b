"""Strict parsing of JSON objects.

Input is *valid* if it is well-formed UTF-8, is exactly one strict JSON object, and has no duplicate
keys at any level. A *field* is a member's scalar value as a string. Numbers keep their original
formatting.
"""

from collections.abc import Mapping, Sequence

from gaugehouse.functions.literals import text_literal

DOCUMENT_ROOT = "$[0]"

_SPACE = r"[ \n\r\t]*+"
_EMPTY_OBJECT = rf"\A{_SPACE}\{{{_SPACE}\}}{_SPACE}\z"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_PLAIN_VALUES = {
    # Printable ASCII that needs no escaping.
    "string": r'"([#-\[\]-~ !]*+)"',
    "number": f"({_NUMBER})",
}
# Both patterns assume valid input, resume at the previous match's end and capture the skipped text.
_UP_TO_NUMBER = rf'\G((?:[^-"0-9]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'
_UP_TO_LONE_SURROGATE = (
    r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\"
)


def parse_document(text: str) -> str:
    """Parse text or bytes into a variant with the object at `DOCUMENT_ROOT`, or null if invalid."""
    return _if_valid_json(text, "parsed")


def extract_fields(text: str, names: Sequence[str | None]) -> str:
    """Extract the named top-level fields from text or bytes as an array, or null if invalid.

    A None entry in `names` produces a null element.
    """
    field_exprs = ", ".join(
        _scalar_at("quoted", f"$.{name}") if name else "NULL" for name in names
    )
    quoted = _quote_numbers(f"CAST({text} AS STRING)", "'$2'")
    return _if_valid_json(
        text, _let("quoted", f"try_parse_json({quoted})", f"array({field_exprs})")
    )


def extract_sorted_elements(text: str, path: str) -> str:
    """Extract the array elements at `path` from valid input, each as JSON with sorted keys.

    Variants sort keys but cannot represent all numbers or lone surrogates. Both are therefore
    escaped as strings, using the input's hash as a sentinel, and restored after serialization.
    """
    quoted_numbers = _quote_numbers(text, "seal || '<$2>' || seal")
    escaped_surrogates = (
        f"regexp_replace(numbers, {text_literal(_UP_TO_LONE_SURROGATE)}, '$1~' || seal)"
    )
    escaped_json = _let(
        "numbers",
        quoted_numbers,
        rf"IF(contains(numbers, '\\u'), {escaped_surrogates}, numbers)",
    )
    without_prefixes = """replace(to_json(element), '"' || seal || '<', '')"""
    restored_numbers = f"""replace({without_prefixes}, '>' || seal || '"', '')"""
    restored_json = rf"replace({restored_numbers}, '~' || seal, '\\')"
    elements = (
        f"try_variant_get(try_parse_json({escaped_json}), '{path}', 'array<variant>')"
    )
    return _let(
        "seal",
        f"hex(xxhash64({text}))",
        f"transform({elements}, element -> {restored_json})",
    )


def plain_fields(
    text: str, names: Sequence[str | None], shape: Mapping[str, str]
) -> str:
    """Extract fields like `extract_fields`, using a regex fast path for one flat schema.

    The object must have exactly the keys in `shape`, in that order, each with a plain "string" or
    "number" value as declared in `shape`. Any other input returns null.
    """
    members_pattern = f",{_SPACE}".join(
        f'"{name}": ?+{_PLAIN_VALUES[value_type]}' for name, value_type in shape.items()
    )
    pattern = rf"\A(?:(\{{){_SPACE}{members_pattern}{_SPACE}\}}\z|(?s:.*+))"
    # A double quote is a safe delimiter, as no value contains one. A leading brace marks a match.
    group_refs = {
        name: f"${group_index}" for group_index, name in enumerate(shape, start=2)
    }
    replacement = '"'.join(["$1", *(group_refs.get(name, "") for name in names)])
    delimited = f"regexp_replace(CAST({text} AS STRING), {text_literal(pattern)}, '{replacement}')"
    values = (
        f"parts[{i}]" if name in shape else "NULL"
        for i, name in enumerate(names, start=1)
    )
    result = f"IF(parts[0] = '{{', array({', '.join(values)}), NULL)"
    return _let("parts", f"""split({delimited}, '"')""", result)


def extract_integer(variant: str, path: str) -> str:
    """Extract the JSON integer at `path`.

    Any other value, including a numeric string or a fraction, returns null.
    """
    number = f"try_variant_get({variant}, '{path}', 'bigint')"
    return f"IF({_type_at(variant, path)} = 'BIGINT', {number}, NULL)"


def json_type(variant: str) -> str:
    """Return a value's JSON type name: string, number, boolean, null, object or array."""
    return f"""CASE substring_index(schema_of_variant({variant}), '<', 1)
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END"""


def is_empty_object(text: str) -> str:
    """Check whether the text is an empty JSON object. Null input returns false."""
    return f"coalesce({text} RLIKE {text_literal(_EMPTY_OBJECT)}, false)"


def _if_valid_json(text: str, result: str) -> str:
    """Evaluate `result` over the variant `parsed` if the input is valid, otherwise return null.

    The variant parser is strict, except that it ignores trailing content after the first value.
    To detect that, the input is wrapped in an array with its own hash appended as a sentinel. The
    sentinel is the second element only if the input was exactly one value.
    """
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    valid_utf8 = f"try_validate_utf8(CAST({text} AS STRING))"
    parsed = f"""try_parse_json(concat('[', {valid_utf8}, ',"', {sentinel}, '"]'))"""
    is_single_object = f"""try_variant_get(parsed, '$[1]', 'string') = {sentinel}
        AND try_variant_get(parsed, '{DOCUMENT_ROOT}', 'struct<>') IS NOT NULL"""
    return _let("parsed", parsed, f"IF({is_single_object}, {result}, NULL)")


def _quote_numbers(text: str, replacement: str) -> str:
    """Replace each number with quoted `replacement`, a SQL expression where `$2` is the number."""
    return f"""regexp_replace({text}, {text_literal(_UP_TO_NUMBER)}, '$1"' || {replacement} || '"')"""


def _scalar_at(variant: str, path: str) -> str:
    """Return the value at `path` as text, or null if missing, JSON null, an object or an array."""
    is_nested = (
        f"left(found, 1) IN ('{{', '[') AND {_type_at(variant, path)} <> 'STRING'"
    )
    text = f"try_variant_get({variant}, '{path}', 'string')"
    return _let("found", text, f"IF({is_nested}, NULL, found)")


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` so that it is evaluated only once.

    The lambda also keeps the expression out of the whole-stage codegen method. Inlining a dozen
    fields would push that method past the JIT size limit and make the stage five times slower.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _type_at(variant: str, path: str) -> str:
    return f"schema_of_variant(try_variant_get({variant}, '{path}'))"
