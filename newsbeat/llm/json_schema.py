"""JSON canonicalisation and JSON Schema validation as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsbeat.functions.binding import bind

# Lower-bound and upper-bound keywords for each JSON type.
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
    "object": ("minProperties", "maxProperties"),
}

# Keywords that contain subschemas: as a map, as a list, or as a single schema.
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_SCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_SINGLE_SCHEMA_KEYWORDS = ("additionalProperties", "items", "not")

# Keywords whose result depends on how many of their subschemas a value matches.
_COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")

# Combinator ids have the form `<parent branch> <path in hex>:<pointer in hex>/<keyword>`.
_BRANCH_PATTERN = r"^(.*) (\w+):\w+/(\w+)$"

# Non-numeric JSON types, keyed by the first character of the serialised value.
_JSON_TYPE_BY_PREFIX = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# `aggregate` cannot exit early and copies its state at every step, so trees are traversed in
# growing strides. These total over a million levels; Spark's JSON parser is limited to a thousand.
_STRIDES = [4 * 8**power for power in range(7)]

_NodeMapper = Callable[[Column], Column]

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_STRINGS = "array<string>"
_DECIMAL = "decimal(38, 18)"


def parse_canonical_json(text: Column) -> Column:
    """Parse JSON into a variant that `to_json` serialises with sorted keys and normalised numbers.

    Returns null unless the text is exactly one JSON value with no duplicate keys or infinite numbers.
    """

    def wrap_json(json: Column) -> Column:
        return F.concat(F.lit('[{"":'), json, F.lit("},"), json, F.lit("]"))

    def validate_round_trip(json_text: Column) -> Column:
        # Spark ignores trailing input. Only a single value is valid in both an object and an array.
        is_single_value = F.to_json(F.try_parse_json(wrap_json(text))) == wrap_json(
            json_text
        )
        has_overflow = json_text.contains("Infinity") & (
            F.regexp_count(json_text, F.lit("Infinity"))
            > F.regexp_count(text, F.lit("Infinity"))
        )
        return F.when(is_single_value & ~has_overflow, F.try_parse_json(json_text))

    return bind(F.to_json(F.try_parse_json(text)), validate_round_trip)


def compile_schema(text: Column) -> Column:
    """Compile a JSON Schema into a map from JSON pointer to typed rules, for `schema_errors`.

    A schema that is null or invalid JSON accepts any value.
    """
    root = _named_struct(pointer=F.lit("#"), value=F.try_parse_json(text))
    subschemas = _walk_tree(
        root, _subschemas, lambda part: F.array(part), "pointer string, value variant"
    )
    return F.map_from_entries(
        F.transform(subschemas, lambda part: F.struct(part.pointer, _parse_rules(part)))
    )


def schema_errors(value: Column, schema: Column) -> Column:
    """Validate a variant against a compiled JSON Schema and return sorted `path: keyword` errors.

    Supports, at any depth: `type`, `enum`, `const`, `required`, `properties`,
    `additionalProperties`, `items`, `prefixItems`, `uniqueItems`, `multipleOf`, all bounds,
    `allOf`, `anyOf`, `oneOf`, `not` and `$ref`. References may be recursive; unresolved ones are
    errors. Every branch is evaluated, so nested combinators multiply the cost. Other keywords are
    ignored, including `pattern`, since one malformed regex would fail the whole job.
    """
    root = _named_struct(
        path=F.lit("$"),
        value=value,
        rules=F.try_element_at(schema, F.lit("#")),
        branch=F.lit(""),
        applied=_empty_string_array(),
    )
    results = _walk_tree(
        root,
        lambda check: _child_checks(check, schema),
        lambda check: _validate_node(check, schema),
        "branch string, message string",
    )

    def resolve_errors(node_results: Column) -> Column:
        max_depth = F.array_max(
            F.transform(F.array_remove(node_results.branch, ""), _branch_depth)
        )
        resolved = F.aggregate(
            _concat_non_null(F.sequence(max_depth, F.lit(1))),
            node_results,
            lambda acc, depth: F.concat(acc, _combinator_errors(acc, depth)),
        )
        return F.filter(resolved, lambda result: result.branch == "").message

    return F.sort_array(F.array_distinct(bind(results, resolve_errors)))


def _walk_tree(
    root: Column, get_children: _NodeMapper, visit: _NodeMapper, record_schema: str
) -> Column:
    """Traverse a tree breadth-first and collect the records that `visit` returns for each node."""

    def visit_level(state: Column, _: Column) -> Column:
        children, records = (
            F.flatten(F.transform(state.level, fn)) for fn in (get_children, visit)
        )
        return _named_struct(level=children, found=F.concat(state.found, records))

    def advance_stride(state: Column, n_levels: Column) -> Column:
        next_state = F.aggregate(
            F.array_repeat(F.lit(True), n_levels), state, visit_level
        )
        return F.when(F.size(state.level) > 0, next_state).otherwise(state)

    initial_state = _named_struct(
        level=F.array(root), found=F.array().cast(f"array<struct<{record_schema}>>")
    )
    return F.aggregate(F.lit(_STRIDES), initial_state, advance_stride).found


def _subschemas(part: Column) -> Column:
    def build_child(value: Column, *tokens: Column | str) -> Column:
        return _named_struct(pointer=_build_pointer(part, *tokens), value=value)

    def expand_map(keyword: str) -> Column:
        entries = F.map_entries(_get_typed_value(part, _OBJECT, keyword))
        return F.transform(
            entries,
            lambda entry: build_child(
                entry.value, keyword, _escape_pointer_token(entry.key)
            ),
        )

    def expand_list(keyword: str) -> Column:
        return F.transform(
            _get_typed_value(part, _ARRAY, keyword),
            lambda item, i: build_child(item, keyword, i),
        )

    single_schemas = F.array(
        *(
            build_child(_get_typed_value(part, "variant", keyword), keyword)
            for keyword in _SINGLE_SCHEMA_KEYWORDS
        )
    )
    children = _concat_non_null(
        *map(expand_map, _SCHEMA_MAP_KEYWORDS),
        *map(expand_list, _SCHEMA_LIST_KEYWORDS),
        single_schemas,
    )
    return F.filter(children, lambda child: child.value.isNotNull())


def _parse_rules(part: Column) -> Column:
    """Parse a subschema's rules. `alongside` lists the subschemas that apply to the same value."""

    def get_pointers(keyword: str) -> Column:
        if keyword in _SINGLE_SCHEMA_KEYWORDS:
            is_present = _get_typed_value(part, "variant", keyword).isNotNull()
            return F.when(is_present, F.array(_build_pointer(part, keyword)))
        return F.transform(
            _get_typed_value(part, _ARRAY, keyword),
            lambda _, i: _build_pointer(part, keyword, i),
        )

    bound_keywords = [
        *sum(_BOUND_KEYWORDS.values(), ()),
        "exclusiveMinimum",
        "exclusiveMaximum",
    ]
    combinators = {keyword: get_pointers(keyword) for keyword in _COMBINATOR_KEYWORDS}
    reference = _get_typed_value(part, "string", "$ref")
    json_type = _get_typed_value(part, "string", "type")
    in_place_pointers = _concat_non_null(
        F.array(reference), get_pointers("allOf"), *combinators.values()
    )
    return _named_struct(
        pointer=part.pointer,
        allowed=_get_typed_value(part, "boolean"),
        type=F.when(
            json_type.isNotNull(),
            F.coalesce(_get_typed_value(part, _STRINGS, "type"), F.array(json_type)),
        ),
        enum=F.transform(_get_typed_value(part, _ARRAY, "enum"), _to_json_text),
        const=F.to_json(_get_typed_value(part, "variant", "const")),
        required=_get_typed_value(part, _STRINGS, "required"),
        uniqueItems=_get_typed_value(part, "boolean", "uniqueItems"),
        multipleOf=_get_typed_value(part, _DECIMAL, "multipleOf"),
        reference=reference,
        alongside=F.array_compact(in_place_pointers),
        **combinators,
        **{
            keyword: _get_typed_value(part, "double", keyword)
            for keyword in bound_keywords
        },
    )


def _child_checks(check: Column, schema: Column) -> Column:
    """Build the checks for a value's properties or items, and for its `alongside` subschemas."""

    def lookup_rules(*tokens: Column | str) -> Column:
        return F.try_element_at(schema, _build_pointer(check.rules, *tokens))

    def build_nested_check(
        path_suffix: Column, value: Column, *candidate_rules: Column
    ) -> Column:
        return _named_struct(
            path=F.concat(check.path, path_suffix),
            value=value,
            rules=F.coalesce(*candidate_rules),
            branch=check.branch,
            applied=_empty_string_array(),
        )

    def build_property_check(entry: Column) -> Column:
        candidate_rules = lookup_rules(
            "properties", _escape_pointer_token(entry.key)
        ), lookup_rules("additionalProperties")
        return build_nested_check(
            F.concat(F.lit("."), entry.key), entry.value, *candidate_rules
        )

    def build_item_check(value: Column, i: Column) -> Column:
        path_suffix = F.concat(F.lit("["), i.cast("string"), F.lit("]"))
        return build_nested_check(
            path_suffix, value, lookup_rules("prefixItems", i), lookup_rules("items")
        )

    def build_in_place_check(pointer: Column) -> Column:
        is_branch = F.array_contains(
            _concat_non_null(*(check.rules[name] for name in _COMBINATOR_KEYWORDS)),
            pointer,
        )
        return _named_struct(
            path=check.path,
            value=check.value,
            rules=F.try_element_at(schema, pointer),
            branch=F.when(is_branch, _branch_id(check, pointer)).otherwise(
                check.branch
            ),
            applied=visited,
        )

    # Skip subschemas already applied to this value so that circular references terminate.
    visited = F.array_append(check.applied, check.rules.pointer)
    unvisited = F.filter(
        check.rules.alongside, lambda pointer: ~F.array_contains(visited, pointer)
    )
    children = _concat_non_null(
        F.transform(
            F.map_entries(_get_typed_value(check, _OBJECT)), build_property_check
        ),
        F.transform(_get_typed_value(check, _ARRAY), build_item_check),
        F.transform(unvisited, build_in_place_check),
    )
    return F.filter(children, lambda child: child.rules.isNotNull())


def _validate_node(check: Column, schema: Column) -> Column:
    """Validate a value against one subschema's own rules, ignoring nested subschemas.

    Inside a combinator branch, also emits a null-message result to mark the branch as evaluated.
    """

    def validate_json(json_text: Column) -> Column:
        required_errors = F.transform(
            F.array_except(check.rules.required, F.json_object_keys(json_text)),
            lambda name: _build_error(
                check, F.concat_ws("", F.lit("."), name, F.lit(": required"))
            ),
        )
        keyword_errors = bind(
            _json_type(json_text),
            lambda json_type: _build_errors(
                check, _keyword_violations(check, json_text, json_type) | unresolved_ref
            ),
        )
        return _concat_non_null(keyword_errors, required_errors, branch_marker)

    branch_marker = F.when(
        check.branch != "", F.array(_build_error(check, F.lit(None)))
    )
    reference = check.rules.reference
    unresolved_ref = {
        "$ref": reference.isNotNull() & F.try_element_at(schema, reference).isNull()
    }
    return bind(_to_json_text(check.value), validate_json)


def _keyword_violations(
    check: Column, json_text: Column, json_type: Column
) -> dict[str, Column]:
    """Return a violation flag per keyword; null or false where the keyword does not apply."""
    rules = check.rules
    number = F.when(json_type == "number", json_text.try_cast("double"))
    matching_types = F.array(
        json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)
    )
    items = F.transform(_get_typed_value(check, _ARRAY), _to_json_text)
    remainder = F.try_mod(json_text.try_cast(_DECIMAL), rules.multipleOf)
    violations = {
        "not allowed": ~rules.allowed,
        "type": ~F.arrays_overlap(rules.type, matching_types),
        "enum": ~F.array_contains(rules.enum, json_text),
        "const": rules.const != json_text,
        "exclusiveMinimum": rules.exclusiveMinimum >= number,
        "exclusiveMaximum": rules.exclusiveMaximum <= number,
        "multipleOf": F.when(rules.multipleOf > 0, remainder != 0),
        "uniqueItems": F.when(rules.uniqueItems, F.array_distinct(items) != items),
    }
    measures = {
        "number": number,
        "string": F.when(
            json_type == "string", F.length(_get_typed_value(check, "string"))
        ),
        "array": F.json_array_length(json_text),
        "object": F.array_size(F.json_object_keys(json_text)),
    }
    for name, (min_key, max_key) in _BOUND_KEYWORDS.items():
        violations |= {
            min_key: rules[min_key] > measures[name],
            max_key: rules[max_key] < measures[name],
        }
    return violations


def _combinator_errors(results: Column, depth: Column) -> Column:
    """Return errors for the combinators at `depth`, given the `results` of all their branches.

    Uses set operations and a single sort, so it stays cheap with many combinators.
    """

    def get_combinator_ids(branches: Column) -> Column:
        return F.transform(
            branches, lambda branch: F.regexp_replace(branch, r"/\d+$", "")
        )

    def find_violations(matched: Column) -> Column:
        def has_too_many_matches(combinator: Column, i: Column) -> Column:
            has_multiple_matches = combinator == F.get(matched, i + 1)
            return combinator.endswith("/not") | (
                combinator.endswith("/oneOf") & has_multiple_matches
            )

        unmatched = F.array_except(get_combinator_ids(branches), matched)
        missing_matches = F.filter(
            unmatched, lambda combinator: ~combinator.endswith("/not")
        )
        return F.concat(missing_matches, F.filter(matched, has_too_many_matches))

    def to_error(combinator: Column) -> Column:
        branch, path, keyword = (
            F.regexp_extract(combinator, _BRANCH_PATTERN, group) for group in (1, 2, 3)
        )
        message = F.concat_ws(": ", F.unhex(path).cast("string"), keyword)
        return _named_struct(branch=branch, message=message)

    branches = F.filter(results.branch, lambda branch: _branch_depth(branch) == depth)
    errors = F.filter(results, lambda result: result.message.isNotNull())
    matched = F.sort_array(get_combinator_ids(F.array_except(branches, errors.branch)))
    return F.transform(bind(matched, find_violations), to_error)


def _branch_id(check: Column, branch_pointer: Column) -> Column:
    """Build the id of a combinator branch. Errors under this id count against that branch only."""
    parent_pointer = check.rules.pointer
    suffix = F.substr(branch_pointer, F.length(parent_pointer) + 1)
    return F.concat(
        check.branch,
        F.lit(" "),
        F.hex(check.path),
        F.lit(":"),
        F.hex(parent_pointer),
        suffix,
    )


def _branch_depth(branch: Column) -> Column:
    return F.regexp_count(branch, F.lit(" "))


def _build_errors(check: Column, violations: Mapping[str, Column]) -> Column:
    details = F.array_compact(
        F.array(
            *(
                F.when(is_violated, f": {name}")
                for name, is_violated in violations.items()
            )
        )
    )
    return F.transform(details, lambda detail: _build_error(check, detail))


def _build_error(check: Column, detail: Column) -> Column:
    return _named_struct(branch=check.branch, message=F.concat(check.path, detail))


def _json_type(json_text: Column) -> Column:
    json_type = F.lit("number")
    for prefix, name in _JSON_TYPE_BY_PREFIX.items():
        json_type = F.when(json_text.startswith(prefix), name).otherwise(json_type)
    return json_type


def _get_typed_value(
    node: Column, data_type: str, keyword: str | None = None
) -> Column:
    """Cast a node's `value`, or its `keyword` field, to `data_type`; null if missing or invalid."""
    return F.try_variant_get(
        node.value, f"$['{keyword}']" if keyword else "$", data_type
    )


def _to_json_text(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _build_pointer(part: Column, *tokens: Column | str) -> Column:
    return F.concat_ws(
        "/", part.pointer, *(F.lit(token).cast("string") for token in tokens)
    )


def _escape_pointer_token(name: Column) -> Column:
    """Escape a name for use as a JSON pointer token."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _concat_non_null(*arrays: Column) -> Column:
    """Concatenate `arrays`, skipping any array that is null."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def _empty_string_array() -> Column:
    return F.array().cast(_STRINGS)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
