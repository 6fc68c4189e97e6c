"""DuckDB expressions that extract a JSON value only if it has the expected type."""


def document(text: str) -> str:
    """Parse text as JSON, returning null unless it is a valid JSON object."""
    return (
        f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN try_cast({text} AS JSON) END"
    )


def as_string(value: str) -> str:
    """Extract a JSON string as text, returning null for other types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def as_double(value: str) -> str:
    """Cast a JSON number to DOUBLE, returning null for other types."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({value} AS DOUBLE) END"


def as_integer(value: str) -> str:
    """Cast a JSON integer to BIGINT, returning null for other types."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END"


def as_list(value: str) -> str:
    """Extract a JSON array as a list, returning null for other types."""
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def every(values: str, name: str, condition: str) -> str:
    """Check that `condition` holds for every list element, bound to `name`. A null list yields null."""
    return f"len(list_filter({values}, lambda {name}: {condition})) = len({values})"
