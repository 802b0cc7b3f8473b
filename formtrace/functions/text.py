"""String expressions."""

from collections.abc import Iterable


def one_of(value: str, options: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate. ``options`` must be constants defined in code."""
    return f"({value} IN ({', '.join(map(repr, options))}))"


def tidy(name: str, canonical_names: Iterable[str]) -> str:
    """Lowercase a name and trim surrounding spaces, tabs and line breaks.

    Nearly all names already match one of ``canonical_names`` and skip normalization.
    """
    return (
        rf"IF({one_of(name, canonical_names)}, {name}, lower(btrim({name}, ' \t\r\n')))"
    )
