"""Arithmetic and vector expressions."""

from collections.abc import Iterable


def double(number: float) -> str:
    """Format a double literal; Spark SQL would parse a bare ``1.5`` as a decimal."""
    return f"{float(number)!r}D"


def finite(value: str) -> str:
    """Build a predicate that is false for NaN or infinity, null for null, and otherwise true."""
    return f"(abs({value}) < double('Infinity'))"


def floor_to(value: str, step: int) -> str:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return f"(({value}) - pmod({value}, {step}))"


def norm(components: Iterable[str]) -> str:
    """Compute the Euclidean norm of a vector, or null if any component is null."""
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def distance(one: Iterable[str], other: Iterable[str]) -> str:
    """Compute the Euclidean distance between two points, or null if any coordinate is null."""
    return norm(f"{a} - {b}" for a, b in zip(one, other, strict=True))


def pearson(one: str, other: str) -> str:
    """Build a Pearson correlation aggregate; null for constant input, where ``corr`` raises."""
    return f"try_divide(covar_pop({one}, {other}), stddev_pop({one}) * stddev_pop({other}))"


def add_known(one: str, other: str) -> str:
    """Sum the non-null operands, returning null if both are null."""
    return f"coalesce({one} + {other}, {one}, {other})"
