"""Point-to-segment distance calculation."""

import numpy as np


def segment_distances(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return point-to-segment distances, with coordinates along the first axis.

    A zero-length segment is treated as a point.
    """
    offset, direction = point - start, end - start
    squared_length = (direction * direction).sum(axis=0)
    fraction = (offset * direction).sum(axis=0) / np.where(
        squared_length > 0, squared_length, np.inf
    )
    residual = offset - np.clip(fraction, 0, 1) * direction
    return np.sqrt((residual * residual).sum(axis=0))
