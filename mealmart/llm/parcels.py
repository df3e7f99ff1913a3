"""Batch many small records for shuffling, as one binary message per sender and target."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from mealmart.llm.arrays import (
    from_binary_array,
    find_run_bounds,
    stable_argsort,
    to_binary_array,
)
from mealmart.llm.tasks import Columns

MESSAGE_SCHEMA = "target long, sender long, records binary"


def pack_messages(sender: int, targets: np.ndarray, records: np.ndarray) -> Columns:
    """Group records by target into ``MESSAGE_SCHEMA`` rows, preserving order within a message."""
    if (targets[1:] < targets[:-1]).any():
        order = stable_argsort(targets)
        targets = targets[order]
        records = records.take(order)
    bounds = find_run_bounds(targets)
    return {
        "target": targets[bounds[:-1]],
        "sender": np.full(len(bounds) - 1, sender),
        "records": to_binary_array(records, bounds),
    }


def unpack_messages(
    messages: pa.Table, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records as a flat array, along with the boundary offsets of each message."""
    return from_binary_array(messages["records"], dtype)


def build_replies(
    messages: pa.Table, records: np.ndarray, bounds: np.ndarray
) -> Columns:
    """Build a reply to the sender of each message, skipping empty replies."""
    non_empty = np.flatnonzero(np.diff(bounds))
    return {
        "target": messages["sender"].to_numpy()[non_empty],
        "sender": messages["target"].to_numpy()[non_empty],
        "records": to_binary_array(records, np.append(bounds[non_empty], bounds[-1])),
    }
