"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Uses the layout from Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four
little-endian data bytes. A control byte stores `length - 1` for four values, two bits each, least
significant bits first. Lengths are known without reading the data bytes, so a table lookup locates
all values at once.
"""

import numpy as np

from ordermill.llm.tasks import sliding_integer_view

_SHIFTS = np.arange(0, 8, 2)
# Lookup tables indexed by control byte: the lengths, offsets and bit masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_USED_BYTES = _MASKS.view(np.uint8).astype(bool)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    byte_mask = _USED_BYTES.take(control, axis=0)
    return control, groups.view(np.uint8).compress(byte_mask.ravel())


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values. Raises `ValueError` if the stream sizes are inconsistent."""
    group_sizes = _GROUP_BYTES.take(control)
    if len(control) != control_size(count) or group_sizes.sum() != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    starts = _STARTS.take(control, axis=0)
    starts += (np.cumsum(group_sizes) - group_sizes)[:, None]
    values = sliding_integer_view(data, 4).take(starts) & _MASKS.take(control, axis=0)
    return values.ravel()[:count]
