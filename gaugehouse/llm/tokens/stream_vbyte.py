"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode integers in one to four bytes each.

Byte widths are stored separately from the data, four per control byte. A lookup table maps each
control byte to a mask over the sixteen bytes of four 32-bit integers, avoiding per-byte branching.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the control bytes and data bytes, zero-padding the input to a multiple of four."""
    padded = np.zeros(len(values) + -len(values) % 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = np.zeros(len(padded), np.uint8)
    for width in (1, 2, 3):
        extra_bytes += padded >= 256**width
    control = np.zeros(len(padded) // 4, np.uint8)
    for position, shift in enumerate(_SHIFTS.tolist()):
        control |= extra_bytes[position::4] << shift
    return control, padded.view(np.uint8)[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the stream and return the first `count` integers."""
    padded = np.zeros(4 * len(control), "<u4")
    padded.view(np.uint8)[_stored_byte_indices(control)] = data
    return padded[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
