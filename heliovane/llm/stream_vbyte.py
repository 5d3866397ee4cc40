"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per 32-bit integer, with lengths stored separately.

Each control byte holds the byte lengths of four values as 2-bit ``length - 1`` codes, least significant
bits first. The data bytes hold the values, little-endian and without padding.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
"""Lookup table from control byte to the byte lengths of its four values."""

_USED_BYTES_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
"""Lookup table from control byte to a mask of which of its four values' 16 bytes are stored."""


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    n_padding = -values.size % 4
    quads = (
        np.concatenate([values, np.zeros(n_padding, values.dtype)])
        .astype("<u4")
        .reshape(-1, 4)
    )
    length_codes = (
        (quads > 0xFF).view(np.uint8)
        + (quads > 0xFFFF).view(np.uint8)
        + (quads > 0xFFFFFF).view(np.uint8)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = np.compress(
        _USED_BYTES_MASK.take(control, axis=0).ravel(), quads.ravel().view(np.uint8)
    )
    return control.tobytes(), data[: data.size - n_padding].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`, using one table lookup per four values."""
    byte_positions = np.flatnonzero(
        _USED_BYTES_MASK.take(np.frombuffer(control, np.uint8), axis=0).ravel()[
            : 4 * count
        ]
    )
    if len(control) != -(-count // 4) or byte_positions.size != len(data):
        raise ValueError("the control bytes don't describe these data bytes")
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[byte_positions] = np.frombuffer(data, np.uint8)
    return values
