"""CRC-32 checksums of any stretches of a text, from one scan over the text.

A checksum register is linear over GF(2): the register after a stretch is what the register
before it becomes over as many zero bytes, combined with the stretch's own. Once the registers
of all prefixes are known, the checksum of any stretch follows from two of them, whatever its
length. All work is vectorised.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0xEDB88320
LANE = 32
ONES = np.uint32(0xFFFFFFFF)


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return table


_BYTE = _byte_table()
# Per power of two: what each byte of a register becomes over so many zero bytes.
_jumps: list[np.ndarray] = []


def _jumped(registers: np.ndarray, power: int) -> np.ndarray:
    """Registers after 2 ** ``power`` zero bytes."""
    while len(_jumps) <= power:
        each = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
        _jumps.append(_jumped(_jumped(each, len(_jumps) - 1), len(_jumps) - 1) if _jumps
                      else (each >> 8) ^ _BYTE[each & 255])
    low, second, third, high = _jumps[power]
    return (low[registers & 255] ^ second[(registers >> 8) & 255]
            ^ third[(registers >> 16) & 255] ^ high[registers >> 24])


def shifted(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each register after its number of zero bytes."""
    out = registers.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero((lengths >> power) & 1)
        out[rows] = _jumped(out[rows], power)
    return out


class PrefixChecksums:
    """Registers of all prefixes of ``raw``, an array of bytes.

    The text is scanned in lanes side by side. A lane's registers start from zero; what the
    lanes before it add is kept once per lane and shifted to where it is needed.
    """

    def __init__(self, raw: np.ndarray):
        lanes = -(-len(raw) // LANE)
        padded = np.zeros(lanes * LANE, np.uint8)
        padded[:len(raw)] = raw
        columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T)
        self.own = np.zeros((LANE + 1, lanes), np.uint32)
        for at, column in enumerate(columns):
            before = self.own[at]
            self.own[at + 1] = (before >> 8) ^ _BYTE[(before ^ column) & 255]
        # After every step a lane's end holds twice as many lanes.
        ends, span = self.own[LANE].copy(), 1
        while span < lanes:
            ends[span:] ^= shifted(ends[:-span], np.full(lanes - span, span * LANE))
            span *= 2
        self.carried = np.concatenate([np.zeros(1, np.uint32), ends])

    def before(self, positions: np.ndarray) -> np.ndarray:
        """The register of the bytes before each position."""
        lane, at = np.divmod(positions, LANE)
        inside = at > 0
        out = self.carried[lane]
        out[inside] = shifted(out[inside], at[inside]) ^ self.own[at[inside], lane[inside]]
        return out

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """CRC-32 of the bytes from each start to its stop."""
        return shifted(self.before(starts) ^ ONES, stops - starts) ^ self.before(stops) ^ ONES
