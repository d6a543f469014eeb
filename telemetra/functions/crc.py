"""CRC-8 of the humidity/temperature sensor's three-byte frames.

The sensor protects each 16-bit word with CRC-8, polynomial x^8+x^5+x^4+1
(0x31), initial value 0. A frame (word, crc) is intact when the CRC over all
three bytes is 0, that is when the CRC of the word equals the third byte.

The CRC is linear over GF(2), so bit j of the CRC of a word is the parity of
``word & CRC_BIT_MASKS[j]``. That keeps the check to eight ``bit_count`` calls
inside generated code, with no loop and no UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYNOMIAL = 0x31


def _crc_bit_masks(poly: int = POLYNOMIAL) -> list[int]:
    """For each CRC bit, the word bits whose parity gives it.

    Derived from the polynomial: the CRC of the unit word ``1 << i`` says which
    CRC bits word bit i flips.
    """
    def crc_of_word(word: int) -> int:
        crc = 0
        for byte in (word >> 8, word & 0xFF):
            crc ^= byte
            for _ in range(8):
                crc = ((crc << 1) ^ poly) & 0xFF if crc & 0x80 else (crc << 1) & 0xFF
        return crc

    masks = [0] * 8
    for i in range(16):
        flips = crc_of_word(1 << i)
        for j in range(8):
            if flips >> j & 1:
                masks[j] |= 1 << i
    return masks


CRC_BIT_MASKS = _crc_bit_masks()


def _byte(frame: Column, pos: int) -> Column:
    """The unsigned value of byte ``pos`` (1-based) of a binary column.

    Decoding as ISO-8859-1 maps each byte to the character with the same code,
    which ``ascii`` returns; no hex text is built or parsed.
    """
    return F.ascii(F.substring(F.decode(frame, "ISO-8859-1"), pos, 1))


def frame_word(frame: Column) -> Column:
    """The first two bytes of a frame as a big-endian integer (0-65535)."""
    return F.shiftleft(_byte(frame, 1), 8).bitwiseOR(_byte(frame, 2))


def frame_check_byte(frame: Column) -> Column:
    """The third byte of a frame, the transmitted CRC."""
    return _byte(frame, 3)


def crc8_of_word(word: Column) -> Column:
    """CRC-8 of a 16-bit word as an integer 0-255."""
    bits = [
        F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)), j)
        for j, mask in enumerate(CRC_BIT_MASKS)
    ]
    out = bits[0]
    for b in bits[1:]:
        out = out.bitwiseOR(b)
    return out
