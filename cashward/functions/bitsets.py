"""SQL expressions for bitsets that pack integers into 64-bit words to shuffle fewer rows."""

from __future__ import annotations


def word_index(number: str) -> str:
    """Return the index of the 64-bit word that contains ``number``."""
    return f"shiftright({number}, 6)"


def bit_mask(number: str) -> str:
    """Return the single-bit mask for ``number``. Aggregate with ``bit_or`` to build a bitset."""
    return f"shiftleft(1L, int({number} & 63))"


def is_bit_set(bits: str, number: str) -> str:
    """Check whether the bit for ``number`` is set in the word ``bits``."""
    return f"({bits} & {bit_mask(number)} != 0)"


def bits_below(bits: str, position: str) -> str:
    """Mask a word to the bits below ``position`` (0 to 63)."""
    return f"({bits} & ~shiftleft(-1L, {position}))"


def highest_set_bit(bits: str) -> str:
    """Return the position of a word's highest set bit, or null if no bit is set."""
    return f"(length(bin(nullif({bits}, 0))) - 1)"
