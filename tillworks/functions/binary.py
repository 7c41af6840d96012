"""Column expressions for binary data: base64, UTF-8 and chunked CRC-32 computation."""

from functools import cache
from itertools import accumulate, repeat

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_get,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    sequence,
    shiftright,
    substring,
    substring_index,
    try_to_binary,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

# IEEE CRC-32 in standard reflected form, where the most significant bit is x^0. Powers of x have period 2^32 - 1.
CRC_POLYNOMIAL = 0xEDB88320
CRC_ONE = 1 << 31
CRC_PERIOD = 2**32 - 1


def try_decode_base64(col: ColumnOrName) -> Column:
    """Decode base64, returning null on failure. Spark accepts whitespace and missing padding; see ``is_base64``."""
    return try_to_binary(col, lit("base64"))


def is_base64(col: ColumnOrName, decoded: Column | None = None) -> Column:
    """Check for standard padded base64 without whitespace, the only form that decodes to the size its length implies.

    Pass the result of ``try_decode_base64`` as ``decoded``, if available, to avoid decoding twice.
    """
    text = as_column(col)
    encoded_length = octet_length(text).cast("long")
    padding_length = (
        when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    )
    decoded_length = octet_length(
        try_decode_base64(text) if decoded is None else decoded
    )
    return (4 * (decoded_length.cast("long") + padding_length)).eqNullSafe(
        3 * encoded_length
    )


def decode_utf8(col: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subpart with U+FFFD."""
    return make_valid_utf8(as_column(col).cast("string"))


def count_line_feeds(col: ColumnOrName) -> Column:
    """Count LF bytes. The input need not be valid UTF-8."""
    data = as_column(col)
    return octet_length(data) - octet_length(replace(data.cast("string"), lit("\n")))


def after_last_line_feed(col: ColumnOrName) -> Column:
    """Return the bytes after the last LF, or the entire input if it has no LF."""
    return substring_index(as_column(col).cast("string"), "\n", -1).cast("binary")


def next_utf8_boundary(col: ColumnOrName, offset: int) -> Column:
    """Return the first byte offset at or after ``offset`` that does not split a UTF-8 character."""
    lookahead_hex = F.hex(substring(col, offset + 1, 3))
    continuation_bytes = regexp_extract(lookahead_hex, "^(?:[89AB].)*", 0)
    return offset + shiftright(length(continuation_bytes), 1)


def crc_shift(crc: Column, n_bytes: Column) -> Column:
    """Return a chunk's contribution to the combined CRC-32, given its ``crc`` and the ``n_bytes`` that follow it.

    The combined CRC-32 is the XOR of all chunk contributions. Shifts are additive, and a negative shift undoes
    a positive one, so chunks can be shifted before the total length is known.
    """
    exponent = pmod(n_bytes, lit(CRC_PERIOD))
    tables = [
        expr(f"array({','.join(f'{power}L' for power in table)})")
        for table in _build_crc_power_tables()
    ]
    digits = [
        shiftright(exponent, 8 * i).bitwiseAND(255).cast("int")
        for i in range(len(tables))
    ]
    factors = [get(table, digit) for table, digit in zip(tables, digits)]
    return aggregate(array_remove(array(*factors), CRC_ONE), crc, _crc_multiply)


def _crc_multiply(left: Column, right: Column) -> Column:
    """Multiply two polynomials modulo the CRC polynomial using Horner's rule."""

    def step(acc: Column, bit: Column) -> Column:
        times_x = shiftright(acc, 1).bitwiseXOR(acc.bitwiseAND(1) * CRC_POLYNOMIAL)
        return times_x.bitwiseXOR(bit_get(left, bit) * right)

    return aggregate(sequence(lit(0), lit(31)), lit(0).cast("long"), step)


@cache
def _build_crc_power_tables() -> list[list[int]]:
    """Build lookup tables where table i holds x^(8 * b * 256^i) for each value b of a length's i-th byte."""

    def multiply(left: int, right: int) -> int:
        acc = 0
        for bit in range(32):
            acc = (acc >> 1) ^ (acc & 1) * CRC_POLYNOMIAL ^ (left >> bit & 1) * right
        return acc

    tables, base = [], CRC_ONE >> 8
    for _ in range(4):
        *table, base = accumulate(repeat(base, 256), multiply, initial=CRC_ONE)
        tables.append(table)
    return tables
