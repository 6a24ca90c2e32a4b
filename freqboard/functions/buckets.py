"""Sketch bucket rule: SHA-256 of the row number's decimal text followed by the item.

bucket(item, r, w) is the digest of ``str(r) + item`` (UTF-8), read as an
unsigned big-endian 256-bit integer, modulo ``w``. Spark has no 256-bit
integers, so the 64 hex digits of the digest are cut into slices of at most
15 digits (60 bits), each read with ``conv`` as a bigint:

    digest = sum_j slice_j * 16^(e_j)          e_j = hex digits right of slice j
    digest mod w = sum_j ((slice_j mod w) * (16^(e_j) mod w) mod w) mod w

Both factors of each product are below w < 2^31, so it fits in 64 bits. All
of it is built-in SQL, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_WIDTH = 2**31 - 1
_HEX_DIGITS = 64
# Slices of the hex digest as (start, length): 4 digits, then four of 15.
_SLICES = [(0, 4), (4, 15), (19, 15), (34, 15), (49, 15)]


def check_dimensions(width: int, depth: int) -> None:
    if not isinstance(width, int) or not isinstance(depth, int):
        raise TypeError("sketch width and depth must be integers")
    if width < 1 or depth < 1:
        raise ValueError(f"sketch width and depth must be at least 1, got {width} x {depth}")
    if width > MAX_WIDTH:
        raise ValueError(f"sketch width must be below 2^31, got {width}")


def piece_coefficients(width: int) -> list[int]:
    """2^(32 * (7 - j)) mod width for j = 0..7, for reducing a digest in eight 32-bit pieces."""
    return [pow(2, 32 * (7 - j), width) for j in range(8)]


def slice_coefficients(width: int) -> list[int]:
    """16^(digits to the right of slice j) mod width, one per slice of the hex digest."""
    return [pow(16, _HEX_DIGITS - start - length, width) for start, length in _SLICES]


def digest_hex(item: Column, row_idx: Column) -> Column:
    """Lower-case hex SHA-256 of str(row_idx) followed by the item."""
    return F.sha2(F.concat(row_idx.cast("string"), item), 256)


def digest_slices(hex_digest: Column) -> Column:
    """The digest's slices as ``array<bigint>`` (each below 2^60)."""
    return F.array(*[
        F.conv(F.substring(hex_digest, start + 1, length), 16, 10).cast("bigint") for start, length in _SLICES
    ])


def bucket_from_slices(slices: Column, width: int) -> Column:
    """Bucket in 0..width-1 from :func:`digest_slices`, for one width."""
    check_dimensions(width, 1)
    w = F.lit(width)
    total = None
    for j, coef in enumerate(slice_coefficients(width)):
        term = ((slices.getItem(j) % w) * F.lit(coef)) % w
        total = term if total is None else total + term
    return (total % w).cast("int")


def bucket_from_hex(hex_digest: Column, width: int) -> Column:
    """Bucket from a hex digest column; evaluate the digest once before calling this."""
    return bucket_from_slices(digest_slices(hex_digest), width)


def bucket(item: Column, row_idx: Column, width: int) -> Column:
    """bucket(item, row_idx, width) as an int column."""
    return bucket_from_hex(digest_hex(item, row_idx), width)


def width_spec(widths: list[int]) -> Column:
    """``array<struct<width, coefs>>``: each width with its slice coefficients, for :func:`bucket_by_columns`."""
    for w in widths:
        check_dimensions(w, 1)
    return F.array(*[
        F.struct(F.lit(w).alias("width"), F.array(*[F.lit(c).cast("bigint") for c in slice_coefficients(w)]).alias("coefs"))
        for w in widths
    ])


def bucket_by_columns(slices: Column, width: Column, coefs: Column) -> Column:
    """Bucket from digest slices for a width held in a column, with its coefficients in another.

    One small expression serves any number of widths, instead of one
    expression per width.
    """
    w = width.cast("bigint")
    total = None
    for j in range(len(_SLICES)):
        term = ((slices.getItem(j) % w) * coefs.getItem(j)) % w
        total = term if total is None else total + term
    return (total % w).cast("int")
