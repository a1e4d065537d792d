"""Image header facts read from encoded bytes with built-in column functions.

The format comes from the file signature, never from the file name. PNG
width, height and colour type come from the IHDR chunk; BMP width, height and
bit depth from the info header; GIF size from the logical screen descriptor.
Everything runs as JVM-side expressions (no decoding, no Python), so
profiling a table of pictures reads only the first bytes of each value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File signatures, as hex of the leading bytes.
PNG_SIGNATURE = "89504E470D0A1A0A"
BMP_SIGNATURE = "424D"
JPEG_SIGNATURE = "FFD8FF"
GIF_SIGNATURES = ("474946383761", "474946383961")  # GIF87a, GIF89a
TIFF_SIGNATURES = ("49492A00", "4D4D002A")  # little-endian, big-endian

# Bytes needed before a header counts as complete: PNG through the IHDR data,
# BMP through the bit count, GIF through the screen size.
PNG_HEADER_BYTES = 29
BMP_HEADER_BYTES = 30
GIF_HEADER_BYTES = 10

# PNG colour type to colour mode.
PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}


def _hex_at(b: Column, pos: int, length: int) -> Column:
    """Hex of ``length`` bytes starting at 1-based ``pos``."""
    return F.hex(F.substring(b, pos, length))


def _uint_be(b: Column, pos: int, length: int) -> Column:
    return F.conv(_hex_at(b, pos, length), 16, 10).cast("bigint")


def _uint_le(b: Column, pos: int, length: int) -> Column:
    parts = [_hex_at(b, pos + i, 1) for i in reversed(range(length))]
    return F.conv(F.concat(*parts), 16, 10).cast("bigint")


def _int32_le(b: Column, pos: int) -> Column:
    u = _uint_le(b, pos, 4)
    return F.when(u >= 2**31, u - 2**32).otherwise(u)


def image_format(b: Column) -> Column:
    """'png', 'bmp', 'jpeg', 'gif', 'tiff'; 'missing' for null; 'unknown' otherwise or when cut short."""
    n = F.length(b)
    head = _hex_at(b, 1, 8)
    return (
        F.when(b.isNull(), F.lit("missing"))
        .when(head.startswith(PNG_SIGNATURE) & (n >= PNG_HEADER_BYTES), F.lit("png"))
        .when(head.startswith(BMP_SIGNATURE) & (n >= BMP_HEADER_BYTES), F.lit("bmp"))
        .when(head.startswith(JPEG_SIGNATURE), F.lit("jpeg"))
        .when(
            (head.startswith(GIF_SIGNATURES[0]) | head.startswith(GIF_SIGNATURES[1])) & (n >= GIF_HEADER_BYTES),
            F.lit("gif"),
        )
        .when(head.startswith(TIFF_SIGNATURES[0]) | head.startswith(TIFF_SIGNATURES[1]), F.lit("tiff"))
        .otherwise(F.lit("unknown"))
    )


def image_mode(b: Column, fmt: Column | None = None) -> Column:
    """PNG colour mode (L, LA, RGB, RGBA, P), RGB for 24-bit BMP, else null."""
    fmt = image_format(b) if fmt is None else fmt
    color_type = _uint_be(b, 26, 1)
    png_mode = F.lit(None).cast("string")
    for code, mode in PNG_MODES.items():
        png_mode = F.when(color_type == code, F.lit(mode)).otherwise(png_mode)
    bmp_bits = _uint_le(b, 29, 2)
    return F.when(fmt == "png", png_mode).when((fmt == "bmp") & (bmp_bits == 24), F.lit("RGB"))


def image_size(b: Column, fmt: Column | None = None) -> tuple[Column, Column]:
    """``(width, height)`` in pixels from the header, null when unknown."""
    fmt = image_format(b) if fmt is None else fmt
    width = (
        F.when(fmt == "png", _uint_be(b, 17, 4))
        .when(fmt == "bmp", F.abs(_int32_le(b, 19)))
        .when(fmt == "gif", _uint_le(b, 7, 2))
    )
    height = (
        F.when(fmt == "png", _uint_be(b, 21, 4))
        .when(fmt == "bmp", F.abs(_int32_le(b, 23)))
        .when(fmt == "gif", _uint_le(b, 9, 2))
    )
    return width.cast("int"), height.cast("int")
