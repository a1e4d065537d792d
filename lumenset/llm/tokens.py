"""Whole texts as numbered tokens, cut at single bytes of their UTF-8 form.

A byte table says which bytes separate tokens, which end a run of tokens, and which are written in
another way. Letters beyond ASCII have bytes from 0x80 on, so they are never cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Ends a run of tokens; this byte is in no UTF-8 text.
BREAK = b"\xff"


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """A table for `coded_tokens` that lower-cases A-Z, and no other letter."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in spaces:
        table[byte] = ord(" ")
    for byte in breaks:
        table[byte] = BREAK[0]
    return bytes(table)


def coded_tokens(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct tokens of the texts, and the number of each token in order.

    -1 stands for a break, and there is one between two texts. A null text has no tokens. The table
    must turn all ASCII white space into spaces or breaks.
    """
    data = BREAK.join(text or b"" for text in texts.cast(pa.binary()).to_pylist()).translate(table)
    coded = pa.array(data.replace(BREAK, b" \xff ").split(), pa.binary()).dictionary_encode()
    numbers = coded.indices.to_numpy()
    at = coded.dictionary.index(BREAK).as_py()
    return coded.dictionary, np.where(numbers == at, -1, numbers) if at >= 0 else numbers
