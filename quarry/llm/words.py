"""Words of a text, shared by the operators of this package.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. ``bytes.split`` cuts UTF-8 text at exactly these characters, and
``bytes.lower`` changes only the letters A to Z.
"""

from __future__ import annotations

import pyarrow as pa


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return [text or b"" for text in texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()]
