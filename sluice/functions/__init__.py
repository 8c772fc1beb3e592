"""Column-level building blocks: decoding, parsing, codecs and helpers."""
