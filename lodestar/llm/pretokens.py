"""Cutting texts where a byte-level tokenizer always starts a new token.

The usual split pattern takes one space into the word that follows it, so a
single space between two other characters begins a piece whose tokens depend on
nothing around it. Such pieces repeat a lot, and their tokens can be looked up
instead of being worked out again for each text.
"""

from __future__ import annotations

import regex

#: How byte-level tokenizers split a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_FREE = regex.compile(r"\S(?:.*\S)?", regex.DOTALL)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def stands_alone(piece: str) -> bool:
    """Whether ``piece``, found between two single spaces, has tokens of its own."""
    return _FREE.fullmatch(piece) is not None


def check_vocabulary(spec: dict) -> None:
    """Raise unless the tokenizer splits as ``PATTERN`` says and changes no text."""
    split = spec.get("pre_tokenizer") or {}
    if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer")
            or spec["model"].get("type") != "BPE"):
        raise ValueError("a byte-level BPE tokenizer without normalisation is needed")
    for token in spec.get("added_tokens", []):
        if " " in token["content"] or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"added token {token['content']!r} depends on the white space around it")
