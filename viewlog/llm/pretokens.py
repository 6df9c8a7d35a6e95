"""Pre-tokens of byte-level BPE vocabularies: the pieces of a text that are encoded one by one.

Which characters are letters, numbers or white space differs between versions of
Unicode, and so between Python's ``regex`` and the tokenizer libraries.  The libraries
decide here: every character is shown to them once, and texts with characters on
which ``regex`` has another view are split by the libraries' own classes.
"""

from __future__ import annotations

import functools
import itertools

import regex
import tiktoken

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LETTER, NUMBER = r"\s", r"\p{L}", r"\p{N}"


def _every_character() -> str:
    return "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))


def _library_finds(character_class: str, text: str) -> str:
    """All characters of ``text`` that the library counts to the class."""
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    library = tiktoken.Encoding("class", pat_str=character_class, mergeable_ranks=single_bytes, special_tokens={})
    return bytes(library.encode_ordinary(text)).decode()


def _ranges(characters: set[str]) -> str:
    """The inside of a character class that lists ``characters``."""
    runs = itertools.groupby(enumerate(sorted(map(ord, characters))), key=lambda pair: pair[1] - pair[0])
    ends = ([code for _, code in run] for _, run in runs)
    return "".join(f"\\U{codes[0]:08x}-\\U{codes[-1]:08x}" for codes in ends)


@functools.cache
def _patterns() -> tuple[regex.Pattern, regex.Pattern, regex.Pattern | None]:
    """The pattern as ``regex`` reads it, as the libraries do, and one for characters on which they differ."""
    everything, exact, differing = _every_character(), PATTERN, set()
    space, letter, number = (set(_library_finds(c, everything)) for c in (SPACE, LETTER, NUMBER))
    for name, found in ((SPACE, space), (LETTER, letter), (NUMBER, number)):
        differing |= found ^ set(regex.findall(name, everything))
    exact = exact.replace(rf"[^{SPACE}{LETTER}{NUMBER}]", f"[^{_ranges(space | letter | number)}]")
    exact = exact.replace(r"\S", f"[^{_ranges(space)}]")
    for name, found in ((SPACE, space), (LETTER, letter), (NUMBER, number)):
        exact = exact.replace(name, f"[{_ranges(found)}]")
    return regex.compile(PATTERN), regex.compile(exact), regex.compile(f"[{_ranges(differing)}]") if differing else None


def splitter(text: str) -> regex.Pattern:
    """The pattern that cuts ``text`` as the libraries do; its matches joined give the text."""
    usual, exact, differing = _patterns()
    return exact if differing and not text.isascii() and differing.search(text) else usual


def pre_tokenise(text: str) -> list[str]:
    """Pieces of ``text`` that are encoded separately; joined they give ``text``."""
    return splitter(text).findall(text)
