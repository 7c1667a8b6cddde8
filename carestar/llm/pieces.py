"""Cut texts where a byte-level BPE tokenizer always starts a new token.

The split pattern of these tokenizers lets a token begin with one space but never hold a space
after another character. So a text may be cut before a space, unless the space stands inside a run
of white space, where the pattern looks ahead. The same piece always gives the same tokens, and
texts repeat most of their pieces.
"""

from __future__ import annotations

import json
import re

#: A space inside a run of white space: the next character decides which token it joins.
_RUN = re.compile(r"\s (?:\s|\Z)")
#: A space between two other characters, where a cut is right whatever the rest of the text holds.
RESET = re.compile(r"(?<=\S) (?=\S)")
_CUT = re.compile(r"(?= \S)")


def special_tokens(tokenizer_path: str) -> dict[str, int]:
    """The added tokens of a tokenizer file, which the library recognises anywhere in a text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def special_pattern(specials: dict[str, int]) -> re.Pattern | None:
    """Pattern that splits a text around special tokens and keeps them."""
    return re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None


def pieces(text: str) -> list[str]:
    """Pieces of ``text``, which holds no special token, that a tokenizer may take one by one.

    Each piece but the first is given without its leading space.
    """
    if _RUN.search(text) is None:
        return text.split(" ")
    first, *rest = [p for p in _CUT.split(text)]
    return [first, *[p[1:] for p in rest]]
