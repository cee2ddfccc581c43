"""Heuristics for detecting page boilerplate, such as menus and adverts, from element attributes and headings."""

from __future__ import annotations

import re
from functools import lru_cache

BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())

# Keywords in a class, id or role. Only advert keywords apply to inline elements, as code samples have "comment" spans.
_ADVERT_WORDS = "ad advert advertisement advertising promo sponsor sponsored".split()
_BOILERPLATE_WORDS = """alert banner breadcrumb comment complementary consent contentinfo cookie copyright dialog disclaimer
    footer header masthead menu modal nav navigation newsletter notice pager pagination popup related replies reply
    share sharing sidebar social subscribe toolbar widget""".split()
# Prefixes and suffixes often attached to a keyword without a separator, as in "topnav" and "commentlist".
_POSITION_PREFIXES = "bottom global left main page right side site sub top user".split()
_LAYOUT_SUFFIXES = "area banner bar block box container form links list section slot wrap wrapper".split()
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches the full heading of a boilerplate section, with an optional count.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? )?comments?|\d+ (?:responses?|replies)|leave a (?:comment|reply)"
    r"|kommentare|commentaires|comentarios|related (?:articles|posts|stories)|advertisement|sponsored)"
    r"(?: \(?\d+\)?)?:?",
    re.IGNORECASE,
)


def _compile_hint_pattern(words: list[str]) -> re.Pattern[str]:
    return re.compile(
        f"(?:{'|'.join(_POSITION_PREFIXES)})?(?:{'|'.join(words)})s?(?:{'|'.join(_LAYOUT_SUFFIXES)})?",
        re.IGNORECASE,
    )


_ADVERT = _compile_hint_pattern(_ADVERT_WORDS)
_FURNITURE = _compile_hint_pattern(_ADVERT_WORDS + _BOILERPLATE_WORDS)


def has_boilerplate_hint(names: str) -> bool:
    """Return whether an element's class, id or role marks it as any kind of boilerplate."""
    return _has_word(names, _FURNITURE)


def has_advert_hint(names: str) -> bool:
    """Return whether an element's class, id or role marks it as an advert."""
    return _has_word(names, _ADVERT)


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading introduces comments, adverts or related articles."""
    return _BOILERPLATE_HEADING.fullmatch(heading) is not None


@lru_cache(maxsize=4096)
def _has_word(names: str, pattern: re.Pattern[str]) -> bool:
    candidates = (name for name in names.split() if not _DESCRIPTIVE_NAME.search(name))
    return any(
        pattern.fullmatch(word) for name in candidates for word in _WORD.findall(name)
    )
