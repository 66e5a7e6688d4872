"""Normalize text so that obfuscated spellings of a word (homoglyphs, leetspeak) compare equal."""

import re
import sys
import unicodedata

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each Latin letter to the digits, symbols and Cyrillic, Greek or stroked letters that resemble it.
# The digit 1 resembles both i and l, so those two letters normalize to the same character.
HOMOGLYPHS = {
    "a": "4@аАαΑɑ",
    "b": "8ВвΒβ",
    "c": "сСϲ¢",
    "d": "ԁđ",
    "e": "3еЕεΕ€",
    "g": "9ɡ",
    "h": "һНнΗ",
    "i": "1lіІιΙıłӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "0оОοΟø",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υμ",
    "v": "νѵ",
    "w": "ωԝ",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_BAR_IN_WORD_PATTERN = re.compile(r"[!|](?<=\w.)(?=\w)")
# Long runs of symbols and standalone numbers or prices should not be treated as obfuscated letters.
_NON_LETTER_PATTERN = re.compile(
    r"[0-9@$€¢](?:(?<=[@$])[@$]{2,}|(?<![\w@$€¢].)[0-9@$€¢]*+(?!\w))"
)


class TextNormalizer(dict):
    """Normalizes text, caching the translation of each code point on first use."""

    def words(self, text: str) -> list[str]:
        """Split text into case-folded words, removing accents and invisible characters and replacing homoglyphs."""
        cleaned = _NON_LETTER_PATTERN.sub(" ", _BAR_IN_WORD_PATTERN.sub("i", text))
        return cleaned.translate(self).split()

    def __missing__(self, code_point: int) -> str:
        decomposed = "".join(
            _HOMOGLYPH_TO_LETTER.get(char, char)
            for char in unicodedata.normalize("NFKD", chr(code_point))
        )
        base_chars = (
            char
            for char in decomposed.casefold()
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        normalized = "".join(
            _HOMOGLYPH_TO_LETTER.get(char, char if char.isalnum() else " ")
            for char in base_chars
        )
        self[code_point] = _HOMOGLYPH_TO_LETTER.get(chr(code_point), normalized)
        return self[code_point]
