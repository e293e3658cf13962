"""Term matching for text that may have been obfuscated to evade filters."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import regex

# Cyrillic, Greek and other homoglyphs of Latin letters. As in Unicode's confusable skeletons,
# "l" and "i" map to the same letter, because "1" and a capital "I" can represent either.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "lLіІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ոηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they replace.
LEET_TRANSLATION = str.maketrans("01345789@$!|", "oieastbgasii")

# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_PATTERN = (
    "[\u0e00-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
# Standalone token that marks a sentence boundary in normalized text.
SENTENCE_MARK = "."

_UNSPACED_RUN = re.compile(f"{UNSPACED_SCRIPT_PATTERN}{UNSPACED_SCRIPT_PATTERN}*")
# Punctuation attached to the next word is treated as obfuscation, not as a sentence boundary.
_SENTENCE_END = re.compile(r"[.!?;\u061f\u0964\u3002](?![\w@$!|])|\n\s*\n")
_PARAGRAPH_SEPARATOR = "\u2029"
_LEET_RUN = re.compile("[0-9@$!|][0-9@$!|]*")
_SPACE, _INVISIBLE = ord(" "), 0


def _decode_leet_run(run: re.Match) -> str:
    """Decode a run of leetspeak characters, unless it is a number or trailing punctuation."""
    text, matched = run.string, run[0]
    follows_letter = text[run.start() - 1].isalpha()
    if text[run.end()].isalpha():
        return (matched if follows_letter else matched.lstrip("@!|")).translate(
            LEET_TRANSLATION
        )
    return (
        matched.rstrip("@$!|").translate(LEET_TRANSLATION)
        if follows_letter
        else matched
    )


def count_words(text: str) -> int:
    """Count words, treating every two characters of an unspaced script as one word."""
    return len(text.split()) + sum(map(len, _UNSPACED_RUN.findall(text))) // 2


class TextNormalizer:
    """Normalizes text to canonical tokens, with a space before and after each.

    Normalizes case, width, style, invisible characters, homoglyphs and leetspeak. Precomposed
    accented letters are preserved because they distinguish words. ``SENTENCE_MARK`` prevents
    phrases from matching across sentences. In unspaced scripts each character is a token, so a
    term can match at any position.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "replace")
        self._table = np.full_like(code_points, _SPACE)
        for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", characters):
            self._table[run.start() : run.end()] = code_points[run.start() : run.end()]
        for run in regex.finditer(r"[\p{Cf}̀-ͯ]+", characters):
            self._table[run.start() : run.end()] = _INVISIBLE
        for capital in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
            self._table[ord(capital)] = ord(capital.lower()[0])
        for letter, homoglyphs in HOMOGLYPHS.items():
            self._table[list(map(ord, homoglyphs))] = ord(letter)
        self._table[ord(_PARAGRAPH_SEPARATOR)] = ord(SENTENCE_MARK)

    def __call__(self, text: str) -> str:
        text = unicodedata.normalize("NFKC", f" {text} ")
        text = _UNSPACED_RUN.sub(lambda run: f" {' '.join(run[0])} ", text)
        text = _LEET_RUN.sub(
            _decode_leet_run, _SENTENCE_END.sub(f" {_PARAGRAPH_SEPARATOR} ", text)
        )
        code_points = self._table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        if not code_points.all():
            code_points = code_points[code_points != _INVISIBLE]
        normalized = code_points.tobytes().decode("utf-32-le")
        while "  " in normalized:
            normalized = normalized.replace("  ", " ")
        return normalized.rstrip(f" {SENTENCE_MARK}") + " "


class TermMatcher:
    """Finds whole-word terms and phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()) -> None:
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (normalized := self._fold(phrase)).strip():
                self._automaton.add_word(normalized, (index, len(normalized)))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[int]:
        """Return the term index of each match that is not contained in an exception phrase."""
        hits: list[tuple[int, int, int]] = []
        exception_end = -1
        # Matches are ordered by end offset, then longest first. An exception therefore comes after
        # the terms it contains, except those that end at the same offset.
        matches = self._automaton.iter(self._fold(text)) if self._automaton else ()
        for end, (index, length) in matches:
            start = end - length
            if index is None:
                overlapping = []
                while hits and hits[-1][0] > start:
                    overlapping.append(hits.pop())
                hits += [hit for hit in reversed(overlapping) if hit[1] < start]
                exception_end = end
            elif end != exception_end:
                hits.append((end, start, index))
        return [index for _, _, index in hits]
