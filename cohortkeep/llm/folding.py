"""Normalize obfuscated text and match phrases in it with Aho-Corasick."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import regex

# Map Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТХІЈЅаеорсухіјѕԁ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυ",
    "ABEKMHOPCTXIJSaeopcyxijsd" "ABEZHIKMNOPTYXaikvoptu",
)
# Leetspeak digits. After case folding, uppercase letters serve as markers for ambiguous characters:
# I for i or l, J for i or punctuation, and S for s or punctuation.
_LEET_DIGITS = bytes.maketrans(b"0134578", b"oIeastb")

# Matches one character from a script written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_UNSPACED_ONE = regex.compile(_UNSPACED_SCRIPTS)
_UNSPACED_RUN = regex.compile(f"(?:{_UNSPACED_SCRIPTS} ){{2,}}")
_MAX_UNSPACED_WORD_CHARS = 4

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
)
_NON_LATIN_PATTERN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_INVISIBLE = regex.compile(r"\p{Cf}+")
_NO_LETTERS = regex.compile(r"[^\w$@!]+")
# Leetspeak symbols: one or two dollar signs next to a letter, and @ or ! inside a word.
_LEET_DOLLAR_PATTERN = re.compile(
    r"\$(?<!\$\$)(?:(?<=[^\W\d]\$)\$?(?!\$)|\$?(?=[^\W\d]))"
)
_AT = re.compile(r"@(?<=\w@)(?=\w)")
_EXCLAMATION = re.compile(r"!(?<=[^\W\d]!)(?=[^\W\d])")
_NUMBER_PATTERN = re.compile(rb"( [0-9]+)(?= )")


def fold(text: str) -> str:
    """Normalize case, homoglyphs and leetspeak, and join the words with single spaces.

    Accents are preserved because they distinguish words in the languages that use them. Plain
    numbers are also preserved. In scripts without spaces, each character counts as a word.
    """
    return _resolve_markers(_fold_with_markers(text)).replace("I", "i")


class TermMatcher:
    """Match terms and exceptions with one automaton. Patterns are space-padded for whole words.

    The automaton treats i and l as equal so that 1 can match either. Each hit is then verified.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self.terms = [
            fold(term) + ("*" if term.endswith("*") else "") for term in terms
        ]
        patterns_by_key = defaultdict(dict)
        for term_id, phrase in [
            *enumerate(self.terms),
            *((-1, fold(e)) for e in exceptions),
        ]:
            pattern = f" {phrase} ".removesuffix("* ")
            if not pattern.isspace():
                patterns_by_key[_to_match_key(pattern)][pattern] = term_id
        self._automaton = ahocorasick.Automaton()
        for match_key, patterns in patterns_by_key.items():
            self._automaton.add_word(match_key, patterns)
        self._automaton.make_automaton()

    def mentions(self, text: str) -> tuple[int, list[int]]:
        """Return the word count and the term ID of each match not covered by an exception."""
        padded = f" {_fold_with_markers(text)} "
        term_ids = []
        exception_end = -1
        for _, end, term_id in self._hits(padded):
            if term_id < 0:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_ids.append(term_id)
        return padded.count(" ") - 1, term_ids

    def possible_terms(self, text: str) -> tuple[int, str]:
        """Return the word count and the space-separated words outside any exception phrase.

        For scripts without spaces, every short character n-gram is also included as a word.
        """
        padded = f" {_fold_with_markers(text)} "
        segments = []
        exception_end = 0
        for start, end, term_id in self._hits(padded):
            if term_id < 0:
                segments.append(padded[exception_end : start + 1])
                exception_end = max(exception_end, end)
        words = _resolve_markers("".join(segments) + padded[exception_end:]).replace(
            "I", "i"
        )
        return padded.count(" ") - 1, " ".join([words, *_iter_unspaced_words(words)])

    def _hits(self, padded: str) -> list[tuple[int, int, int]]:
        """Return each match's start, inclusive end and term ID, which is -1 for an exception."""
        variants = {
            _resolve_markers(padded),
            padded.replace("J", " ").replace("S", " "),
        }
        hits = {
            (end - len(pattern) + 1, end, term_id)
            for variant in (variants if len(self._automaton) else ())
            for end, patterns in self._automaton.iter(_to_match_key(variant))
            for pattern, term_id in patterns.items()
            if all(
                variant[end - i] in (char, "I")
                for i, char in enumerate(reversed(pattern))
            )
        }
        # Sort by start, longest first, so that an exception precedes every match it covers.
        return sorted(hits, key=lambda hit: (hit[0], -hit[1], hit[2]))


def _fold_with_markers(text: str) -> str:
    if _NON_LATIN_PATTERN.search(text):
        text = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text)).translate(
            _HOMOGLYPHS
        )
        text = _NO_LETTERS.sub(" ", text.casefold().translate(_HOMOGLYPHS))
        text = _UNSPACED_ONE.sub(r" \g<0> ", text)
    text = _LEET_DOLLAR_PATTERN.sub(lambda match: "S" * len(match[0]), text.casefold())
    text = _EXCLAMATION.sub("J", _AT.sub("a", text))
    parts = _NUMBER_PATTERN.split(
        b" %b " % text.encode().translate(_PUNCTUATION_TO_SPACE)
    )
    parts[::2] = [words.translate(_LEET_DIGITS) for words in parts[::2]]
    return b" ".join(b"".join(parts).split()).decode()


def _resolve_markers(text: str) -> str:
    return text.replace("J", "i").replace("S", "s")


def _to_match_key(text: str) -> str:
    return text.replace("I", "i").replace("l", "i")


def _iter_unspaced_words(words: str) -> Iterator[str]:
    for run in _UNSPACED_RUN.findall(words) if _NON_LATIN_PATTERN.search(words) else ():
        run = run.replace(" ", "")
        for length in range(2, _MAX_UNSPACED_WORD_CHARS + 1):
            yield from (
                run[start : start + length] for start in range(len(run) - length + 1)
            )
