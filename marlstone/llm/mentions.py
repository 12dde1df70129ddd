"""Extraction of candidate PII tokens with their shape and context features."""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import regex

from marlstone.llm.identifiers import Span, extract_digits

SHAPES = ("word", "digits", "code", "access key", "mailbox", "identifier")
CONTEXTS = ("opening", "inside", "name", "number", "secret")

# Cue words that precede PII, grouped by PII type, and the abbreviated cues that may end in a full stop.
CUES = {
    "name": "mr mrs ms dr prof herr frau mme monsieur madame sr sra señor señora name named surname author",
    "number": "tel phone telephone mobile fax call account card iban passport ssn",
    "secret": "password passwd pwd passphrase secret token key apikey bearer",
}
ABBREVIATIONS = frozenset("mr mrs ms dr prof mme sr sra tel".split())

_CONTEXT_BY_CUE = {
    word: context for context, cue_words in CUES.items() for word in cue_words.split()
}
# A value after an equals sign, or after a password cue and a colon, is a single code token regardless of its content.
_CANDIDATE = regex.compile(
    r"""(?:=|:(?<=(?i:pass(?:word|wd|phrase)|pwd):))\ ?["']?\K(?P<code>[^\s"',;\0]{6,}+)
    |\m(?:(?P<digits>[0-9]++(?:(?:[ .-]|\)\ ?)[0-9]++)*+)\M
        |(?P<code>[A-Za-z_&!@$%^*]{0,200}+[0-9][\w&!@$%^*]*+)
        |(?P<word>(?:\p{Lu}['’])?\p{Lu}\w++(?:-\p{Lu}\w++)*+))""",
    regex.VERBOSE,
)
_LEFT_CONTEXT = regex.compile(
    r"(\p{L}{0,20})(?: number| no\.)?(?: is)?(\W{0,5})", regex.REVERSE
)
_RIGHT_CONTEXT = regex.compile(r" \p{Ll}{1,20}| ?\W?")
_ACCESS_KEY = regex.compile(r"AKIA[0-9A-Z]{16}|gh[opsu]_\w{30,}|sk_live_\w{16,}")
_MAILBOX_WORD = regex.compile(r"[a-z]{3,}")
_SENTENCE_ENDS = frozenset(".!?\n")
_LOCAL_DIGITS = 7
_MIN_CODE_LENGTH = 6


class Mention(NamedTuple):
    """A candidate PII token. Tokens share a ``key`` if they differ only in case or end in the same seven digits."""

    start: int
    end: int
    key: str
    shape: str
    context: str = "inside"
    previous: str = ""
    following: str = ""
    form: str = ""


def find_mentions(text: str, identifiers: Sequence[Span]) -> Iterator[Mention]:
    """Yield mentions derived from ``identifiers``, then the capitalised words, long numbers and codes outside them."""
    for kind, start, end in identifiers:
        if kind == "email":
            local_part = text[start : text.index("@", start)].lower()
            yield from (
                Mention(start, start, word, "mailbox")
                for word in _MAILBOX_WORD.findall(local_part)
            )
        elif kind != "ip":
            yield Mention(
                start,
                start,
                extract_digits(text[start:end])[-_LOCAL_DIGITS:],
                "identifier",
            )
    text = _mask_spans(text, identifiers)
    for match in _CANDIDATE.finditer(text):
        shape, key, (start, end) = match.lastgroup, match[0].lower(), match.span()
        if shape == "digits":
            key = extract_digits(key)[-_LOCAL_DIGITS:]
        if shape != "word" and len(key) < (
            _LOCAL_DIGITS if shape == "digits" else _MIN_CODE_LENGTH
        ):
            continue
        if shape == "word" and key in _CONTEXT_BY_CUE:
            continue
        if end - start >= 20 and _ACCESS_KEY.fullmatch(match[0]):
            shape = "access key"
        previous, separator = _LEFT_CONTEXT.match(text, 0, start).groups()
        previous = previous.lower()
        is_sentence_start = not previous or (
            not _SENTENCE_ENDS.isdisjoint(separator) and previous not in ABBREVIATIONS
        )
        context, previous = (
            ("opening", "")
            if is_sentence_start
            else (_CONTEXT_BY_CUE.get(previous, "inside"), previous + separator)
        )
        yield Mention(
            start,
            end,
            key,
            shape,
            context,
            previous,
            _RIGHT_CONTEXT.match(text, end)[0],
            _word_shape(match[0][:40]),
        )


def _word_shape(token: str) -> str:
    """Collapse runs of uppercase letters, other letters and digits, keeping punctuation: O'Neill becomes "A'Aa"."""
    if token.isalpha() and token.istitle():
        return "Aa"
    char_classes = (
        "A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c
        for c in token
    )
    return "".join(char_class for char_class, _ in itertools.groupby(char_classes))


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    if not spans:
        return text
    chars = list(text)
    for _, start, end in spans:
        chars[start:end] = "\0" * (end - start)
    return "".join(chars)
