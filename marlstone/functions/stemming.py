"""English stemming with the classic Snowball (Porter2) algorithm.

Token arrays are stemmed map-side, one Arrow batch at a time, and each distinct word in a batch is
stemmed once. Joining to a stem lookup table instead would shuffle every token in the corpus twice.
"""

import functools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_STEM_CACHE_SIZE = 1 << 18

# Word and suffix lists from the published algorithm.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
_STEP_1A_EXCEPTIONS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_VERB_ENDINGS = ("eed", "eedly", "ed", "edly", "ing", "ingly")
_COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# A y that acts as a consonant is marked as Y during stemming.
_CONSONANT_Y = re.compile(r"(\A|[aeiouy])y")
_VOWEL = re.compile("[aeiouy]")
_R1_PATTERN = re.compile(r"\A(?:gener|commun|arsen)|[aeiouy][^aeiouy]|\Z")
_R2_PATTERN = re.compile(r"[aeiouy][^aeiouy]|\Z")
_SHORT_ENDING = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|\A[aeiouy][^aeiouy])\Z")


def _split_suffix(word: str, suffixes: Iterable[str]) -> tuple[str, str]:
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _strip_plural_suffix(word: str) -> str:
    word, _ = _split_suffix(word, ("'", "'s", "'s'"))
    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _VOWEL.search(base[:-1]) else word


def _strip_verb_suffix(word: str, region_start: int) -> str:
    base, suffix = _split_suffix(word, _VERB_ENDINGS)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= region_start else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    is_short = len(base) == region_start and _SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    base, suffix = _split_suffix(word, replacements)
    if (
        not suffix
        or len(base) < region_start
        or (
            suffix in _REQUIRED_PRECEDING_CHARS
            and base[-1] not in _REQUIRED_PRECEDING_CHARS[suffix]
        )
    ):
        return word
    return base + replacements[suffix]


def stem_word(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) < 3 or word in _IRREGULAR:
        return _IRREGULAR.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1_start = _R1_PATTERN.search(word).end()
    r2_start = _R2_PATTERN.search(word, r1_start).end()
    word = _strip_plural_suffix(word)
    if word in _STEP_1A_EXCEPTIONS:
        return word
    word = _strip_verb_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _COMPOUND_SUFFIXES, r1_start)
    word = _replace_suffix(
        word, _DERIVATIONAL_SUFFIXES, r2_start if word.endswith("ative") else r1_start
    )
    word = _replace_suffix(word, _RESIDUAL_SUFFIXES, r2_start)
    base = word[:-1]
    has_silent_e = (
        word.endswith("e") and len(base) >= r1_start and not _SHORT_ENDING.search(base)
    )
    if has_silent_e or (word.endswith(("e", "ll")) and len(base) >= r2_start):
        word = base
    return word.replace("Y", "y")


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = functools.lru_cache(_STEM_CACHE_SIZE)(stem_word)
    for batch in batches:
        encoded = pc.dictionary_encode(batch.values)
        distinct_stems = pa.array(
            map(cached_stem, encoded.dictionary.to_pylist()), batch.type.value_type
        )
        yield pa.ListArray.from_arrays(
            batch.offsets, distinct_stems.take(encoded.indices), mask=batch.is_null()
        )


def stems(tokens: Column | str) -> Column:
    """Replace each lowercase token in an array with its stem."""
    return F.arrow_udf(_stem_batches, "array<string>")(tokens)
