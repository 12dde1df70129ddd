"""Tokenize texts and build templates that replace numbers, units and names with typed placeholders."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import optimization_barrier, evaluate_once
from marlstone.llm.documents import text_or_empty

SlotWords = Mapping[str, Sequence[str]]

# Scripts without spaces between words, in which each character is a token: Thai, Lao, Myanmar, Khmer, Kana and Han.
_UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_SYMBOL = r"\p{L}\p{M}\p{N}$€£%"
TOKEN_PATTERN = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]++|[0-9]++(?:[.,][0-9]++)*+|[{_SYMBOL}]"
LONE_TOKEN_PATTERN = rf"(?m)^[^{_SYMBOL}\n\r]*+({TOKEN_PATTERN})[^{_SYMBOL}\n\r]*+$"

NUMBER, NAME = "<number>", "<name>"


def _expand_word_forms(stems: str, prefixes: str = "", others: str = "") -> list[str]:
    """Return the singular and plural of each stem, with and without each prefix, followed by ``others``."""
    return [
        *map(
            "".join,
            itertools.product(["", *prefixes.split()], stems.split(), ["", "s"]),
        ),
        *others.split(),
    ]


# Spelled-out numbers and common units, keyed by placeholder.
_METRIC_PREFIXES = "nano micro milli centi deci kilo"
SLOT_WORDS = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
        eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
        零 一 二 两 三 四 五 六 七 八 九 十 百 千 万""".split(),
    "<length>": _expand_word_forms("meter metre", _METRIC_PREFIXES, "nm mm cm km")
    + _expand_word_forms("yard mile", others="inch inches foot feet ft"),
    "<mass>": _expand_word_forms("gram gramme", _METRIC_PREFIXES, "mg kg")
    + _expand_word_forms("ounce pound lb ton tonne", others="oz"),
    "<volume>": _expand_word_forms("liter litre", _METRIC_PREFIXES, "ml cl")
    + _expand_word_forms("teaspoon tablespoon cup pint quart gallon"),
    "<time>": _expand_word_forms("second", "nano micro milli")
    + _expand_word_forms("minute hour day week month year decade"),
    "<money>": _expand_word_forms(
        "cent dollar euro rupee peso", others="$ € £ yen yuan"
    ),
    "<share>": ["%", "percent"],
}

# English function words, which are capitalized at the start of a sentence but are not names.
NAME_STOP_WORDS = """
    after all an and are as at be before but by did do does each for from he her his how if in is it of on she
    that the then there they this to was we what when where which who why with you""".split()


def is_slot(symbol: Column) -> Column:
    """Return whether a template symbol is a placeholder."""
    return symbol.startswith("<")


def with_templates(texts: DataFrame, slot_words: SlotWords = SLOT_WORDS) -> DataFrame:
    """Add the lowercase ``tokens`` of ``text``, its ``template``, and each symbol's token offsets as ``bounds``.

    Consecutive names merge into one slot, as does a number followed by spelled-out numbers.
    """

    def to_symbol(token: Column, word: Column) -> Column:
        placeholder = F.coalesce(
            *(F.when(word.isin(*words), slot) for slot, words in slot_words.items()),
            word,
        )
        is_name = (
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(NAME_STOP_WORDS)
        )
        is_slot_word = word.isin(*itertools.chain(*slot_words.values()))
        return (
            F.when(is_slot_word, placeholder)
            .when(word.between("0", ":"), NUMBER)
            .when(is_name, NAME)
            .otherwise(word)
        )

    def normalize_tokens(raw_tokens: Column) -> Column:
        def build_token_struct(words: Column) -> Column:
            return F.struct(
                words.alias("tokens"),
                F.zip_with(raw_tokens, words, to_symbol).alias("typed"),
            )

        return evaluate_once(F.transform(raw_tokens, F.lower), build_token_struct)

    def is_symbol_boundary(index: Column) -> Column:
        current = F.get("typed", index)
        previous = F.get("typed", index - 1)
        return F.when(
            current == previous,
            (current != NAME) & ((current != NUMBER) | (F.get("tokens", index) < ":")),
        ).otherwise(True)

    symbol_starts = F.slice("bounds", 1, F.size("bounds") - 1)
    return (
        texts.select(
            "*",
            F.inline(
                F.array(
                    evaluate_once(
                        F.regexp_extract_all(text_or_empty(), F.lit(TOKEN_PATTERN), 0),
                        normalize_tokens,
                    )
                )
            ),
        )
        .withColumn(
            "bounds",
            optimization_barrier(
                F.filter(F.sequence(F.lit(0), F.size("tokens")), is_symbol_boundary)
            ),
        )
        .withColumn(
            "template",
            optimization_barrier(
                F.transform(symbol_starts, lambda index: F.get("typed", index))
            ),
        )
        .drop("typed")
    )


def slot_values(tokens: str = "tokens", bounds: str = "bounds") -> Column:
    """Return the space-joined tokens of each template symbol. ``tokens`` starts at the first offset in ``bounds``."""
    offsets = F.col(bounds)

    def join_tokens(end: Column, index: Column) -> Column:
        return F.array_join(
            F.slice(tokens, offsets[index] - offsets[0] + 1, end - offsets[index]), " "
        )

    return F.transform(F.slice(offsets, 2, F.size(offsets)), join_tokens)
