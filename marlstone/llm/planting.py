"""Generate sentences with synthetic personal data (PII) and hard negatives to inject into unannotated texts.

Corpora rarely come with name annotations. Synthetic sentences provide known labels, while the surrounding real text
provides examples of other content.
"""

import random
import re
import string

from marlstone.llm.identifiers import Span

# Positive templates, containing personal names, numbers and secrets.
PII_TEMPLATES = """
    Please contact {name} | You may contact {name} | Dear {name}, thank you | Hi {name}, welcome | Hello {name}, hi
    Regards, {name} | Sincerely, {name} | It was written by {name} | I spoke with {name} | We met {name}
    She told {name} | They asked {name} | See my friend {name} | See our colleague {name} | Just ask {name}
    {name} said so | {name} wrote back | {name} lives here | Indeed, {name} told us | Well, {name} replied
    It is fine, said {name} | He thanked {name} | Do email {name} | Reach me at {number} | Text me on {number}
    Just dial {number} | My cell is {number} | Her licence is {number} | Log in with {secret} | Your login is {secret}
    Use passcode {secret}"""

# Hard negatives, containing capitalised words, long numbers and codes that are not PII.
NON_PII_TEMPLATES = """
    Dear {role}, thank you | Hello {role}, hi | Hi {role}, welcome | Please contact {role} | Regards, {role}
    Just ask {role} | The {role} may cancel | It is run by {thing} | We flew to {thing} | It was made in {thing}
    It came from {thing} | Read about {thing} | See the {thing} | Use parts of {thing} | It is near {thing}
    Get a {thing} | {thing} is big | It works under {thing} | Order {number} has shipped | It costs {number}
    See invoice {number} | There are {number} items | Build {secret} passed | See commit {secret} | Get a {secret}"""

# Both template sets share these endings, so the ending does not leak the label.
ENDINGS = (
    ".",
    ".",
    "",
    ", too.",
    " today.",
    " by mail.",
    " for details.",
    " in spring.",
    " at once.",
    " and wait.",
)

# Generic forms of address, and common given names from around the world.
ROLES = "All Colleagues Customer Everyone Friends Madam Member Reader Sales Sir Staff Support Team User".split()
GIVEN_NAMES = """
    Ahmed Ali Anna Carlos Daniel David Elena Elizabeth Emma Fatima Hans James Jean John José Juan Laura Linda Maria
    Marie Mary Michael Mohammed Olga Paul Peter Priya Robert Sarah Sofia Thomas Wei William Yuki""".split()


def made_up_lines(seed: int, count: int) -> tuple[str, list[Span]]:
    """Return ``count`` lines of synthetic text and their PII spans. The output is deterministic for a given seed."""
    rng, text, spans = random.Random(seed), "", []
    for _ in range(count):
        templates = rng.choice([PII_TEMPLATES, NON_PII_TEMPLATES, NON_PII_TEMPLATES])
        prefix, kind, suffix = re.split(
            "[{}]", rng.choice(re.split(r" \| |\n +", templates.strip()))
        )
        value = _generate_fake_value(kind, rng)
        if templates is PII_TEMPLATES:
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix}{rng.choice(ENDINGS)}\n"
    return text, spans


def _generate_fake_value(kind: str, rng: random.Random) -> str:
    def generate_word() -> str:
        syllables = (
            rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )
        return ("".join(syllables) + rng.choice(["", *"lnrst"])).capitalize()

    def fill_pattern(pattern: str, alphabet: str) -> str:
        return "".join(
            rng.choice(alphabet) if char == "#" else char for char in pattern
        )

    if kind == "name":
        given_name = rng.choice([generate_word(), rng.choice(GIVEN_NAMES)])
        surname = generate_word()
        surname = rng.choice(
            [
                *[surname] * 4,
                f"O'{surname}",
                f"Mc{surname}",
                f"{generate_word()}-{surname}",
            ]
        )
        return rng.choice([given_name, surname, *[f"{given_name} {surname}"] * 2])
    if kind == "number":
        return fill_pattern(
            rng.choice(["### ### ####", "###-###-####", "0### ######", "#########"]),
            string.digits,
        )
    if kind == "secret":
        return fill_pattern(
            f"###{rng.randrange(10)}{'#' * rng.randint(3, 9)}",
            string.ascii_letters + string.digits,
        )
    return (
        rng.choice(ROLES)
        if kind == "role"
        else " ".join(generate_word() for _ in range(rng.randint(1, 2)))
    )
