"""Generate a small starter training set of synthetic PII and hard negatives mixed with random filler words.

The tagger only uses word shapes and a few cue words, so synthetic lines train it as well as real ones would.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from queuecast.llm.personal_data.shapes import CUES
from queuecast.sources.literals import create_local_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Templates per PII kind. # is a digit, {name} is a random placeholder, and angle brackets mark the labelled span.
PII_TEMPLATES = {
    "email": [
        "<{word}@{word}.org>",
        "<{word}.{word}##@{word}#.{word}.com>",
        "<{word} [at] {word} [dot] com>",
        "<{word}.{word} (at) {word}.net>",
    ],
    "ip": [
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}>",
    ],
    "card": ["<################>", "<#### #### #### ####>", "<####-####-####-####>"],
    "phone": [
        "<+# (###) ###-####>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<+## ## #### ####>",
    ],
    "national_id": ["<###-##-####>"],
    "iban": [
        "<DE## #### #### #### #### ##>",
        "<DE####################>",
        "<GB##BANK##############>",
    ],
    "secret": ['{secret} = "<{key}>"', "{secret}: <{key}>", "{secret} <{key}>"],
    "name": [
        "{title}. <{Word} {Word}>",
        "{title}. <{Word}>",
        "{title} <{Word} {Word}>",
    ],
    "address": ["<{byte} {Word} {street}>", "<#### {Word} {Word} {street}>"],
}
# Numbers, codes and cue words that resemble PII but should not be tagged.
HARD_NEGATIVE_TEMPLATES = [
    "{byte}",
    "{byte} {Word} {Word}",
    "{byte} {byte} {byte} {byte}",
    "####",
    "#### ####",
    "####-####",
    "########",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "#.#",
    "#.##.#",
    "$#,###.##",
    "+##%",
    "(####)",
    "###-#-##-######-#",
    "AB##",
    "AB CD-EF #.#",
    "{word}##",
    "{word}.{word}",
    "https://{word}.org/{word}/###",
    "@{word}",
    "{word} {key}",
    "at {word} dot",
    "{secret} {word}",
    "{secret} = {word}",
    "{Word} {street}",
    "{title} {word}",
]


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` labelled with PII `spans`. Add real rows with the same schema to improve accuracy."""
    rng = Random(seed)
    return create_local_df(
        spark, [_generate_labelled_line(rng) for _ in range(rows)], LABELLED_SCHEMA
    )


def _generate_labelled_line(rng: Random) -> tuple[str, list[dict]]:
    apply_case = rng.choice([str, str, str, str, str.title, str.upper])
    suffixes = rng.choice(
        [["", "", "", "", ",", "."]] * 3 + [["", " |", *string.punctuation]]
    )

    def generate_filler() -> str:
        words = (
            apply_case(rng.choice([str, str, str, str.title])(_generate_word(rng)))
            for _ in range(rng.randrange(5))
        )
        return "".join(f"{word}{rng.choice(suffixes)} " for word in words)

    text, spans = generate_filler(), []
    for _ in range(2):
        kind = rng.choice([*PII_TEMPLATES, *[None] * 7])
        rendered = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng
        )
        if kind:
            before, entity, after = re.split("[<>]", rendered)
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + before),
                    "end": len(text + before + entity),
                }
            )
            rendered = before + entity + after
        text += f"{rendered}{rng.choice(suffixes)} {generate_filler()}"
    return text.rstrip(), spans


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(name: str) -> str:
        match name:
            case "#":
                return rng.choice(string.digits)
            case "word":
                return _generate_word(rng)
            case "Word":
                return (_generate_word(rng) + "a").title()
            case "byte":
                return str(rng.randrange(rng.choice([10, 100, 256, 256])))
            case "quad":
                return f"{rng.getrandbits(16):x}"
            case "key":
                alphabet = string.digits + rng.choice(
                    ["abcdef", "ABCDEF", string.ascii_letters]
                )
                return "".join(rng.choices(alphabet, k=rng.randint(16, 48)))
        cue = rng.choice([word for word, category in CUES.items() if category == name])
        return rng.choice([cue, cue.upper()]) if name == "secret" else cue.title()

    return re.sub(
        r"#|\{\w+\}",
        lambda placeholder: fill_placeholder(placeholder[0].strip("{}")),
        template,
    )


def _generate_word(rng: Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(1, rng.choice([4, 8, 20])))
    )
