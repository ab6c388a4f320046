"""A small labelled dataset for bootstrapping a PII tagger. All names, numbers and keys are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelens.llm import filler
from ridelens.llm.word_shapes import CUES

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template syntax: «kind ...» is a labelled span, {name} a random value, # a digit and ^ an uppercase letter.
PII_TEMPLATES = (
    "{Title}. «name {Word}»",
    "{Title}. «name {Word} {Word}»",
    "{Title} «name {Word}»",
    "{Title} «name {Word} {Word}»",
    "{Name}: «name {Word} {Word}»",
    "{name} {copula} «name {Word} {Word}»",
    "{word} {name} {copula} «name {Word} {Word}»",
    "{name} {copula} «name {Given} {Word}»",
    "{Title}. «name {Given} {Word}»",
    "«name {Given} {Word}»",
    "{word} «name {Given} {Word}»",
    "«name {Given} {Given} {Word}»",
    "«name {Given} ^. {Word}»",
    "«name {Given} {Word}-{Word}»",
    "«address {number} {Word} {Street}»",
    "«address {number} {Word} {Street}, {Word}, ^^ #####»",
    "«address {number} {street_first} {Word}»",
    "«address {Street_first} {Word} {number}»",
    '{secret} = "«secret {key}»"',
    "{SECRET}=«secret {key}»",
    '{SECRET} = "«secret {KEY}»"',
    '"{secret}": "«secret {key}»"',
    "{Secret}: «secret {key}»",
    "{Secret}: «secret {Word}##{word}»",
    "{secret} {copula} «secret {key}»",
    "{Secret} «secret {key}»",
    "«secret {access_key}»",
    "(«telephone ###) ###-####»",
    "«telephone ###-###-####»",
    "«telephone ###.###.####»",
    "{Telephone}: «telephone ### ### ####»",
    "{Telephone}: «telephone ## ## ## ## ##»",
    "{telephone} «telephone ###-####»",
    "{Telephone}. «telephone ####/######»",
    "«id_number ###-##-####»",
    "{IDENTITY}: «id_number ###-##-####»",
    "{Identity} «id_number ^########»",
    "{IDENTITY} «id_number ^^## #### #### #### #### ##»",
    "«id_number ^^####################»",
    "{birth} {copula} «birth_date ##/##/####»",
    "{birth} «birth_date ####-##-##»",
    "{BIRTH}: «birth_date ##.##.####»",
    "{birth} {copula} «birth_date {day} {Month} ####»",
    "{birth} {copula} «birth_date {Month} {day}, ####»",
    "{Birth}: «birth_date {day} {Month} ####»",
    "«spelled_email {word} [at] {word} [dot] com»",
    "«spelled_email {word}.{word} (at) {word} (dot) org»",
    "«spelled_email {word}[at]{word}.com»",
)

# Hard negatives that resemble PII, plus the PII kinds left to the regex detectors because they require validation.
NON_PII_TEMPLATES = (
    *"""
    {number} {number}.{number} {number}% ${number}.## #.#.# v#.{number} #,###,### ^^-^^ ^^{number} {word}_{word}#
    ####-##-## ##/##/#### ##.##.#### ##:## ####-#### ###-#-###-#####-# ########## #############
    {word}{word}{word}{word}{word}{word} {Word}{word}{word}{word}{word} {word}.{word} {word},{word} {word}@{word}
    ################ ####-####-####-#### {number}.{number}.{number}.{number} {word}.##@{word}#.example.com
    """.split(),
    "#### #### #### ####",
    "#### ###### #####",
    "+# (###) ###-####",
    "+# ###-###-####",
    "+## ## #### ####",
    "+# ### ###",
    "https://{word}.example.org/{word}/{key}",
    "{word} {hex}",
    "{word} {key}",
    '{word} = "{key}"',
    "{word} = {number}",
    "{word} = {code}",
    "{code} {code}",
    "{code} {number} {code}",
    '{word}.{word}("{word}", "{number}{word}")',
    '"{word}": "{code}"',
    "- {Word} {number}",
    '{word} = "{word}"',
    "{Word} {Word}",
    "{Word} {Word} {Word}, {Word} #.#.",
    "{WORD} {Word} {Word} {Word}, {word} #.",
    "{Word}. {Word} {word}",
    "{number} {Word} {Word}",
    "{number} {word} {street}",
    "{copula} {Word} {Word}",
    "{copula} {Word}",
    "{word} {copula} ####-##-##",
    "{word} {copula} ##/##/####",
    "{word} {copula} ##.##.####",
    "{word} {copula} {day} {Month} ####",
    "{word} {copula} {Month} {day}, ####",
    "{word} {day} {Month} ####",
    "{word} {day} {Month}",
    "{word} {Month} ####",
    "{Given} {word}",
    "{Given}. {Word} {word}",
    "{given} {Word}",
    "{GIVEN} {WORD}",
    "{word} at {word} {word}",
    "{cue} {word}",
    "{cue} {copula} {word}",
    "{Cue} {word}",
    "{word} {common_cue}. {Word} {word}",
)

_WORD_SEPARATORS = [" "] * 12 + [" | ", "!! ", "*** ", "%%% ", ", ", "  "]


def generate_labelled_examples(
    spark: SparkSession, count: int = 7000, seed: int = 0
) -> DataFrame:
    """Generate lines of filler ``text`` mixed with filled templates, labelled with ``spans`` in code points."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)]),
        LABELLED_SCHEMA,
    )


def _generate_example(rng: random.Random) -> dict:
    separator = rng.choice(_WORD_SEPARATORS)
    apply_case = str.upper if rng.random() < 0.08 else str
    if rng.random() < 0.1:
        placeholders = rng.choices(
            ["{Word}", "{Copula}", "{At}"],
            [rng.choice([0.1, 30]), 3, 1],
            k=rng.randint(2, 30),
        )
        headline = _fill_template(
            rng.choice([" ", " ", " ", ", ", ". "]).join(placeholders), rng
        )
        return {
            "text": f"{filler.words(rng, 0, 2)} {headline} {filler.words(rng, 0, 2)}",
            "spans": [],
        }

    def generate_filler() -> list[str]:
        return list(
            map(
                apply_case,
                filler.random_sentences(rng, 1, 2).split()[rng.randint(0, 3) :][
                    : rng.randint(0, 5)
                ],
            )
        )

    parts = generate_filler()
    for _ in range(rng.choice([1, 1, 2])):
        template = rng.choice(
            PII_TEMPLATES if rng.random() < 0.4 else NON_PII_TEMPLATES
        )
        prefix = "{copula} " if rng.random() < 0.2 else ""
        parts += [
            _fill_template(prefix + template, rng) + rng.choice(["", "", "", ".", ","]),
            *generate_filler(),
        ]
    text, spans = "", []
    for plain_text, kind, value in re.findall(
        "([^«]*)(?:«([a-z_]+) ([^»]*)»)?", separator.join(parts)
    ):
        text += plain_text + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
    return {"text": text, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        name = match.group(1)
        if name is None:
            return rng.choice(
                string.digits if match.group() == "#" else string.ascii_uppercase
            )
        text = _random_value(name.lower(), rng)
        return (
            text.upper()
            if name.isupper()
            else text.capitalize() if name[0].isupper() else text
        )

    return re.sub(r"\{(\w+)\}|[#^]", replace_placeholder, template)


def _random_value(name: str, rng: random.Random) -> str:
    if name == "word":
        return filler.random_word(rng)
    if name == "code":
        parts = (
            rng.choice([str, str.capitalize])(filler.random_word(rng))
            for _ in range(rng.randint(1, 7))
        )
        return "".join(
            part + rng.choice(["", ".", "_", "(", '("', '").', "[0]", "`", "/", "-"])
            for part in parts
        )
    if name == "day":
        return str(rng.randint(1, 31))
    if name == "number":
        return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
    if name == "hex" or (name == "key" and rng.random() < 0.5):
        return "".join(rng.choices("0123456789abcdef", k=rng.choice([24, 32, 40, 64])))
    if name == "access_key":
        return "".join(
            rng.sample(
                rng.choices(string.ascii_uppercase, k=17)
                + rng.choices(string.digits, k=3),
                20,
            )
        )
    if name == "key":
        chars = rng.choices(
            string.ascii_letters + 2 * string.digits, k=rng.randint(16, 48)
        )
        return rng.choice(["", "", "key_", "tok-"]) + "".join(chars)
    cue_groups = {
        "cue": list(CUES),
        "common_cue": ["name", "secret", "telephone", "birth", "at", "copula"],
    }
    return rng.choice(CUES[rng.choice(cue_groups.get(name, [name]))].split())
