"""Generate random filler text to surround the labelled spans in synthetic training examples."""

import random

_SYLLABLES = """
    a al an ar be bo ca co da de di do el en er es fa fi ga ge ha he il in is ka ke la le li lo ma me mi mo na ne no on
    or pa pe qui ra re ri ro sa se si so ta te ti to tra un ur va ve vi wa ze ré né ü ß ña ç
""".split()


def random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(_SYLLABLES, k=rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 4, 5]))
    )


def words(rng: random.Random, min_words: int, max_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(rng.randint(min_words, max_words)))


def random_sentences(rng: random.Random, min_sentences: int, max_sentences: int) -> str:
    def random_sentence() -> str:
        clauses = ", ".join(words(rng, 1, 10) for _ in range(rng.choice([1, 1, 2, 3])))
        return clauses.capitalize() + rng.choice("......!?")

    return " ".join(
        random_sentence() for _ in range(rng.randint(min_sentences, max_sentences))
    )
