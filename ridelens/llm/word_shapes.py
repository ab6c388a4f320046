"""Tokenization and word-shape features for PII tagging.

A token is a word stripped of leading and trailing punctuation. Its shape is its sequence of character classes, so
``078-05-1120`` is "three digits, dash, two digits, dash, four digits". The only lexical features are the cue words
below, which include some common given names, so a tagger cannot overfit to the vocabulary of its training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import Ragged
from ridelens.llm.hashing import mix64, span_hashes, word_bounds

# Cue words that precede or accompany PII, grouped by role.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "name": "name surname signed patient customer vorname nachname nom nombre",
    "secret": "token key secret password passwd apikey api_key api-key access_token bearer passwort contraseña",
    "telephone": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "identity": "ssn passport iban account",
    "birth": "born birth dob birthday geboren",
    "street": "street avenue ave road lane drive boulevard blvd",
    "street_first": "rue calle avenida",
    "at": "at",
    "dot": "dot",
    "copula": "is ist est es on am",
    "month": "january february march april may june july august september october november december",
    "given": """
        aaron adam ahmed aisha alejandro alexander alice amanda amy andrew angela anna anthony antonio barbara benjamin
        brian carlos carmen catherine charles christopher claire daniel david deborah diego dmitri edward elizabeth
        emily emma eric fatima fernando francisco françois friedrich gabriel george giovanni hannah hans helen henry
        hiroshi ibrahim isabel ivan jacob jacques james jane jason javier jeffrey jennifer jessica john jonathan jorge
        josé joseph joshua juan julia karen katherine kenneth kevin klaus laura linda lisa lucy luis manuel margaret
        maria marie martin mary matthew melissa michael michelle miguel mohammed nancy nicholas nicole olga oliver
        olivia omar pablo patricia patrick paul pedro peter philippe pierre priya rachel rahul rebecca richard robert
        ryan samuel sandra sarah sophie stefan stephanie stephen steven susan thomas timothy ursula william wolfgang
    """,
}

FEATURE_COUNT = 1 << 20

_EDGE_PUNCTUATION = b"!\"#$%&'()*,.:;<>?[]{}|"
_LOWER, _UPPER, _DIGIT = (ord(char) for char in "aA0")
_LENGTH_BANDS = [1, 2, 3, 4, 5, 6, 8, 12, 16, 20, 28]

# Each template combines (attribute, offset) pairs, with offsets relative to the current token.
_FEATURE_TEMPLATES = (
    (("cue", -1), ("cue", 1)),
    (("shape", 0),),
    (("outline", 0),),
    (("makeup", 0),),
    (("outline", 0), ("edges", 0)),
    (("shape", -1), ("edges", -1), ("shape", 0)),
    (("shape", 0), ("edges", 0), ("shape", 1)),
    (("outline", -1), ("edges", -1), ("outline", 0)),
    (("outline", 0), ("outline", 1)),
    (("cue", 0), ("edges", 0)),
    (("cue", 0), ("outline", 0)),
    (("cue", -1), ("outline", 0)),
    (("cue", 0), ("outline", 0), ("edges", 0), ("outline", 1)),
    (("cue", -1), ("outline", -1), ("edges", -1), ("outline", 0)),
    (("cue", -1), ("edges", -1), ("makeup", 0)),
    (("cue", -2), ("cue", -1), ("outline", -1), ("classes", 0)),
    (("cue", -2), ("cue", -1), ("makeup", 0)),
    (("cue", 1), ("edges", 1), ("outline", 1), ("classes", 0)),
    (("cue", 2), ("outline", 2), ("outline", 1), ("outline", 0)),
)


@dataclass(frozen=True)
class Tokens:
    """Token byte spans. ``lines`` holds each line's token offset, and ``edges`` encodes the stripped punctuation."""

    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    edges: np.ndarray


def tokenize(texts: Ragged) -> Tokens:
    """Split on whitespace and around ``=``, then strip surrounding punctuation. Punctuation-only words are kept."""
    data = texts.values
    is_equals = data == ord("=")
    equals_positions = np.flatnonzero(is_equals)
    starts, ends = word_bounds(
        Ragged(
            data,
            np.sort(
                np.concatenate([texts.offsets, equals_positions, equals_positions + 1])
            ),
        )
    )
    punct_mask = Ragged(
        np.isin(np.arange(256), list(_EDGE_PUNCTUATION))[data], texts.offsets
    )
    punct_starts, punct_ends = punct_mask.runs()
    has_leading = punct_mask.values[starts]
    has_trailing = punct_mask.values[ends - 1]
    trimmed_starts = starts.copy()
    trimmed_ends = ends.copy()
    trimmed_starts[has_leading] = punct_ends[
        np.searchsorted(punct_starts, starts[has_leading])
    ]
    trimmed_ends[has_trailing] = punct_starts[
        np.searchsorted(punct_ends, ends[has_trailing])
    ]
    has_content = trimmed_starts < trimmed_ends
    starts = np.where(has_content, trimmed_starts, starts)
    ends = np.where(has_content, trimmed_ends, ends)
    leading = (has_leading & has_content) * data[starts - 1]
    trailing = (has_trailing & has_content) * data.take(ends, mode="clip")
    line_breaks = np.concatenate([np.flatnonzero(data == ord("\n")), texts.offsets])
    return Tokens(
        starts,
        ends,
        np.unique(np.searchsorted(starts, line_breaks)),
        256 * leading.astype(np.int64) + trailing,
    )


def features(data: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return a matrix of hashed feature ids, with one row per token and one column per template."""
    line_ids = Ragged(tokens.starts, tokens.lines).rows()
    attributes = {
        name: values.astype(np.uint64) + 1
        for name, values in _token_attributes(data, tokens).items()
    }
    same_line = {
        offset: _shift(line_ids + 1, offset) == line_ids + 1 for offset in range(-2, 3)
    }
    context = {
        (name, offset): _shift(attributes[name], offset) * same_line[offset]
        for name, offset in set().union(*_FEATURE_TEMPLATES)
    }
    feature_ids = np.empty((len(_FEATURE_TEMPLATES), len(line_ids)), np.int32)
    for index, template in enumerate(_FEATURE_TEMPLATES):
        feature_hash = np.uint64(index)
        for key in template:
            feature_hash = (feature_hash + context[key]) * np.uint64(
                0x9E3779B97F4A7C15 + 2 * index
            )
        feature_ids[index] = mix64(feature_hash) & np.uint64(FEATURE_COUNT - 1)
    return feature_ids.T


def _token_attributes(data: np.ndarray, tokens: Tokens) -> dict[str, np.ndarray]:
    """Compute the per-token attributes used by the feature templates.

    ``outline`` collapses runs of the same character class, while ``shape`` preserves digit counts. ``classes`` is a
    bitmask of the classes present (lowercase, uppercase, digit, other), and ``makeup`` adds a length bucket to it.
    """
    classes = _character_classes(data)
    is_run_start = np.ones(len(data), bool)
    is_run_start[1:] = classes[1:] != classes[:-1]
    is_run_start[tokens.starts] = True

    def filter_classes(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
        return classes[mask], offsets[tokens.starts], offsets[tokens.ends]

    outline, starts, ends = filter_classes(is_run_start)
    bits = np.select(
        [outline == _LOWER, outline == _UPPER, outline == _DIGIT], [1, 2, 4], 8
    ).astype(np.uint8)
    class_flags = np.bitwise_or.reduceat(
        np.append(bits, np.uint8(0)), np.column_stack([starts, ends]).ravel()
    )[::2]
    return {
        "shape": span_hashes(*filter_classes(is_run_start | (classes == _DIGIT))),
        "outline": span_hashes(outline, starts, ends),
        "classes": class_flags,
        "makeup": class_flags
        + 16
        * np.searchsorted(_LENGTH_BANDS, tokens.ends - tokens.starts, side="right"),
        "edges": tokens.edges,
        "cue": _cue_roles(data, tokens),
    }


def _character_classes(data: np.ndarray) -> np.ndarray:
    """Classify each byte as lowercase, uppercase or digit. Other ASCII characters map to themselves.

    Non-ASCII characters are treated as lowercase, except for Latin-1 uppercase letters.
    """
    lookup = np.arange(256, dtype=np.uint8)
    lookup[_LOWER : _LOWER + 26], lookup[128:] = _LOWER, _LOWER
    lookup[_UPPER : _UPPER + 26], lookup[_DIGIT : _DIGIT + 10] = _UPPER, _DIGIT
    classes = lookup[data]
    upper_positions = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F))
    classes[upper_positions] = classes[upper_positions + 1] = _UPPER
    return classes


def _cue_roles(data: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return the 1-based index of each token's role in ``CUES``, or 0 if it is not a cue word."""
    roles = {
        word.encode(): role
        for role, words in enumerate(CUES.values(), 1)
        for word in words.split()
    }
    bounds = np.concatenate(
        [[0], np.column_stack([tokens.starts, tokens.ends]).ravel()]
    )
    lowercased = np.where(data - np.uint8(_UPPER) < 26, data | np.uint8(0x20), data)
    token_bytes = (
        Ragged(lowercased, bounds).to_binary().take(np.arange(1, len(bounds) - 1, 2))
    )
    cue_indices = (
        pc.index_in(token_bytes, pa.array(list(roles))).fill_null(len(roles)).to_numpy()
    )
    return np.array([*roles.values(), 0])[cue_indices]


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Return the value ``offset`` tokens ahead of each position, or zero if out of bounds."""
    return np.pad(values, 2)[2 + offset :][: len(values)]
