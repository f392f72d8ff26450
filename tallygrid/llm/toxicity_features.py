"""Extracts the dense features used to score toxicity and the terms used to learn its lexicon."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.arrays import TokenizedTexts, as_list, offsets_to_parent_indices

FEATURES = (
    "lexicon_density",
    "lexicon_weight_density",
    "padded_weight_density",
    "lexicon_weight",
    "strongest_term",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Common English insults, counted independently of the learned lexicon.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "fool",
    "fuck",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "shit",
    "stupid",
)
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
    "eres",
)
# Characters substituted for letters to evade filters.
LEETSPEAK_TABLE = str.maketrans(
    {
        "0": "o",
        "1": "i",
        "3": "e",
        "4": "a",
        "5": "s",
        "7": "t",
        "!": "i",
        "$": "s",
        "@": "a",
    }
)
# Prefixes of these lengths serve as stems, matching a word's inflected and compound forms.
STEM_LENGTHS = (4, 6)
# Added to a text's word count to smooth frequencies, so that one word does not dominate a short text.
PADDING_WORDS = 200
# A term with this frequency in a text gets the text's full vote. Votes are integers, so their sums are exact.
FULL_VOTE_FREQUENCY = 0.01
FULL_VOTE = 1000

_STRIP_CHARS = f" {string.punctuation}¡¿«»“”„‘’…"
# Matches digits or symbols between letters, as in "id1ot", or separated letters, as in "f.o.o.l".
_OBFUSCATION_PATTERN = r"\pL[013457!$@*]+\pL|^(?:\pL[._-]){3,}\pL$"
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", "._-")


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity. ``weights[t, f]`` is learned without fold ``f``; the last column uses all folds."""

    terms: pa.Array
    weights: np.ndarray

    def weights_of(self, terms: pa.Array) -> np.ndarray:
        padded = np.vstack([self.weights, np.zeros(self.weights.shape[1])]).astype(
            np.float32
        )
        return padded[
            pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1).to_numpy()
        ]


class Tokens:
    """Tokenized texts. String operations run once per distinct word; ``numbers`` holds each token's vocabulary index."""

    def __init__(self, texts: pa.Array):
        tokenized = TokenizedTexts.of(texts)
        self.counts = tokenized.counts
        self.owners = offsets_to_parent_indices(tokenized.first)
        self.numbers, vocabulary = tokenized.numbered()
        self.written = vocabulary.cast(pa.string())
        self.bare = pc.utf8_trim(self.written, _STRIP_CHARS)
        lowercased = pc.utf8_lower(self.bare)
        self.disguised = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(LEETSPEAK_TABLE | _STRIP_SEPARATORS_TABLE)
            for word in as_list(lowercased.filter(self.disguised))
        ]
        self.plain = pc.replace_with_mask(
            lowercased, self.disguised, pa.array(deobfuscated, pa.string())
        )

    def terms(self) -> list[pa.Array]:
        """Return each distinct word's normalized form and stems. A trailing space distinguishes stems from words."""
        stems = [
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in STEM_LENGTHS
        ]
        return [
            self.plain,
            *(pc.binary_join_element_wise(stem, "", " ") for stem in stems),
        ]

    def spread(self, per_word: pa.Array) -> np.ndarray:
        return per_word.to_numpy(zero_copy_only=False).take(self.numbers)

    def totals(self, per_token: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(per_token)
        return np.bincount(
            self.owners[positions], per_token[positions], len(self.counts)
        )

    def rates(self, per_token: np.ndarray) -> np.ndarray:
        return self.totals(per_token) / np.maximum(self.counts, 1)


def compute_term_votes(
    texts: pa.Array, classes: np.ndarray, class_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms of ``texts`` and each term's total votes per class.

    A text's vote is proportional to the smoothed term frequency, capped at ``FULL_VOTE``. A single mention in a
    long text thus has little weight, and no text, however long or repetitive, gives a term more than one full vote.
    """
    tokens = Tokens(texts)
    term_variants = tokens.terms()
    terms = pa.concat_arrays(term_variants).dictionary_encode()
    token_term_ids = (
        terms.indices.to_numpy()
        .reshape(len(term_variants), -1)[:, tokens.numbers]
        .astype(np.int64)
    )
    pairs, pair_counts = pc.value_counts(
        (token_term_ids * len(texts) + tokens.owners).ravel()
    ).flatten()
    term_ids, text_ids = np.divmod(pairs.to_numpy(), len(texts))
    frequencies = pair_counts.to_numpy() / (tokens.counts + PADDING_WORDS)[text_ids]
    votes = np.rint(FULL_VOTE * np.minimum(frequencies / FULL_VOTE_FREQUENCY, 1))
    totals = np.bincount(
        term_ids * class_count + classes[text_ids],
        votes,
        len(terms.dictionary) * class_count,
    )
    return terms.dictionary, totals.reshape(-1, class_count)


def extract_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using its fold's lexicon weights. Texts without words get all zeros."""
    tokens = Tokens(texts)
    word_weights = np.maximum.reduce(
        [lexicon.weights_of(terms) for terms in tokens.terms()]
    )
    weights = word_weights[tokens.numbers, folds[tokens.owners]]
    in_lexicon = weights > 0
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, tokens.owners[in_lexicon], weights[in_lexicon])
    is_insult = tokens.spread(pc.is_in(tokens.plain, pa.array(INSULTS)))
    is_second_person = tokens.spread(pc.is_in(tokens.plain, pa.array(SECOND_PERSON)))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.bare), pc.greater(pc.utf8_length(tokens.bare), 1)
    )
    punctuation_counts = pc.subtract(
        pc.subtract(pc.utf8_length(tokens.written), pc.utf8_length(tokens.bare)), 1
    )
    features = {
        "lexicon_density": tokens.rates(in_lexicon),
        "lexicon_weight_density": tokens.rates(weights),
        "padded_weight_density": tokens.totals(weights)
        / (tokens.counts + PADDING_WORDS),
        "lexicon_weight": tokens.totals(weights),
        "strongest_term": max_weights,
        "insult_density": tokens.rates(is_insult),
        "second_person_density": tokens.rates(is_second_person),
        "second_person_proximity": _proximity(
            tokens,
            np.flatnonzero(in_lexicon | is_insult),
            np.flatnonzero(is_second_person),
        ),
        "capitals_rate": tokens.rates(tokens.spread(is_all_caps)),
        "punctuation_rate": tokens.rates(tokens.spread(punctuation_counts)),
        "exclamation_rate": tokens.rates(
            tokens.spread(pc.count_substring(tokens.written, "!"))
        ),
        "obfuscation_rate": tokens.rates(tokens.spread(tokens.disguised)),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _proximity(
    tokens: Tokens, abusive_idx: np.ndarray, second_person_idx: np.ndarray
) -> np.ndarray:
    """Return, per text, the inverse minimum distance between abusive and second-person words, or 0 if it lacks either."""
    proximity = np.zeros(len(tokens.counts))
    insertion_points = np.searchsorted(second_person_idx, abusive_idx)
    for neighbors in (
        (insertion_points - 1, insertion_points) if len(second_person_idx) else ()
    ):
        nearest_idx = second_person_idx.take(neighbors, mode="clip")
        in_same_text = tokens.owners[nearest_idx] == tokens.owners[abusive_idx]
        np.maximum.at(
            proximity,
            tokens.owners[abusive_idx],
            in_same_text / np.maximum(np.abs(nearest_idx - abusive_idx), 1),
        )
    return proximity
