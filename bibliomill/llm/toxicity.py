"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick on normalized, deobfuscated text."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.llm.batches import (
    SPACE,
    Characters,
    tokenize_ascii,
    decode_texts,
    lengths_to_offsets,
    to_struct_array,
    iter_text_blocks,
    slice_texts_by_size,
)
from bibliomill.llm.columns import text_or_empty, with_struct_fields
from bibliomill.llm.training import optimize_adam, sample_labelled_documents, sigmoid
from bibliomill.session import cached, available_cores

MAX_LABELLED_ROWS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)

# Benign phrases that contain an otherwise insulting word.
DEFAULT_ALLOWLIST = (
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Maps each Latin letter to its Cyrillic, Greek and other lookalikes.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, mapped to the letters they replace. Those for "i" may also mean "l".
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SUBSTITUTIONS |= {"@": "a", "$": "s", "!": "i", "|": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LENGTH_NORM_WORDS = 100
_MAX_BIAS = -2.0
_COUNT_COLUMNS = ("toxic_holders", "holders", "toxic_uses", "uses")
_MATCH_SCHEMA = (
    "toxicity double, toxic_hits bigint, entries array<bigint>, densities array<double>"
)


class Lexicon(NamedTuple):
    """Weighted words and phrases. An entry that ends in ``*`` is a stem and matches as a prefix.

    Hits inside a phrase from ``exceptions`` are ignored. ``bias`` is the logit of a text with no hits.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = DEFAULT_ALLOWLIST
    bias: float = -4.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_hits``, replacing columns of those names.

    The score is ``sigmoid(bias + sum of the hits' weights / sqrt(1 + words / 100))`` over the whole
    text. Matching normalizes case, width, homoglyphs, invisible characters and leetspeak such as ``1d10t``;
    accents are preserved because they distinguish words. Null and empty texts have no hits. Rows are scored
    independently without a shuffle, so duplicate rows get the same score and empty input gives empty output.
    """
    return with_struct_fields(
        docs, _match_lexicon(text, lexicon).dropFields("entries", "densities")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    exceptions: Sequence[str] = DEFAULT_ALLOWLIST,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Fit a lexicon on at most ``max_labelled_rows`` documents from :func:`sample_labelled_documents`.

    Words and stems are counted over deduplicated toxic and clean texts, so duplicates of a toxic text
    do not make its neutral words look toxic. The weights of all entries strongly associated with the toxic
    class are then fitted jointly on every sampled document, so words that merely co-occur with insults
    get near-zero weight. The lexicon is empty unless the sample contains both classes.
    """
    sample = sample_labelled_documents(
        docs, labels, label, max_labelled_rows, doc_id, text
    )
    deduplicated = sample.groupBy("text", "label").agg(
        F.min("draw").alias("draw"), F.count("*").alias("copies")
    )
    with cached(
        deduplicated.repartition(available_cores(docs.sparkSession), "draw")
    ) as examples:
        entries = _select_candidate_entries(examples)
        if not entries:
            return Lexicon({}, exceptions)
        matched = examples.select(
            "*",
            _match_lexicon(
                "text", Lexicon(dict.fromkeys(entries, 0.0), exceptions)
            ).alias("hits"),
        )
        hits = (
            matched.select("draw", "label", "copies", "hits.entries", "hits.densities")
            .toArrow()
            .sort_by("draw")
        )
    weights, bias = _fit_weights(hits, len(entries))
    return Lexicon(
        {entry: float(weight) for entry, weight in zip(entries, weights) if weight > 0},
        exceptions,
        bias,
    )


def _normalize_texts(texts: Sequence[str]) -> Characters:
    """Normalize texts to lowercase letters, digits and leetspeak symbols, with single spaces as separators."""

    def normalize_character(character: str) -> str:
        if character.isalnum() or character in LEET_SUBSTITUTIONS:
            return _HOMOGLYPH_TO_LATIN.get(character) or character.lower()[0]
        return "" if unicodedata.category(character) in ("Cf", "Mn", "Mc") else " "

    return Characters.folded(
        [unicodedata.normalize("NFKC", text) for text in texts], normalize_character
    )


def _to_skeleton(character: str) -> str:
    """Map characters that are confusable in leetspeak to one canonical letter."""
    return "i" if character == "l" else LEET_SUBSTITUTIONS.get(character, character)


class _LexiconMatcher:
    """Finds entries and allowlisted phrases in one pass over a text's skeleton, then verifies each match."""

    def __init__(self, lexicon: Lexicon):
        phrases = [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]
        normalized = _normalize_texts([phrase for _, phrase in phrases])
        joined_patterns = normalized.joined()
        by_skeleton = defaultdict(list)
        for (entry_id, phrase), start, end in zip(
            phrases, normalized.starts, normalized.starts[1:]
        ):
            if pattern := joined_patterns[start:end].strip():
                by_skeleton["".join(map(_to_skeleton, pattern))].append(
                    (entry_id, pattern, phrase.endswith("*"))
                )
        self._automaton = ahocorasick.Automaton()
        for skeleton, candidates in by_skeleton.items():
            self._automaton.add_word(skeleton, candidates)
        self._automaton.make_automaton()

    def hits(self, texts: Characters) -> np.ndarray:
        """Return ``(start offset, entry index)`` for each hit not covered by the allowlist."""
        joined_text = texts.joined()
        matches = (
            self._automaton.iter(texts.translated(_to_skeleton).joined())
            if len(self._automaton)
            else ()
        )
        spans = []
        is_allowlisted = np.zeros(len(joined_text), bool)
        for last_index, candidates in matches:
            for entry_id, pattern, is_stem in candidates:
                start, end = last_index + 1 - len(pattern), last_index + 1
                if joined_text[start - 1].isalpha() or (
                    joined_text[end].isalpha() and not is_stem
                ):
                    continue
                matched_text = joined_text[start:end]
                if matched_text != pattern and not self._is_disguise(
                    matched_text, pattern
                ):
                    continue
                if entry_id is None:
                    is_allowlisted[start:end] = True
                else:
                    spans.append((start, end, entry_id))
        valid_hits = [
            (start, entry_id)
            for start, end, entry_id in spans
            if not is_allowlisted[start:end].all()
        ]
        return np.array(valid_hits, np.int64).reshape(-1, 2)

    @staticmethod
    def _is_disguise(matched_text: str, pattern: str) -> bool:
        """Return whether the strings share at least one letter and differ only by leetspeak substitutions."""
        letter_pairs = [
            (actual, expected)
            for actual, expected in zip(matched_text, pattern)
            if actual.isalpha() and expected.isalpha()
        ]
        return bool(letter_pairs) and all(
            actual == expected for actual, expected in letter_pairs
        )


def _match_lexicon(text: str, lexicon: Lexicon) -> Column:
    """Return a struct of each text's score, hit count, matched entries and their length-normalized counts."""

    def match_block(
        matcher: _LexiconMatcher, weights: np.ndarray, texts: pa.Array
    ) -> pa.Array:
        normalized = _normalize_texts(decode_texts(texts))
        num_texts = len(texts)
        word_counts = (
            np.add.reduceat(normalized.codes == SPACE, normalized.starts[:-1]) - 1
        )
        hit_starts, entry_ids = matcher.hits(normalized).T
        hit_rows = np.searchsorted(normalized.starts, hit_starts, "right") - 1
        pairs, counts = np.unique(hit_rows << 32 | entry_ids, return_counts=True)
        row_ids, entry_ids = np.divmod(pairs, 1 << 32)
        densities = counts / np.sqrt(1 + word_counts[row_ids] / _LENGTH_NORM_WORDS)
        offsets = lengths_to_offsets(np.bincount(row_ids, minlength=num_texts))
        return to_struct_array(
            toxicity=sigmoid(
                lexicon.bias
                + np.bincount(row_ids, densities * weights[entry_ids], num_texts)
            ),
            toxic_hits=np.bincount(
                hit_rows[np.unique(hit_starts, return_index=True)[1]],
                minlength=num_texts,
            ),
            entries=pa.ListArray.from_arrays(offsets, entry_ids),
            densities=pa.ListArray.from_arrays(offsets, densities),
        )

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(lexicon)
        weights = np.fromiter(lexicon.weights.values(), float)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    match_block(matcher, weights, texts[chunk])
                    for chunk in slice_texts_by_size(texts)
                ]
            )

    return F.arrow_udf(match_batches, _MATCH_SCHEMA).asNondeterministic()(
        text_or_empty(text)
    )


def _select_candidate_entries(examples: DataFrame, min_llr: int = 5) -> list[str]:
    """Return the words and stems that occur in at least two toxic examples and are overrepresented in that class.

    An entry can qualify by document frequency, which is robust to one clean text repeating a word, or by term
    frequency, which is robust to long clean texts containing almost every stem and works better with few labels.
    """
    text_bytes = F.octet_length("text") + 1
    toxic_fractions = examples.agg(
        F.avg(F.col("label").cast("int")),
        F.sum(F.when(F.col("label"), text_bytes)) / F.sum(text_bytes),
    )
    doc_fraction, byte_fraction = toxic_fractions.first()
    if doc_fraction in (None, 0, 1):
        return []
    llr = F.greatest(
        _log_likelihood_ratio("toxic_holders", "holders", doc_fraction),
        _log_likelihood_ratio("toxic_uses", "uses", byte_fraction),
    )
    candidates = (
        examples.mapInArrow(
            _count_entries,
            "entry string, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        )
        .groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter((F.col("toxic_holders") > 1) & (llr >= min_llr))
    )
    return sorted(candidates.select("entry").toArrow()["entry"].to_pylist())


def _log_likelihood_ratio(
    toxic_count: str, total_count: str, base_rate: float, min_ratio: int = 8
) -> Column:
    """Compute the log-likelihood ratio against the null hypothesis that an entry's toxic fraction is ``base_rate``.

    The result is null unless the entry is at least ``min_ratio`` times as frequent in toxic as in clean texts.
    """
    toxic = F.col(toxic_count)
    total = F.col(total_count)

    def compute_llr_term(observed: Column, expected_prob: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (total * expected_prob))
        ).otherwise(0.0)

    is_overrepresented = (
        toxic * (1 - base_rate) >= min_ratio * (total - toxic) * base_rate
    )
    return F.when(
        is_overrepresented,
        compute_llr_term(toxic, base_rate)
        + compute_llr_term(total - toxic, 1 - base_rate),
    )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-block document and term frequencies of each word and stem, for toxic texts and overall."""

    def decode_leet(character: str) -> str:
        return (
            LEET_SUBSTITUTIONS.get(character, character) if character.isalnum() else " "
        )

    for block in iter_text_blocks(batches, 1 << 22):
        normalized = _normalize_texts(decode_texts(block["text"])).translated(
            decode_leet
        )
        joined_text = normalized.joined()
        words, row_ids = tokenize_ascii(
            pa.array(
                [joined_text[start:end] for start, end in pairwise(normalized.starts)]
            )
        )
        words, is_toxic = words.dictionary_encode(), block["label"].to_numpy(
            zero_copy_only=False
        )
        for terms in (
            words.dictionary,
            *(_extract_stems(words.dictionary, length) for length in STEM_LENGTHS),
        ):
            terms = terms.dictionary_encode(null_encoding="encode")
            term_ids, num_terms = terms.indices.to_numpy().astype(np.int64)[
                words.indices.to_numpy()
            ], len(terms.dictionary)
            pairs = np.sort(term_ids * len(block) + row_ids)
            pair_terms, pair_rows = np.divmod(pairs, len(block))
            is_first = np.diff(pairs, prepend=-1) > 0
            in_toxic = is_toxic[pair_rows]
            ids_to_count = (
                pair_terms[is_first & in_toxic],
                pair_terms[is_first],
                pair_terms[in_toxic],
                pair_terms,
            )
            counts = (np.bincount(ids, minlength=num_terms) for ids in ids_to_count)
            yield pa.record_batch(
                [terms.dictionary, *counts], ["entry", *_COUNT_COLUMNS]
            ).drop_null()


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word followed by ``*``, or null for shorter words."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _fit_weights(
    hits: pa.Table, num_entries: int, l2_penalty: float = 0.05
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression on the hit densities, capping the bias so clean texts score low."""
    labels = hits["label"].to_numpy()
    sample_weights = hits["copies"].to_numpy()
    row_ids = np.repeat(
        np.arange(len(labels)), pc.list_value_length(hits["entries"]).to_numpy()
    )
    entry_ids, densities = (
        pc.list_flatten(hits[name]).to_numpy() for name in ("entries", "densities")
    )
    weights = np.zeros(num_entries)
    bias = np.array([_MAX_BIAS])

    def compute_gradients() -> list[np.ndarray]:
        errors = sample_weights * (
            sigmoid(
                bias + np.bincount(row_ids, densities * weights[entry_ids], len(labels))
            )
            - labels
        )
        return [
            np.bincount(entry_ids, densities * errors[row_ids], num_entries)
            + l2_penalty * weights,
            errors.sum(keepdims=True),
        ]

    def constrain() -> None:
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, _MAX_BIAS, out=bias)

    optimize_adam(
        [weights, bias], compute_gradients, steps=600, rate=0.2, constrain=constrain
    )
    return weights, float(bias[0])
