"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and each run of non-letter characters is collapsed to one space. Feature hashing
fixes the model size at languages x buckets, regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formtrace.functions import aggregate
from formtrace.llm.batches import map_partition_rows, apply_text_udf, batch_by_size
from formtrace.llm.frames import utf8_bytes_expr, with_struct_fields

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, familiarity double"
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Cap the weight matrix at 128 MB, since it is collected to the driver and broadcast.
_MAX_WEIGHTS = 1 << 25


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of 1 to ``longest`` characters to ``bits``-bit bucket indices."""

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    @property
    def telling(self) -> range:
        """The discriminative n-gram lengths, which are the two longest.

        Shorter n-grams are shared by most languages that use the same script.
        """
        return range(max(self.longest - 1, 1), self.longest + 1)

    def of(self, texts: Sequence[bytes]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Hash each text to a sparse row; return row offsets and the column indices for each n.

        N-grams that cross a text boundary or come from a text with no letters map to the
        sentinel column at index ``buckets``.
        """
        code_points, offsets = _to_code_points(texts)

        def iter_bucket_ids() -> Iterator[np.ndarray]:
            hashes = np.zeros(len(code_points), np.uint32)
            is_invalid = np.repeat(~_has_letters(offsets), np.diff(offsets))
            for shift in range(self.longest):
                hashes = (hashes + np.roll(code_points, -shift)) * _HASH_MULTIPLIER
                bucket_ids = (hashes >> (32 - self.bits)).astype(np.intp)
                bucket_ids[is_invalid] = self.buckets
                yield bucket_ids
                is_invalid[np.maximum(offsets[1:] - 1 - shift, offsets[:-1])] = True

        return offsets, iter_bucket_ids()


def _to_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to space-delimited words; return the code points and per-text offsets."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    text_starts = np.cumsum([0, *map(len, padded[:-1])])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[text_starts] = True
    lengths = np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
    return (
        np.where(is_letter, code_points, _SPACE)[keep_mask],
        np.r_[0, np.cumsum(lengths)],
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: log priors per language and log-likelihoods per language and bucket.

    ``usual_shares`` holds each language's baseline: the fraction of discriminative n-grams in its
    training data that are common in that language.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    ngrams: NgramHasher
    usual_shares: np.ndarray


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Duplicate rows are each counted. If no rows qualify, the model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr("lang", utf8_bytes_expr())
    max_languages = _MAX_WEIGHTS // hasher.buckets
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"Over {max_languages} languages need n-grams of fewer than {hasher.bits} bits"
        )

    def count_ngrams(rows: Iterator[tuple]) -> Iterator[dict]:
        # Row 1 counts discriminative n-grams, row 0 the rest. The sentinel column counts documents.
        counts = defaultdict(lambda: np.zeros((2, hasher.buckets + 1), np.int64))
        for batch in batch_by_size(rows, lambda row: len(row[1])):
            for language in {language for language, _ in batch}:
                offsets, ngram_buckets = hasher.of(
                    [text for label, text in batch if label == language]
                )
                doc_count = counts[language][0, -1] + _has_letters(offsets).sum()
                for n, bucket_ids in enumerate(ngram_buckets, 1):
                    np.add.at(counts[language][int(n in hasher.telling)], bucket_ids, 1)
                counts[language][:, -1] = doc_count, 0
        for language, (other_counts, discriminative_counts) in counts.items():
            seen = np.flatnonzero(other_counts + discriminative_counts)
            bucket_counts = {
                "bucket": seen,
                "n": other_counts[seen] + discriminative_counts[seen],
                "telling": discriminative_counts[seen],
            }
            yield {"lang": [language] * len(seen), **bucket_counts}

    partial_counts = map_partition_rows(
        labelled, count_ngrams, "lang string, bucket int, n long, telling long"
    )
    sum_exprs = {"n": "sum(n)", "telling": "sum(telling)"}
    totals = aggregate(partial_counts, ["lang", "bucket"], **sum_exprs).toArrow()
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), hasher.buckets + 1))
    language_ids = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    bucket_ids = totals["bucket"].to_numpy()
    discriminative_counts = totals["telling"].to_numpy()
    counts[language_ids, bucket_ids] = totals["n"].to_numpy()
    doc_counts = counts[:, -1]
    frequencies = counts[:, :-1]
    # Skip n-grams unseen in training: they carry no signal, and smoothing them would favour the
    # rarest language.
    observed_buckets = np.flatnonzero(frequencies.any(axis=0))
    smoothed = frequencies[:, observed_buckets] + smoothing
    weights = np.zeros(counts.shape, np.float32)
    weights[:, observed_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    common_counts = np.bincount(
        language_ids,
        discriminative_counts * _is_common(weights[language_ids, bucket_ids], hasher),
    )
    baseline_fractions = np.maximum(common_counts, 1) / np.bincount(
        language_ids, discriminative_counts
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        tuple(languages), log_priors, weights, hasher, baseline_fractions
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``text``, adding ``lang_pred``, ``score`` and ``familiarity``.

    ``score`` is the posterior probability over the trained languages, so it can be high for text in
    an unseen language. ``familiarity`` detects that case. It is the fraction of the text's
    discriminative n-grams (3 and 4 characters by default) that are common in the predicted
    language, divided by the same fraction for that language's training data. It is about 1 for
    typical text, a third or less for an unrelated language in the same script, and about 0 for an
    unseen script.

    Ties are broken alphabetically. Text that is null or has no letters gets ``und`` with both
    metrics at 0, as does all text if the model has no languages. Duplicate rows get identical
    results.
    """
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    hasher = model.ngrams
    baseline_fractions = model.usual_shares
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict(texts: list[bytes]) -> dict:
        label_ids, (score, familiarity) = np.full(
            len(texts), len(log_priors)
        ), np.zeros((2, len(texts)))
        if len(log_priors):
            offsets, ngram_buckets = hasher.of(texts)
            ngram_buckets = [
                bucket_ids.astype(np.int32) for bucket_ids in ngram_buckets
            ]
            log_joint = log_priors[:, None] + sum(
                _dense_sparse_matmul(broadcast_weights.value, bucket_ids, offsets)
                for bucket_ids in ngram_buckets
            )
            language_ids = log_joint.argmax(axis=0)
            has_letters = _has_letters(offsets)
            fractions = _common_ngram_fractions(
                broadcast_weights.value, language_ids, ngram_buckets, offsets, hasher
            )
            label_ids[has_letters] = language_ids[has_letters]
            score[has_letters] = (
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letters]
            )
            familiarity[has_letters] = (fractions / baseline_fractions[language_ids])[
                has_letters
            ]
        return {
            "lang_pred": [labels[i] for i in label_ids],
            "score": score,
            "familiarity": familiarity,
        }

    return with_struct_fields(docs, apply_text_udf(predict, _PREDICTION_SCHEMA))


def _is_common(weights: np.ndarray, hasher: NgramHasher) -> np.ndarray:
    """Return a mask of buckets that were seen in training and have at least uniform probability."""
    return (weights >= np.float32(-np.log(hasher.buckets))) & (weights < 0)


def _common_ngram_fractions(
    weights: np.ndarray,
    language_ids: np.ndarray,
    ngram_buckets: Sequence[np.ndarray],
    offsets: np.ndarray,
    hasher: NgramHasher,
) -> np.ndarray:
    """Return the fraction of each text's discriminative n-grams that are common in its language."""
    lengths = np.diff(offsets)
    row_starts = np.repeat(language_ids * weights.shape[1], lengths)
    discriminative_buckets = (ngram_buckets[n - 1] for n in hasher.telling)
    common_counts = sum(
        _is_common(weights.take(row_starts + bucket_ids), hasher).view(np.uint8)
        for bucket_ids in discriminative_buckets
    )
    total_counts = sum(np.maximum(lengths - n + 1, 0) for n in hasher.telling)
    return np.add.reduceat(common_counts, offsets[:-1], dtype=np.int64) / np.maximum(
        total_counts, 1
    )


def _has_letters(offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets) > 1


def _dense_sparse_matmul(
    weights: np.ndarray, column_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Multiply dense weights by the transposed sparse rows, giving a languages x texts matrix."""
    gathered = (row.take(column_indices) for row in weights)
    return np.array(
        [np.add.reduceat(values, offsets[:-1], dtype=float) for values in gathered]
    )
