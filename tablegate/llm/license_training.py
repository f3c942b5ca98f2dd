"""Train the license classifier on augmented templates, with corpus prose as negative examples."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import list_array, list_offsets, offsets_to_row_indices
from tablegate.llm.fitting import minimize, sigmoid
from tablegate.llm.license_templates import (
    SUFFIXES,
    HARD_NEGATIVES,
    PREFIXES,
    RIGHTS_RESERVED,
    TEMPLATES,
    UNKNOWN,
)
from tablegate.llm.licenses import (
    CLASSES,
    MIN_SIMILARITY,
    Features,
    LicenseModel,
    Vocabulary,
    split_paragraphs,
)
from tablegate.llm.sampling import sample_documents
from tablegate.llm.tasks import Columns, iter_chunks, map_batches
from tablegate.llm.texts import Texts

SAMPLE_SIZE = 1000

_AUGMENTATIONS_PER_TEMPLATE = 40
_WORD_DROPOUT_RATE = 0.04
_DUAL_LICENSE_FRACTION = 0.25
_FOLDS = 4
_PENALTY = 0.1
_ITERATIONS = 60

# Template words that do not name a license. Added to examples as noise so they get low weights.
_PLAIN_WORDS = sorted(
    filter(str.islower, {*" ".join(chain(HARD_NEGATIVES, *TEMPLATES.values())).split()})
)
_MAX_PLAIN_WORDS = 12

# License families that can be combined in a dual-license notice.
_SOFTWARE_LICENSES = ("agpl", "apache", "bsd", "gpl", "lgpl", "mit", "mpl")


def fit_license_model(docs: DataFrame, sample_size: int = SAMPLE_SIZE) -> LicenseModel:
    """Fit the classifier, sampling up to ``sample_size`` prose paragraphs from as many documents.

    Each template and hard negative is augmented many times, sometimes with a second license, and
    half of the results are mixed into a prose paragraph. Hard negatives and plain prose form the
    unknown class. Real notices often match no template, so scores are calibrated on a separate set
    of examples, using models that each hold out a quarter of the templates.
    """
    vocabulary, rng = Vocabulary(), random.Random(0)
    prose = _sample_prose_features(docs, vocabulary, sample_size).dense(len(vocabulary))
    examples, labels, folds = _build_training_examples(vocabulary, prose[::2], rng)
    calibration_examples, calibration_labels, _ = _build_training_examples(
        vocabulary, prose[1::2], rng
    )
    fold_weights = (
        _fit_logistic_regressions(examples[folds != fold], labels[folds != fold])
        for fold in range(_FOLDS)
    )
    scores = np.concatenate(
        [calibration_examples @ weights for weights in fold_weights]
    ).reshape(-1, 1)
    scale, shift = _fit_logistic_regressions(
        _with_bias(scores), np.tile(calibration_labels.reshape(-1, 1), (_FOLDS, 1))
    )
    weights = scale * _fit_logistic_regressions(examples, labels)
    return LicenseModel(vocabulary, weights[:-1], weights[-1] + shift)


def _build_training_examples(
    vocabulary: Vocabulary, prose: np.ndarray, rng: random.Random
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and fold assignments for augmented templates and plain prose."""
    template_ids, families, texts = zip(*_augment_templates(rng), strict=True)
    examples = vocabulary.features(Texts.of(pa.array(texts))).dense(len(vocabulary))
    if len(prose):
        contexts = prose[rng.choices(range(len(prose)), k=len(examples) // 2)]
        examples[: len(contexts)] = np.maximum(examples[: len(contexts)], contexts)
    classes = [*families, *[[UNKNOWN]] * len(prose)]
    labels = np.array(
        [[name in example_classes for name in CLASSES] for example_classes in classes]
    )
    folds = np.append(template_ids, range(len(prose))) % _FOLDS
    return _with_bias(np.vstack([examples, prose])), labels, folds


def _with_bias(examples: np.ndarray) -> np.ndarray:
    return np.pad(examples, [(0, 0), (0, 1)], constant_values=1)


def _sample_prose_features(
    docs: DataFrame, vocabulary: Vocabulary, sample_size: int
) -> Features:
    """Return the features of sampled paragraphs, excluding those similar to a license template."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches):
            paragraphs, offsets = split_paragraphs(texts)
            chunk_features = vocabulary.features(paragraphs)
            doc_ids = chunk["doc_id"].take(offsets_to_row_indices(offsets))
            yield {
                "doc_id": doc_ids,
                "columns": list_array(chunk_features.columns, chunk_features.offsets),
            }

    features_df = map_batches(
        sample_documents(docs, sample_size),
        extract_features,
        "doc_id bigint, columns array<int>",
    )
    sample = (
        features_df.orderBy(F.xxhash64("doc_id", "columns"))
        .limit(sample_size)
        .toArrow()
    )
    columns = sample["columns"].combine_chunks()
    features = Features(columns.flatten().to_numpy(), list_offsets(columns))
    is_prose = vocabulary.similarities(features).max(axis=1) < MIN_SIMILARITY
    return features.take(np.flatnonzero(is_prose))


def _augment_templates(rng: random.Random) -> Iterator[tuple[int, list[str], str]]:
    """Yield the source template index, classes and text of each augmented example."""
    templates_by_family = {UNKNOWN: HARD_NEGATIVES, **TEMPLATES}
    templates = [
        (family, template)
        for family, variants in templates_by_family.items()
        for template in variants
    ]
    for template_id, (family, template) in (
        list(enumerate(templates)) * _AUGMENTATIONS_PER_TEMPLATE
    ):
        prefix, families = rng.choice(PREFIXES), [family]
        notice = template.replace(
            "under ", rng.choice(["under ", "under the terms of ", ""])
        )
        if family in _SOFTWARE_LICENSES and rng.random() < _DUAL_LICENSE_FRACTION:
            same_fold = templates[template_id % _FOLDS :: _FOLDS]
            other_family, other_notice = rng.choice(
                [entry for entry in same_fold if entry[0] in _SOFTWARE_LICENSES]
            )
            notice = f"{notice} or {other_notice}"
            families = [family, other_family]
        # A license takes precedence over a rights-reserved prefix, but a hard negative does not.
        if family == UNKNOWN and TEMPLATES[RIGHTS_RESERVED][0] in prefix:
            families = [RIGHTS_RESERVED]
        words = f"{prefix} {notice} {rng.choice(SUFFIXES)}".split()
        words += rng.sample(_PLAIN_WORDS, rng.randint(0, _MAX_PLAIN_WORDS))
        yield template_id, families, " ".join(
            word for word in words if rng.random() > _WORD_DROPOUT_RATE
        )


def _fit_logistic_regressions(examples: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``labels`` and return the weights."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (examples @ weights.astype(np.float32)).astype(float)
        errors = (sigmoid(scores) - labels).astype(np.float32)
        return np.logaddexp(0, scores).sum() - scores[labels].sum(), examples.T @ errors

    return minimize(
        loss_and_gradient,
        np.zeros((examples.shape[1], labels.shape[1])),
        _PENALTY,
        _ITERATIONS,
    )
