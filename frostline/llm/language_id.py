"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted with spherical k-means, and a text is assigned the language of the centroid with the highest cosine
similarity. The text is rejected if that similarity is far below the baseline for its language and length.

Null and empty texts and texts with no letters are labelled ``und``, scored 0 and rejected. Long texts are not
truncated. Rows with a null ``lang`` are excluded from training, and ties go to the language that sorts first. A model
with no languages predicts ``und`` for every text and rejects only those with no letters. Predictions depend only on the
text, so null ids and duplicate rows need no special handling. Empty input produces an empty result.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from frostline.llm.removal import remove_documents
from frostline.llm.text import IDENTITY, decode_texts
from frostline.operators.placement import get_shuffle_partitions
from frostline.operators.rows import first_per_key, summarise
from frostline.runtime import checkpoint

UNDETERMINED = "und"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_CHUNK = 1 << 18
_TEXTS_PER_CENTROID = 20
_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "letters": pa.int64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters and the rejection threshold.

    Centroids are fitted on at most ``sample_per_language`` distinct texts per language, sampled by hash. Document
    frequencies and baseline similarities use all labelled rows. A text is rejected if its cosine similarity is below
    ``least_share`` times the baseline. ``max_languages`` caps the size of the model, which every task holds in memory.
    """

    ngram_lengths: tuple[int, ...] = (1, 3)
    feature_bits: int = 15
    centroids_per_language: int = 4
    sample_per_language: int = 1000
    least_share: float = 0.4
    max_languages: int = 256
    seed: int = 42


class NGramCounter:
    """Counts hashed character n-grams after lowercasing letters and replacing non-letters with spaces."""

    def __init__(self, settings: LanguageSettings) -> None:
        self.lengths = settings.ngram_lengths
        self.bits = settings.feature_bits
        self.folded = np.zeros(0x110000, np.uint32)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the text's feature indices, their sublinear term frequencies, and its letter count."""
        if not any(map(str.isalpha, text)):
            return np.empty(0, np.intp), np.empty(0, np.float32), 0
        overlap = max(self.lengths) - 1
        text = f"{' ' * overlap}{text} "
        features, counts, num_letters = self._count(
            text[: overlap + _CHARACTERS_PER_CHUNK], overlap
        )
        for start in range(
            _CHARACTERS_PER_CHUNK, len(text) - overlap, _CHARACTERS_PER_CHUNK
        ):
            chunk_stats = self._count(
                text[start : start + overlap + _CHARACTERS_PER_CHUNK], overlap
            )
            features, inverse = np.unique(
                np.concatenate((features, chunk_stats[0])), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate((counts, chunk_stats[1])))
            num_letters = num_letters + chunk_stats[2]
        return features, 1 + np.log(counts.astype(np.float32)), num_letters

    def _count(self, chunk: str, overlap: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return features, counts and the letter count for n-grams ending after the first ``overlap`` characters."""
        folded = self._fold(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
        hashes = [np.uint32(0)]
        for offset in range(overlap + 1):
            hashes.append(
                (hashes[-1] + folded[overlap - offset : len(folded) - offset])
                * _HASH_MULTIPLIER
            )
        features = np.concatenate([hashes[length] for length in self.lengths]) >> (
            32 - self.bits
        )
        features.sort()
        is_boundary = np.ones(len(features) + 1, bool)
        np.not_equal(features[1:], features[:-1], out=is_boundary[1:-1])
        (boundaries,) = is_boundary.nonzero()
        num_letters = np.count_nonzero(folded[overlap:] != _SPACE)
        return (
            features.take(boundaries[:-1]).astype(np.intp),
            boundaries[1:] - boundaries[:-1],
            num_letters,
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self.folded.take(code_points)
        if folded.min():
            return folded
        for code_point in np.unique(code_points[folded == 0]):
            is_letter_or_mark = unicodedata.category(chr(code_point))[0] in "LM"
            self.folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_letter_or_mark else _SPACE
            )
        return self.folded.take(code_points)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``centroids`` has one column per entry in ``languages``. ``usual`` maps each language to its baseline cosine
    similarity by text length.
    """

    settings: LanguageSettings
    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    usual: dict[str, tuple[list[float], list[float]]] = field(default_factory=dict)

    def verdict(self) -> Column:
        """Return a prediction struct (``lang``, ``score``, ``letters``, ``rejected``) for the ``text`` column."""

        @arrow_udf(
            "struct<lang: string, score: double, letters: bigint, rejected: boolean>"
        )
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_ngrams = NGramCounter(self.settings)
            for texts in batches:
                yield pa.array(
                    [self._judge(*count_ngrams(text)) for text in decode_texts(texts)],
                    _PREDICTION_TYPE,
                )

        return predict("text")

    def _judge(
        self, features: np.ndarray, frequencies: np.ndarray, num_letters: int
    ) -> tuple[str, float, int, bool]:
        if not num_letters or not self.languages:
            return UNDETERMINED, 0.0, num_letters, not num_letters
        cosines = _l2_normalise(
            frequencies * self.idf.take(features)
        ) @ self.centroids.take(features, axis=0)
        nearest = cosines.argmax()
        language = self.languages[nearest]
        score = min(round(float(cosines[nearest]), 6), 1.0)
        return language, score, num_letters, self.rejects(language, score, num_letters)

    def rejects(self, language: str, score: float, num_letters: int) -> bool:
        """Return whether a text has no letters or scores below the threshold for its ``language`` and length."""
        baseline = (
            np.interp(num_letters**0.5, *self.usual[language])
            if language in self.usual
            else 0.0
        )
        return not num_letters or bool(score < self.settings.least_share * baseline)


def fit_languages(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``labelled``. Other columns are ignored."""
    model = _fit_centroids(labelled, settings)
    predictions = labelled.filter("lang IS NOT NULL").select(
        "lang", model.verdict().alias("verdict")
    )
    return replace(model, usual=_baseline_cosines(predictions))


def fit_and_identify(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Fit a model on ``docs`` and return the ``identify_languages`` output plus each row's ``identity``.

    N-grams are counted in two passes instead of three: the narrow prediction rows are checkpointed and reused both to
    compute the baselines and to apply the rejection threshold. Non-null ``lang`` labels are used only for training.
    """
    uncalibrated = _fit_centroids(docs, settings)
    predictions = checkpoint(
        docs.select(
            expr(IDENTITY).alias("identity"),
            "lang",
            uncalibrated.verdict().alias("verdict"),
        )
    )
    model = replace(
        uncalibrated, usual=_baseline_cosines(predictions.filter("lang IS NOT NULL"))
    )

    @arrow_udf("boolean")
    def is_rejected(
        languages: pa.Array, scores: pa.Array, letter_counts: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                model.rejects,
                languages.to_pylist(),
                scores.to_pylist(),
                letter_counts.to_pylist(),
            ),
            pa.bool_(),
        )

    rejected = is_rejected("verdict.lang", "verdict.score", "verdict.letters").alias(
        "rejected"
    )
    return predictions.select(
        "identity.doc_id",
        expr("verdict.lang AS lang_pred"),
        "verdict.score",
        rejected,
        "identity",
    )


def fit_and_drop_rejected(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Fit a model on ``docs`` and return the ``drop_rejected`` output, using ``fit_and_identify`` to save a pass."""
    return remove_documents(docs, fit_and_identify(docs, settings).filter("rejected"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return only ``doc_id``, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` for each row."""
    predictions = docs.select("doc_id", model.verdict().alias("verdict"))
    return predictions.selectExpr(
        "doc_id", "verdict.lang AS lang_pred", "verdict.score", "verdict.rejected"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter ``docs`` to rows in a language the model recognises. All columns are preserved, regardless of name."""
    return docs.filter(~model.verdict()["rejected"])


def _fit_centroids(labelled: DataFrame, settings: LanguageSettings) -> LanguageModel:
    """Fit the IDF weights and centroids, returning a model with no baseline similarities yet."""
    labelled = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    sample = _sample_by_language(labelled, settings)
    idf = _inverse_document_frequencies(labelled, settings)
    return LanguageModel(settings, idf, *_cluster_by_language(sample, idf, settings))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


def _sample_by_language(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes, allowing slightly more than the sample size.

    Hashes are counted in log-scale buckets, sixteen per power of two, and the lowest buckets are selected until the
    sample size is reached. This avoids sorting a whole language in one task and shuffles only the selected texts.
    """
    hash_expr = f"shiftrightunsigned(xxhash64(text, {settings.seed}), 1) AS draw"
    hashed = labelled.selectExpr("*", hash_expr, "int(16 * log2(draw + 1D)) AS band")
    buckets = summarise(
        hashed, ["lang", "band"], "count(DISTINCT draw) AS texts"
    ).selectExpr(
        "lang",
        "band",
        "sum(texts) OVER (PARTITION BY lang ORDER BY band) - texts AS lower",
    )
    selected_buckets = checkpoint(
        buckets.filter(f"lower < {settings.sample_per_language}")
    )
    if selected_buckets.filter("lower = 0").count() > settings.max_languages:
        raise ValueError(
            f"the labels name more than max_languages = {settings.max_languages} languages"
        )
    return first_per_key(
        hashed.join(broadcast(selected_buckets), ["lang", "band"], "left_semi"),
        ["lang", "draw"],
        "text",
    )


def _inverse_document_frequencies(
    labelled: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute smoothed IDF weights. Each task aggregates into one array, with an extra last slot for total documents."""
    num_features = 1 << settings.feature_bits

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_ngrams = NGramCounter(settings)
        doc_counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            doc_counts[num_features] += len(batch)
            for text in decode_texts(batch["text"]):
                doc_counts[count_ngrams(text)[0]] += 1
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            [nonzero_indices, doc_counts[nonzero_indices]], ["feature", "documents"]
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "feature bigint, documents bigint"
    )
    totals = summarise(
        partial_counts, ["feature"], "sum(documents) AS documents"
    ).toArrow()
    doc_counts = np.zeros(num_features + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[num_features]) / (1 + doc_counts[:num_features]))
    ).astype(np.float32)


def _cluster_by_language(
    sample: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> tuple[tuple[str, ...], np.ndarray]:
    """Cluster each language's sample within a single task, collecting only the centroids to the driver."""

    def cluster(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        count_ngrams = NGramCounter(settings)
        rows = (
            row
            for batch in batches
            for row in zip(batch["draw"].to_pylist(), decode_texts(batch["text"]))
        )
        stats_by_hash = {text_hash: count_ngrams(text) for text_hash, text in rows}
        text_stats = [
            stats_by_hash[text_hash]
            for text_hash in sorted(stats_by_hash)
            if stats_by_hash[text_hash][2]
        ][: settings.sample_per_language]
        if not text_stats:
            return
        active_features = np.unique(
            np.concatenate([features for features, _, _ in text_stats])
        )
        vectors = np.zeros((len(text_stats), len(active_features)), np.float32)
        for vector, (features, frequencies, _) in zip(vectors, text_stats):
            vector[np.searchsorted(active_features, features)] = _l2_normalise(
                frequencies * idf[features]
            )
        num_clusters = min(
            settings.centroids_per_language, len(text_stats) // _TEXTS_PER_CENTROID + 1
        )
        for cluster_id, weights in enumerate(_spherical_kmeans(vectors, num_clusters)):
            centroid = np.zeros(len(idf), "<f4")
            centroid[active_features] = weights
            yield pa.record_batch(
                [[key[0].as_py()], [cluster_id], [centroid.tobytes()]],
                ["lang", "number", "centroid"],
            )

    by_language = sample.repartition(
        get_shuffle_partitions(sample.sparkSession), "lang"
    ).groupBy("lang")
    centroid_rows = sorted(
        by_language.applyInArrow(
            cluster, "lang string, number bigint, centroid binary"
        ).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), "<f4"
    ).reshape(len(centroid_rows), len(idf))
    return tuple(row.lang for row in centroid_rows), np.ascontiguousarray(centroids.T)


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return up to ``num_clusters`` unit-length centroids.

    Clusters are initialised by ranking vectors by similarity to their mean and splitting them into equal-sized groups.
    Iteration stops when an assignment repeats.
    """
    similarity_ranks = np.argsort(
        np.argsort(-(vectors @ vectors.sum(axis=0)), kind="stable")
    )
    assignments = similarity_ranks * num_clusters // len(vectors)
    seen_assignments = set()
    while assignments.tobytes() not in seen_assignments:
        seen_assignments.add(assignments.tobytes())
        centroids = _l2_normalise(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _baseline_cosines(
    predictions: DataFrame,
) -> dict[str, tuple[list[float], list[float]]]:
    """Return each language's curve of mean cosine similarity against the square root of text length.

    Lengths are bucketed by powers of four, and only correctly classified texts contribute to the similarity. A short
    text contains few of a centroid's n-grams, so it scores low however typical it is. The curve starts at zero.
    """
    buckets = summarise(
        predictions.selectExpr(
            "lang",
            "verdict.letters",
            "if(verdict.lang = lang, verdict.score, NULL) AS score",
        ),
        ["lang", "int(log(4, letters)) AS band"],
        "sqrt(avg(letters)) AS root_length",
        "double(avg(CAST(score AS decimal(7, 6)))) AS cosine",
    )
    baselines = {}
    for row in sorted(buckets.filter("cosine > 0").collect()):
        sqrt_lengths, cosines = baselines.setdefault(row.lang, ([0.0], [0.0]))
        sqrt_lengths.append(row.root_length)
        cosines.append(row.cosine)
    return baselines
