"""Text encoders. Each replaces the ``text`` column with ``vector``, an L2-normalised float embedding of the full text.

Text with no words is encoded as a zero vector, which scores 0 against every query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import words

SENTENCE_DIMENSIONS = 384
# Default number of hash buckets for words, which bounds the size of the IDF weight table.
NUM_TERM_FEATURES = 2**18
# Each term is projected onto this many dimensions, so two terms rarely collide on all of them.
_NONZEROS_PER_TERM = 4

# Maps passages to an embedding matrix with one row per passage.
PassageModel = Callable[[list[str]], np.ndarray]


class Encoder(Protocol):
    """Interface for encoding text as vectors."""

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``vector`` column."""


@dataclass(frozen=True)
class TermEncoder:
    """Encoder that applies a sparse random projection to binary TF-IDF weights. Requires no pretrained model."""

    weights: PipelineModel

    @classmethod
    def fit(cls, texts: DataFrame, num_features: int = NUM_TERM_FEATURES) -> Self:
        """Fit IDF weights on a corpus. ``num_features`` should be well above the vocabulary size."""
        hashing_tf = HashingTF(
            inputCol="words", outputCol="present", numFeatures=num_features, binary=True
        )
        idf = IDF(inputCol="present", outputCol="weighted")
        return cls(
            Pipeline(stages=[hashing_tf, idf]).fit(
                texts.select(words("text").alias("words"))
            )
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved encoder from ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the fitted weights so that later queries are encoded into the same vector space."""
        self.weights.write().overwrite().save(path)

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``vector`` column."""
        num_features = self.weights.stages[0].getNumFeatures()
        return _vectorize(
            self._weighted(texts),
            texts.drop("text").columns,
            F.col("terms"),
            lambda: _make_projector(num_features),
        )

    def _weighted(self, texts: DataFrame) -> DataFrame:
        sparse_vector = F.unwrap_udt("weighted")
        weighted = self.weights.transform(texts.withColumn("words", words("text")))
        return weighted.withColumn(
            "terms",
            F.struct(
                *[sparse_vector[field].alias(field) for field in ("indices", "values")]
            ),
        )


class SparseTermEncoder(TermEncoder):
    """TF-IDF encoder without the random projection and its noise. Vectors are arrays of ``(term, weight)`` structs."""

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``vector`` column."""
        weights = F.transform("terms.values", lambda idf: idf + 1)
        normalised_weights = F.aggregate(
            weights,
            F.lit(0.0),
            lambda sum_squares, weight: sum_squares + weight * weight,
            lambda sum_squares: F.transform(
                weights, lambda weight: weight / F.sqrt(sum_squares)
            ),
        )
        vector = F.arrays_zip(
            F.col("terms.indices").alias("term"), normalised_weights.alias("weight")
        )
        return self._weighted(texts).select(
            *texts.drop("text").columns, vector.alias("vector")
        )


@dataclass(frozen=True)
class PassageEncoder:
    """Encoder that chunks text into passages and averages their embeddings. Loads a pretrained model once per task."""

    load_model: Callable[[], PassageModel]
    passage_characters: int = 500

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``vector`` column."""
        # Split passages at whitespace, unless a single word exceeds the passage length.
        pattern = rf"(?s)\S.{{0,{self.passage_characters - 1}}}(?!\S)|\S{{{self.passage_characters}}}"
        passages = F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(pattern), 0
        )
        load_model = self.load_model
        return _vectorize(
            texts,
            texts.drop("text").columns,
            passages,
            lambda: _make_passage_pooler(load_model()),
        )


def sentence_transformer(model_name: str) -> PassageEncoder:
    """Create an encoder backed by ``sentence-transformers``, which must be installed on the executors."""

    def load_model() -> PassageModel:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise RuntimeError(
                "install sentence-transformers on the executors, or use TermEncoder"
            ) from error
        return SentenceTransformer(model_name).encode

    return PassageEncoder(load_model)


def _make_projector(num_features: int) -> Callable[[pa.Array], np.ndarray]:
    # The legacy RandomState generator is frozen, so stored vectors and later queries agree across NumPy versions.
    draws = np.random.RandomState(0).randint(
        0, 2 * SENTENCE_DIMENSIONS, (_NONZEROS_PER_TERM, num_features)
    )
    dim_indices, signs = draws // 2, draws % 2 * 2 - 1

    def project(sparse_vectors: pa.Array) -> np.ndarray:
        indices, values = sparse_vectors.flatten()
        terms = indices.flatten().to_numpy()
        weights = values.flatten().to_numpy() + 1
        row_offsets = np.repeat(
            np.arange(len(sparse_vectors)) * SENTENCE_DIMENSIONS,
            indices.value_lengths(),
        )
        flat_indices = row_offsets + dim_indices[:, terms]
        signed_weights = signs[:, terms] * weights
        return np.bincount(
            flat_indices.ravel(),
            signed_weights.ravel(),
            len(sparse_vectors) * SENTENCE_DIMENSIONS,
        ).reshape(len(sparse_vectors), -1)

    return project


def _make_passage_pooler(model: PassageModel) -> Callable[[pa.Array], np.ndarray]:
    embedding_dim = np.shape(model([""]))[1]

    def pool(texts: pa.Array) -> np.ndarray:
        weighted_sums = np.zeros((len(texts), embedding_dim))
        if passages := texts.flatten().to_pylist():
            text_indices = np.repeat(np.arange(len(texts)), texts.value_lengths())
            np.add.at(
                weighted_sums,
                text_indices,
                model(passages) * np.array([[len(passage)] for passage in passages]),
            )
        return weighted_sums

    return pool


def _vectorize(
    df: DataFrame,
    passthrough_cols: list[str],
    input_col: Column,
    make_embedder: Callable[[], Callable[[pa.Array], np.ndarray]],
) -> DataFrame:
    """Return ``passthrough_cols`` and an L2-normalised ``vector`` computed from ``input_col``.

    ``make_embedder`` is called once per task to build the embedding function.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embed = make_embedder()
        for batch in batches:
            embeddings = embed(batch["source"])
            norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
            unit_vectors = (embeddings / np.where(norms > 0, norms, 1)).astype(
                np.float32
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(0, unit_vectors.size + 1, unit_vectors.shape[1]),
                unit_vectors.ravel(),
            )
            yield pa.record_batch({"kept": batch["kept"], "vector": vectors})

    inputs = df.select(
        F.struct(*passthrough_cols).alias("kept"), input_col.alias("source")
    )
    schema = inputs.select(
        "kept", F.lit(None).cast("array<float>").alias("vector")
    ).schema
    return inputs.mapInArrow(encode_partition, schema).select("kept.*", "vector")
