"""Document classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. A dense layer encodes each passage, gated attention
weights the encodings, and their weighted mean is scored. All three stages are trained jointly, so the model learns
which passages determine the label without passage-level supervision.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import concat_ranges, sigmoid
from tillwatch.llm.passages import NUM_FEATURES, extract_passage_features
from tillwatch.llm.rows import (
    pack_row,
    expand_struct,
    sample_labelled_docs,
    unpack_row,
    text_or_empty,
)
from tillwatch.llm.staging import StagingArea

PASSAGES_PER_SHARD = 100_000
_ENCODING, _GATES = 32, 16
_PARAMETER_SHAPES = (
    (NUM_FEATURES, _ENCODING),
    (_ENCODING,),
    (_ENCODING, _GATES),
    (_ENCODING, _GATES),
    (_GATES,),
    (_ENCODING,),
    (1,),
)
_BAGS_PER_STEP = 64
_MIN_STEPS_PER_EPOCH = 150
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class _LayerParameters(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage and the last two are per bag."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention network with flattened weights. Methods take stacked passage features and the bag sizes."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "AttentionModel":
        """Initialize random hidden layers and a zero output layer, so every bag scores 0.5."""
        rng = np.random.default_rng(seed)
        hidden_weights = [
            rng.normal(0, shape[0] ** -0.5, shape).ravel()
            for shape in _PARAMETER_SHAPES[:-2]
        ]
        return cls(np.concatenate([*hidden_weights, np.zeros(_ENCODING + 1)]))

    def forward(self, passages: np.ndarray, sizes: np.ndarray) -> Activations:
        """Run the forward pass and return the bag scores with the intermediate activations."""
        layers = self._layers()
        starts = np.cumsum(sizes) - sizes
        encodings = np.tanh(passages @ layers.encoder + layers.encoder_bias)
        contents = np.tanh(encodings @ layers.content)
        gates = sigmoid(encodings @ layers.gate)
        attention_logits = (contents * gates) @ layers.relevance
        attention = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = sigmoid(pooled @ layers.output + layers.output_bias)
        return Activations(encodings, contents, gates, attention, pooled, scores)

    def gradient(
        self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean log loss with respect to the weights."""
        layers = self._layers()
        encodings, contents, gates, attention, pooled, scores = self.forward(
            passages, sizes
        )
        errors = (scores - labels) / len(labels)
        passage_errors = attention * np.repeat(errors, sizes)
        d_attention_logits = passage_errors * (
            encodings @ layers.output - np.repeat(pooled @ layers.output, sizes)
        )
        d_product = np.outer(d_attention_logits, layers.relevance)
        d_content = d_product * gates * (1 - contents**2)
        d_gate = d_product * contents * gates * (1 - gates)
        d_encoding = (
            np.outer(passage_errors, layers.output)
            + d_content @ layers.content.T
            + d_gate @ layers.gate.T
        )
        d_encoder = d_encoding * (1 - encodings**2)
        grads = _LayerParameters(
            encoder=passages.T @ d_encoder,
            encoder_bias=d_encoder.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            relevance=(contents * gates).T @ d_attention_logits,
            output=pooled.T @ errors,
            output_bias=errors.sum(keepdims=True),
        )
        return np.concatenate([grad.ravel() for grad in grads])

    def _layers(self) -> _LayerParameters:
        parts = np.split(
            self.weights,
            np.cumsum([np.prod(shape) for shape in _PARAMETER_SHAPES])[:-1],
        )
        return _LayerParameters(
            *(part.reshape(shape) for part, shape in zip(parts, _PARAMETER_SHAPES))
        )


def fit_attention_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 100_000,
    epochs: int = 5,
    shard_size: int = PASSAGES_PER_SHARD,
    seed: int = 42,
) -> AttentionModel:
    """Train the model on all passages of up to ``max_labelled`` labelled documents.

    Bags are hash-partitioned into shards of about ``shard_size`` passages. In each epoch, every shard trains a copy of
    the model with Adam and the weights are averaged. Invalid labels are ignored; if no valid labels remain, the
    untrained model is returned.
    """

    @F.arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_passage_features(text.as_py()).astype("<f2").tobytes()
                for text in texts
            ],
            pa.binary(),
        )

    model = AttentionModel.untrained(seed)
    sample = sample_labelled_docs(docs, labels, label_col, max_labelled)
    with StagingArea(docs.sparkSession, "bags") as staging:
        features = featurize(F.col("text").cast("binary"))
        bags = sample.select(
            "label", F.xxhash64("doc_id").alias("draw"), features.alias("bag")
        )
        bags = staging.store(
            bags.withColumn(
                "size", (F.length("bag") / (2 * NUM_FEATURES)).cast("bigint")
            )
        )
        if not (num_passages := bags.agg(F.sum("size")).first()[0]):
            return model
        shards = bags.groupBy(F.pmod("draw", F.lit(-(-num_passages // shard_size))))
        for epoch in range(epochs):
            shard_weights = shards.applyInArrow(
                _make_epoch_trainer(model, epoch, seed), "place bigint, weight double"
            )
            means = shard_weights.groupBy("place").agg(
                F.avg(F.col("weight").cast("decimal(20, 10)")).cast("double")
            )
            model = AttentionModel(means.toArrow().sort_by("place")[1].to_numpy())
    return model


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, and ``attention``, the weight of each passage.

    Texts are never truncated, and identical passages get equal attention. Null or empty text is treated as one blank
    passage. Rows are scored independently, so null ids, duplicate rows and empty input need no special handling. Input
    columns are preserved unless an output column has the same name.
    """

    @F.arrow_udf("score double, attention array<float>")
    def predict(texts: pa.Array) -> pa.Array:
        batches = []
        for start in range(0, len(texts), _BAGS_PER_STEP):
            bags = [
                extract_passage_features(text)
                for text in texts[start : start + _BAGS_PER_STEP].to_pylist()
            ]
            sizes = np.array([len(bag) for bag in bags])
            result = model.forward(np.vstack(bags), sizes)
            attention = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes)), result.attention.astype(np.float32)
            )
            # Round off floating-point noise so that a score does not depend on the other texts in the batch.
            batches.append(
                pa.StructArray.from_arrays(
                    [result.scores.round(10), attention], ["score", "attention"]
                )
            )
        return pa.concat_arrays(batches)

    rows = pack_row(docs, text=text_or_empty().cast("binary"))
    return unpack_row(
        rows.select("carried", expand_struct(predict("text"))), "score", "attention"
    )


def _make_epoch_trainer(
    model: AttentionModel, epoch: int, seed: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that trains on a shard for one epoch.

    Small shards are repeated to reach the minimum number of steps. The learning rate decays with each epoch.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("bag", "ascending")])
        labels = shard["label"].to_numpy()
        sizes = shard["size"].to_numpy()
        passages = np.frombuffer(b"".join(shard["bag"].to_pylist()), "<f2").reshape(
            -1, NUM_FEATURES
        )
        starts = np.cumsum(sizes) - sizes
        num_steps = max(_MIN_STEPS_PER_EPOCH, -(-len(sizes) // _BAGS_PER_STEP))
        order = np.random.default_rng([seed, epoch]).permutation(
            num_steps * _BAGS_PER_STEP
        ) % len(sizes)
        weights = model.weights.copy()
        first_moment = 0.0
        second_moment = 0.0
        for step, indices in enumerate(order.reshape(num_steps, -1), 1):
            batch = passages[concat_ranges(starts[indices], sizes[indices])].astype(
                float
            )
            grad = (
                AttentionModel(weights).gradient(batch, sizes[indices], labels[indices])
                + _WEIGHT_DECAY * weights
            )
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.999 * second_moment + 0.001 * grad**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weights -= _LEARNING_RATE / (1 + epoch) * direction
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    return train_shard
