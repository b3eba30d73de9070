"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag of instances has one label. Each instance is encoded as h = tanh(W x + b) and gets the attention logit
w . (tanh(V h) * sigmoid(U h)). The bag embedding is the softmax-weighted sum of its h, scored by a logistic unit.
Bags are passed as a matrix of concatenated instances and an array of bag sizes, each of which must be at least one.
"""

from dataclasses import dataclass

import numpy as np

from editlife.llm.batches import positions_within_groups

Weights = dict[str, np.ndarray]

# Lower bound on the standard deviation, so near-constant training features are not scaled up to unit variance.
_MIN_STD = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and AdamW hyperparameters."""

    encoding_units: int = 32
    attention_units: int = 16
    steps: int = 1200
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class GatedAttention:
    center: np.ndarray
    spread: np.ndarray
    weights: Weights

    def predict(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight within its bag."""
        forward = _ForwardPass(
            self.weights, (instances - self.center) / self.spread, bag_sizes
        )
        return forward.score, forward.attention


def fit_gated_attention(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Minimise cross-entropy on the bag ``labels``. With fewer than two classes, the model predicts the smoothed mean."""
    rng = np.random.default_rng(config.seed)
    n_features = instances.shape[1]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    weights = _initial_weights(n_features, prior, config, rng)
    if len(np.unique(labels)) < 2:
        return GatedAttention(np.zeros(n_features), np.ones(n_features), weights)

    mean = instances.mean(axis=0, dtype=float)
    std = np.maximum(instances.std(axis=0), _MIN_STD)
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, config.steps + 1):
        bag_indices = rng.choice(
            len(bag_sizes), min(config.bags_per_step, len(bag_sizes)), replace=False
        )
        row_indices = np.repeat(
            bag_offsets[bag_indices], bag_sizes[bag_indices]
        ) + positions_within_groups(bag_sizes[bag_indices])
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, grad in compute_gradients(
            weights,
            (instances[row_indices] - mean) / std,
            bag_sizes[bag_indices],
            labels[bag_indices],
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] = weights[name] - learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return GatedAttention(mean, std, weights)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean bag-level cross-entropy with respect to each weight."""
    forward = _ForwardPass(weights, instances, bag_sizes)
    grad_output = (forward.score - labels) / len(labels)
    weighted_grad = np.repeat(grad_output, bag_sizes) * forward.attention
    grad_logits = weighted_grad * (
        forward.encoded @ weights["output"]
        - np.repeat(forward.pooled @ weights["output"], bag_sizes)
    )
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_content = grad_gated * forward.gate * (1 - forward.content**2)
    grad_gate = grad_gated * forward.content * forward.gate * (1 - forward.gate)
    grad_encoded = (
        np.outer(weighted_grad, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoder = grad_encoded * (1 - forward.encoded**2)
    return {
        "encoder": instances.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": forward.encoded.T @ grad_content,
        "gate": forward.encoded.T @ grad_gate,
        "attention": grad_logits @ (forward.content * forward.gate),
        "output": grad_output @ forward.pooled,
        "output_bias": grad_output.sum(keepdims=True),
    }


class _ForwardPass:
    def __init__(self, weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray):
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        self.encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = _sigmoid(self.encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bag_sizes)
        )
        self.attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_offsets), bag_sizes
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bag_offsets
        )
        self.score = _sigmoid(self.pooled @ weights["output"] + weights["output_bias"])


def _initial_weights(
    n_features: int, prior: float, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    def init_normal(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, 0.5 * fan_in**-0.5, (fan_in, *output_dims))

    encoding_dim = config.encoding_units
    attention_dim = config.attention_units
    return {
        "encoder": init_normal(n_features, encoding_dim),
        "encoder_bias": np.zeros(encoding_dim),
        "content": init_normal(encoding_dim, attention_dim),
        "gate": init_normal(encoding_dim, attention_dim),
        "attention": init_normal(attention_dim),
        "output": np.zeros(encoding_dim),
        "output_bias": np.log([prior / (1 - prior)]),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
