"""A generative label model that learns the accuracies and dependencies of noisy labeling functions (LFs).

The true label is latent. Given the label, each LF depends on at most one other, along the tree
that maximizes conditional mutual information (Chow and Liu 1968), so redundant votes are not
double counted. The tree and probabilities are fitted jointly by expectation-maximization.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-4
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, j, a, b]`` is the probability, given label ``y``, that LF ``i`` is in state ``a`` and ``j`` in ``b``.

    State 1 is a vote and 0 is an abstention. ``polarity`` is 1 for an LF that votes for label 1, otherwise -1.
    """

    polarity: np.ndarray
    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def vote_rates(self) -> np.ndarray:
        """Probability of a vote, indexed by label and LF."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Probability that each LF is correct when it votes."""
        vote_probs = self.prior[:, None] * self.vote_rates
        return np.where(
            self.polarity > 0, vote_probs[1], vote_probs[0]
        ) / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs, conditional on the label."""
        rates = self.vote_rates
        covariance = np.einsum(
            "y,yij->ij",
            self.prior,
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :],
        )
        stddev = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(int)
        lf_idx = np.arange(len(self.parents))
        parent_joint = self.joint[:, self.parents, lf_idx]
        conditional = parent_joint / parent_joint.sum(axis=-1, keepdims=True)
        conditional[:, 0] = parent_joint[:, 0].sum(axis=1, keepdims=True)
        clean_loglik, toxic_loglik = np.log(
            conditional[:, lf_idx, votes[:, self.parents], votes]
        ).sum(axis=-1)
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior[1] / self.prior[0])
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    polarity: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct rows of votes and their ``counts``. ``known_labels`` is NaN for unlabeled rows."""
    one_hot = (
        np.stack([1 - votes, votes], axis=-1)
        .reshape(len(votes), 2 * len(polarity))
        .astype(float)
    )
    posterior = sigmoid(3.0 * (votes @ polarity) - 1)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(np.isnan(known_labels), posterior, known_labels)
        weights = np.array([1 - soft_labels, soft_labels]) * counts
        # Smooth with one pseudo-observation of independent LFs to cover combinations never seen with a label.
        marginals = (weights @ one_hot + _PSEUDO_COUNT) / (
            weights.sum(axis=1, keepdims=True) + 2 * _PSEUDO_COUNT
        )
        pair_counts = np.array(
            [
                (one_hot.T * w) @ one_hot + np.outer(p, p)
                for w, p in zip(weights, marginals)
            ]
        )
        joint = pair_counts.reshape(2, len(polarity), 2, len(polarity), 2).swapaxes(
            2, 3
        )
        joint /= joint.sum(axis=(-2, -1), keepdims=True)
        prior = (weights.sum(axis=1) + _PSEUDO_COUNT) / (
            weights.sum() + 2 * _PSEUDO_COUNT
        )
        model = LabelModel(polarity, prior, joint, _build_dependency_tree(prior, joint))
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _build_dependency_tree(prior: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at LF 0, using Prim's algorithm."""
    marginal_product = joint.sum(axis=-1, keepdims=True) * joint.sum(
        axis=-2, keepdims=True
    )
    mutual_info = np.einsum(
        "y,yijab->ij", prior, joint * np.log(joint / marginal_product)
    )
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
