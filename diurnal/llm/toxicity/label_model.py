"""A generative model of labeling function (LF) votes, with the true label as a latent variable.

Given the label, each LF depends on at most one other. A forest of the strongest dependencies (Chow and Liu, 1968)
and each LF's positive rate are fitted by expectation-maximization. This prevents correlated LFs from being
double-counted.
"""

from dataclasses import dataclass

import numpy as np

EM_STEPS = 200
# Minimum fraction of an LF's entropy that another LF must explain. Weaker dependencies would compete with the label
# to explain agreement between LFs, making the model unidentifiable without known labels.
MIN_DEPENDENCE = 0.2
# Smoothing pseudo-count: texts added to each class at the corpus-wide positive rates, so that no rate is 0 or 1.
PRIOR_TEXTS = 1.0


@dataclass(frozen=True)
class LabelModel:
    """`pairs[label, i, j, a, b]` is the probability, given the label, that LF `i` votes `a` and LF `j` votes `b`.

    LF `i` depends on `parents[i]`; an independent LF is its own parent.
    """

    toxic_share: float
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def flag_rates(self) -> np.ndarray:
        """The positive rate of each LF on clean texts (row 0) and toxic texts (row 1)."""
        return self.pairs[:, :, 0, 1].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each LF, counting an abstention as a vote for clean."""
        return (1 - self.toxic_share) * (
            1 - self.flag_rates[0]
        ) + self.toxic_share * self.flag_rates[1]

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs on clean texts (index 0) and toxic texts (index 1)."""
        rates = self.flag_rates
        stddevs = np.sqrt(rates * (1 - rates))
        return (self.pairs[..., 1, 1] - rates[:, :, None] * rates[:, None]) / (
            stddevs[:, :, None] * stddevs[:, None]
        )

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        log_odds = np.full(
            len(vote_masks), np.log(self.toxic_share / (1 - self.toxic_share))
        )
        for lf_index, parent in enumerate(self.parents):
            joint = self.pairs[:, lf_index, parent]
            p_clean, p_toxic = (
                joint
                if lf_index == parent
                else joint / joint.sum(axis=1, keepdims=True)
            )
            log_odds += np.log(p_toxic / p_clean)[votes[:, lf_index], votes[:, parent]]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    vote_masks: np.ndarray, n_texts: np.ndarray, labels: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit the model to distinct vote bitmasks, weighted by their counts in `n_texts`. Unknown `labels` are NaN.

    Known labels stay fixed. The rest are initialized to 1 for two or more positive votes, 0.5 for one and 0 for none.
    """
    votes = _unpack_votes(vote_masks, n_voters)
    posteriors = np.minimum(votes.sum(axis=1) / 2, 1)
    for _ in range(EM_STEPS):
        model = _estimate_parameters(
            votes, n_texts, np.where(np.isnan(labels), posteriors, labels)
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(vote_masks)
        if np.allclose(prev_posteriors, posteriors, atol=1e-6):
            break
    return model


def _unpack_votes(vote_masks: np.ndarray, n_voters: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(n_voters) & 1


def _estimate_parameters(
    votes: np.ndarray, n_texts: np.ndarray, p_toxic: np.ndarray
) -> LabelModel:
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=-1)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    marginals = (n_texts @ one_hot + 0.5) / (n_texts.sum() + 1)
    weights = np.stack([n_texts * (1 - p_toxic), n_texts * p_toxic])
    class_sizes = weights.sum(axis=1) + PRIOR_TEXTS
    counts = np.stack(
        [(one_hot.T * weight) @ one_hot for weight in weights]
    ) + PRIOR_TEXTS * np.outer(marginals, marginals)
    pairs = (
        (counts / class_sizes[:, None, None])
        .reshape(2, n_voters, 2, n_voters, 2)
        .swapaxes(2, 3)
    )

    independent = pairs.sum(axis=4, keepdims=True) * pairs.sum(axis=3, keepdims=True)
    mutual_info = np.tensordot(
        class_sizes, (pairs * np.log(pairs / independent)).sum(axis=(3, 4)), axes=1
    )
    # An LF's mutual information with itself is its entropy. Add 1 to handle LFs that always abstain.
    entropies = mutual_info.diagonal() + 1
    positively_correlated = (
        np.tensordot(class_sizes, (pairs - independent)[..., 1, 1], axes=1) > 0
    )
    dependence = (
        positively_correlated * mutual_info / np.minimum.outer(entropies, entropies)
    )
    return LabelModel(
        class_sizes[1] / class_sizes.sum(), pairs, _maximum_spanning_forest(dependence)
    )


def _maximum_spanning_forest(dependence: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, after dropping edges below `MIN_DEPENDENCE`."""
    parents = np.arange(len(dependence))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), dependence, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[node] = True
        if dependence[parent, node] >= MIN_DEPENDENCE:
            parents[node] = parent
    return parents
