"""Weak supervision: what overlapping yes/no heuristics say together, without true labels.

Each heuristic (labeller) votes 1, 0 or -1 (no opinion). Expectation-maximisation
finds how often each is right, from how often they agree. It needs only how many
documents have each pattern of votes, so it covers a corpus of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LabelModel:
    share: float  # of documents with the property
    says_yes: np.ndarray  # chance that a labeller with an opinion votes 1: by labeller, for documents without and with the property

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance of the property for each row of ``votes``."""
        voted = votes >= 0
        yes = votes == 1
        chance = np.where(yes[:, :, None], self.says_yes, 1 - self.says_yes)
        logs = np.where(voted[:, :, None], np.log(chance), 0.0).sum(axis=1) + np.log([1 - self.share, self.share])
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """The model of vote patterns (rows of ``votes``) that ``counts`` documents each have.

    Starts from the majority of the votes and assumes labellers better than
    chance. Without documents the property has chance one half.
    """
    if not len(votes) or not counts.sum():
        return LabelModel(0.5, np.full((votes.shape[1], 2), 0.5))
    voted, yes = votes >= 0, votes == 1
    belief = np.clip(yes.sum(axis=1) / np.maximum(1, voted.sum(axis=1)), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - belief), counts * belief], axis=1)
        # one yes and one no beforehand for each labeller keep every chance inside 0 and 1
        said = (yes.T @ weight + [0.5, 1.0]) / (voted.T @ weight + [5.0, 1.5])
        said = np.stack([np.minimum(said[:, 0], 0.5), np.maximum(said[:, 1], 0.5)], axis=1)
        model = LabelModel(float(np.clip(weight[:, 1].sum() / counts.sum(), 1e-6, 1 - 1e-6)), np.clip(said, 1e-6, 1 - 1e-6))
        renewed = model.posterior(votes)
        if np.abs(renewed - belief).max() < 1e-6:
            break
        belief = renewed
    return model
