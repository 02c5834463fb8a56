"""Evaluation metrics for binary classifiers."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    """Compute the area under the ROC curve, giving half credit to tied scores."""
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
