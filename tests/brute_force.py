"""NumPy reference implementations of logistic regression and its metrics for testing Spark jobs."""

import numpy as np


def sigmoid(margin):
    return 0.5 * (1 + np.tanh(margin / 2))


def balanced_weights(labels):
    return len(labels) / (2 * np.bincount(labels))[labels]


def mean_log_loss(margins, labels, weights):
    return np.average(np.logaddexp(0, margins) - labels * margins, weights=weights)


def fit(features, labels, weights):
    """Return the unregularised coefficients and intercept via Newton's method with step halving."""
    mean = features.mean(axis=0)
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    params = np.zeros(design.shape[1])
    for _ in range(60):
        probs = sigmoid(design @ params)
        hessian = (design.T * weights * probs * (1 - probs)) @ design
        gradient = design.T @ (weights * (probs - labels))
        step = np.linalg.pinv(hessian, rcond=1e-13, hermitian=True) @ gradient
        if gradient @ step < 1e-16 * len(labels):
            break
        loss = mean_log_loss(design @ params, labels, weights)
        while mean_log_loss(design @ (params - step), labels, weights) > loss + 1e-14:
            step /= 2
        params -= step
    coefficients = params[:-1] / scale
    return coefficients, params[-1] - mean @ coefficients


def auc(scores, labels):
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count 0.5)."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean([0.5 + np.sign(score - negatives).mean() / 2 for score in positives])
    )


def confusion_counts(scores, labels):
    """Return the confusion matrix counts as [TP, FP, FN, TN]."""
    cases = ((1, 1), (1, 0), (0, 1), (0, 0))
    return [
        int(np.sum(((scores > 0.5) == pred) & (labels == actual)))
        for pred, actual in cases
    ]


def compute_metrics(scores, labels):
    """Return AUC, F1 and accuracy."""
    tp, fp, fn, tn = confusion_counts(scores, labels)
    return auc(scores, labels), 2 * tp / (2 * tp + fp + fn), (tp + tn) / len(labels)
