"""Naive pure-Python reference implementations of the core operations."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable


def entropy(values: Iterable[Hashable]) -> float:
    counts = Counter(values)
    probabilities = [
        count / total for total in [counts.total()] for count in counts.values()
    ]
    return 0.0 - math.fsum(p * math.log2(p) for p in probabilities)


def split_labels(stored: str) -> list[str]:
    labels = stored.split(".")
    while stored and labels and not labels[-1]:
        labels.pop()
    return labels


def normalised(stored: str) -> str:
    return stored.rstrip(".").encode().lower().decode()


def domain(stored: str | None) -> str | None:
    labels = normalised(stored or "").split(".")
    return ".".join(labels[-2:]) if len(labels) > 1 else None


def suffix(stored: str | None, level: int = 2) -> str | None:
    labels = [] if stored is None else split_labels(stored)
    return ".".join(labels[len(labels) - level :]) if len(labels) > level else None


def group_by_key(items: Iterable, key: Callable) -> dict[Hashable, list]:
    """Group items by key, dropping those whose key is ``None``."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    groups.pop(None, None)
    return dict(groups)


def ranking(
    names: Iterable[str | None], level: int = 2
) -> list[tuple[int, str, float]]:
    """Return (rank, suffix, entropy) for the ten suffixes with the highest entropy."""
    names_by_suffix = group_by_key(names, lambda name: suffix(name, level))
    scores = {
        key: entropy(name.rstrip(".") for name in group)
        for key, group in names_by_suffix.items()
    }
    top_suffixes = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:10]
    return [(rank, key, scores[key]) for rank, key in enumerate(top_suffixes, start=1)]


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)
