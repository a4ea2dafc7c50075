"""Text classifiers for the model scorer.

A classifier is a function list[str] -> list[{"label", "score"}]; a
factory builds it once per Python worker. Callers bring the factory of their
model; the keyword classifier is a small deterministic one.
"""

from __future__ import annotations

import re

# Stand-in vocabulary: common English words of clear polarity.
POSITIVE_WORDS = ("good", "great", "thanks", "thank", "glad", "happy", "pleased",
                  "excellent", "success", "agree", "welcome", "appreciate")
NEGATIVE_WORDS = ("bad", "problem", "issue", "late", "error", "failed", "risk",
                  "concern", "delay", "unable", "wrong", "loss")

_TOKEN = re.compile(r"[a-z]+")


def keyword_classifier(texts: list) -> list:
    """Label by positive minus negative word hits; score in [0.5, 1)."""
    pos, neg = set(POSITIVE_WORDS), set(NEGATIVE_WORDS)
    out = []
    for t in texts:
        toks = _TOKEN.findall(t.lower())
        p = sum(1 for w in toks if w in pos)
        n = sum(1 for w in toks if w in neg)
        label = "POSITIVE" if p >= n else "NEGATIVE"
        out.append({"label": label, "score": 0.5 + 0.5 * abs(p - n) / (p + n + 1)})
    return out


def keyword_classifier_factory():
    return keyword_classifier
