"""Walking through many sequences at once."""

from __future__ import annotations

import numpy as np


class Steps:
    """Sequences of different lengths laid out step by step, longest first.

    Step t takes the ``active[t]`` places from ``first[t]`` on, one for each sequence
    that is long enough, so a few long ones cost no padding.  ``place`` maps the
    elements of all sequences, in order, to their places.
    """

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max())
        self.active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
        self.first = np.cumsum(self.active) - self.active
        lane = np.empty(len(lengths), dtype=np.int64)
        lane[order] = np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        step = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        self.place = self.first[step] + np.repeat(lane, lengths)
